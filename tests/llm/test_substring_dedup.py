import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.substring_dedup import remove_repeated_substrings
from gaugeline.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)


def reference_substring_dedup(rows, min_length):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        hash(text[start : start + min_length])
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[hash(text[start : start + min_length])] > 1:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield row[0], len(text), tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ), retained_bytes


def run_substring_dedup(docs_df, *sizes):
    rows = remove_repeated_substrings(docs_df, *sizes).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "data",
    [
        b"a",
        b"\0" * 700,
        b"ab" * 500,
        generate_text(1).encode() * 4,
        bytes(random.Random(0).choices(b"\0\1\xff", k=2000)),
    ],
    ids=["one byte", "zeros", "periodic", "copies", "three symbols"],
)
def test_concatenated_buckets_form_suffix_array(data):
    buckets = SuffixSorter(np.frombuffer(data, np.uint8)).buckets(
        np.arange(len(data)), 200
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_dedup_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = {
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(
            sample_texts, 200
        )
    }
    assert (
        set(map(tuple, queries.repeated_substrings(spark, sample_dir).collect()))
        == expected
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    a, b, c = (hashlib.shake_128(seed).hexdigest(100) for seed in (b"a", b"b", b"c"))
    rows = list(
        enumerate(
            [
                f"<{a}>",
                f"({a})",
                f"<{b[1:]}>",
                f"({b[1:]})",
                c[:100],
                c[100:],
                f"{c[:100]}\n{c[100:]}",
            ]
        )
    )
    spans = {
        doc_id: spans
        for doc_id, _, spans, _ in run_substring_dedup(
            create_documents_df(spark, rows).coalesce(1)
        )
        if spans
    }
    assert spans == {0: ((1, 201),), 1: ((1, 201),)}


@pytest.mark.parametrize("length", [40, 200])
def test_splitting_frequent_substring_across_tasks_preserves_matches(spark, length):
    texts = [
        f"{generate_text(seed, 30)} {generate_text(0, 45)} {generate_text(-seed, 25)}"
        for seed in range(1, 120)
    ]
    rows = list(
        enumerate(
            texts
            + [apply_random_edits(generate_text(500), 1, seed) for seed in range(60)]
        )
    )
    assert run_substring_dedup(
        create_documents_df(spark, rows), length, 15 * length
    ) == Counter(reference_substring_dedup(rows, length))


def test_edge_case_rows(odd_docs):
    assert run_substring_dedup(odd_docs) == Counter(
        reference_substring_dedup(EDGE_CASE_ROWS, 200)
    )


def test_empty_input_and_short_documents(spark, no_docs):
    assert not run_substring_dedup(no_docs)
    assert run_substring_dedup(
        create_documents_df(spark, [(1, "short"), (2, None)])
    ) == {(1, 5, (), b"short"): 1, (2, 0, (), b""): 1}
