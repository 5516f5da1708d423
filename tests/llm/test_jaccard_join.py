import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from gaugeline.llm import partenum, queries
from gaugeline.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def reference_classes(rows, width, threshold_percent, count_links=False):
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b)):
            if (100 + threshold_percent) * len(a & b) >= threshold_percent * (
                len(a) + len(b)
            ):
                link_counts.update((i, j))
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    member_ids = [
        [rows[member][0] for member in component if rows[member][0] is not None]
        for component in components
    ]
    return Counter(
        (
            row[0],
            len(shingle_sets[i]),
            min(member_ids[i], default=None),
            len(components[i]),
            link_counts[i],
        )[: 4 + count_links]
        for i, row in enumerate(rows)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_the_threshold_always_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 150), *rng.integers(150, 3000, 100)]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        hamming_distance = int(union_size * (1 - threshold))
        for num_left_only in {0, hamming_distance // 2}:
            left = elements[: union_size - hamming_distance + num_left_only]
            right = elements[num_left_only:]
            sizes = np.array([len(left), len(right)])
            entries = partenum.Entries.of(sizes, threshold)
            signatures, entry_indices, _ = entries.sign(
                np.concatenate([left, right]), sizes
            )
            assert set(signatures[entries.owner[entry_indices] == 0]) & set(
                signatures[entries.owner[entry_indices] == 1]
            )


def test_components_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    actual = Counter(
        map(tuple, queries.near_duplicate_classes(spark, sample_dir).collect())
    )
    assert actual == reference_classes(sample_texts, 3, 90)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_chains_dense_clusters_and_boilerplate_match_brute_force_with_small_blocks(
    spark, width, percent
):
    rng = random.Random(width)
    texts = [generate_text(1, 150)]
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], 2, step))
    texts += [
        apply_random_edits(generate_text(2, 120), rng.randint(1, 4), 100 + i)
        for i in range(250)
    ]
    texts += [
        f"{generate_text(3, 90)} {generate_text(400 + i, rng.randint(1, 60))}"
        for i in range(150)
    ]
    texts += [
        " ".join(split_words(generate_text(4, 300))[:length])
        for length in range(1, 300, 9)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    components_df = find_similarity_components(
        create_documents_df(spark, rows),
        width,
        percent / 100,
        count_links=True,
        block_shingles=3000,
    )
    assert Counter(map(tuple, components_df.collect())) == reference_classes(
        rows, width, percent, count_links=True
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, " ".join(words[2:]))]
    components = defaultdict(set)
    for row in find_similarity_components(
        create_documents_df(spark, rows), 1, 0.9
    ).collect():
        components[row.component_id].add(row.doc_id)
    assert components == {1: {1, 2}, 3: {3}}


def test_edge_case_rows(odd_docs):
    actual = find_similarity_components(odd_docs, count_links=True).collect()
    assert Counter(map(tuple, actual)) == reference_classes(
        EDGE_CASE_ROWS, 5, 80, count_links=True
    )
    duplicates = {(5, "ONE"), (None, generate_text(7))}
    expected = {
        row for row in odd_docs.collect() if (row.doc_id, row.text) not in duplicates
    }
    assert Counter(drop_near_duplicates(odd_docs).collect()) == Counter(expected)


def test_empty_input(no_docs):
    assert find_similarity_components(no_docs).count() == 0
