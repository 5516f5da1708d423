import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import queries
from gaugeline.llm.decontamination import (
    PASSAGE_CHARS,
    drop_contaminated,
    find_contamination,
)
from gaugeline.llm.edit_distance import min_substring_distances
from tests.llm.corpus import create_documents_df, generate_text, table


def create_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def reference_edit_distance(pattern, text):
    offsets = np.arange(len(text) + 1)
    text = np.array(text)
    row = np.zeros(len(text) + 1, int)
    for symbol in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def add_typos(text, num_errors, rng):
    """Return `text` with random deletions, substitutions and insertions."""
    chars = list(text)
    for index in rng.sample(range(len(chars)), num_errors):
        chars[index] = rng.choice(["", "j", chars[index] + "w"])
    return "".join(chars)


def test_bit_parallel_edit_distance_matches_reference_across_64_bit_boundaries():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 2, 31, 63, 64, 65, 127, 128, 129, 200] * 3)
    patterns = rng.integers(1, 4, (30, 200))
    texts = rng.integers(1, 4, (30, 230))
    expected = [
        reference_edit_distance(p[:n], t)
        for p, n, t in zip(patterns, lengths, texts, strict=True)
    ]
    assert min_substring_distances(patterns, lengths, texts).tolist() == expected


@pytest.mark.parametrize(
    ("percent", "block_chars"), [(0, 10_000), (10, 400), (25, 10_000)]
)
def test_reports_all_matches_and_distances_within_error_threshold(
    spark, percent, block_chars
):
    rng = random.Random(percent)
    items = [
        generate_text(1000 + i, num_words)
        for i, num_words in enumerate([6, 7, 9, 14, 25, 40])
    ]
    texts = []
    for i in range(120):
        item = rng.choice(items)
        noisy_item = add_typos(item, rng.randint(0, 1 + len(item) * percent // 70), rng)
        texts.append(
            " ".join(
                [
                    generate_text(i, rng.choice([0, 9])),
                    noisy_item,
                    generate_text(-i, rng.choice([0, 9])),
                ]
            )
        )
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(folded, items))
        if 100 * (distance := reference_edit_distance(list(item), list(folded(text))))
        <= percent * len(item)
    }
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    rows = find_contamination(
        docs_df, benchmark_df, percent / 100, block_chars=block_chars
    ).collect()
    assert {(row.doc_id, *match) for row in rows for match in row.matches} == expected
    assert 30 < sum(row.contaminated for row in rows) < 120


def test_detects_excerpts_only_when_a_passage_is_within_error_threshold(spark):
    rng = random.Random(1)
    item = folded(generate_text(2000, 40))
    last_start = len(item) - PASSAGE_CHARS
    passages = [list(item[start:][:PASSAGE_CHARS]) for start in range(last_start + 1)]
    excerpts = [
        item[rng.randrange(last_start) :][: rng.randint(50, 130)] for _ in range(60)
    ]
    texts = [
        f"{generate_text(n, 5)} {add_typos(excerpt, rng.randint(0, 6), rng)}"
        for n, excerpt in enumerate(excerpts)
    ]
    expected_flags = [
        any(
            10 * reference_edit_distance(p, list(folded(text))) <= PASSAGE_CHARS
            for p in passages
        )
        for text in texts
    ]
    docs_df = create_documents_df(spark, enumerate([*texts, item]))
    benchmark_df = create_benchmark_df(spark, [(7, item)])
    *rows, full_match_row = sorted(
        find_contamination(docs_df, benchmark_df, passage_chars=PASSAGE_CHARS).collect()
    )
    assert [row[1:] for row in rows] == [
        (is_contaminated, [], [7] * is_contaminated)
        for is_contaminated in expected_flags
    ]
    assert full_match_row[1:] == (True, [(7, 0)], [])
    assert 10 < sum(expected_flags) < 50
    assert drop_contaminated(
        docs_df, benchmark_df, passage_chars=PASSAGE_CHARS
    ).count() == expected_flags.count(False)


def test_detects_excerpt_of_one_and_a_half_passages_at_any_offset(spark):
    item = folded(generate_text(2001, 40))
    length = 3 * PASSAGE_CHARS // 2
    docs_df = create_documents_df(
        spark,
        ((start, item[start:][:length]) for start in range(len(item) - length + 1)),
    )
    assert (
        drop_contaminated(
            docs_df,
            create_benchmark_df(spark, [(1, item)]),
            passage_chars=PASSAGE_CHARS,
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("length", "errors"), [(PASSAGE_CHARS, 0), (PASSAGE_CHARS, 7), (45, 4)]
)
def test_detects_single_passage_excerpt_at_any_offset(spark, length, errors):
    rng = random.Random(2)
    item = folded(generate_text(2002, 40)).replace(" ", "")
    excerpts = [
        add_typos(item[start:][:length], errors, rng)
        for start in range(len(item) - length + 1)
    ]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(excerpts)),
        create_benchmark_df(spark, [(1, item)]),
        passage_chars=length,
    )
    assert [row.excerpts for row in result_df.collect()] == [[1]] * len(excerpts)


def test_contamination_matches_substring_search_on_sample(
    spark, sample_dir, sample_texts
):
    items = [
        folded(row.text)
        for row in queries.read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    expected = {
        doc_id: sum(map(folded(text).__contains__, items))
        for doc_id, text in sample_texts
    }
    assert {
        row.doc_id: row.n_items
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
    } == expected
    assert any(expected.values())


def test_matching_handles_case_punctuation_and_non_latin_scripts(spark):
    items = [
        "Wie heißt die große Straße, die an der Küste verläuft?",
        "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏闰余成岁律吕调阳云腾致雨",
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            [items[0].upper().replace(" ", "!!\n"), f"一{items[1]}二", items[0][:30]]
        ),
    )
    rows = find_contamination(
        docs_df, create_benchmark_df(spark, enumerate(items))
    ).collect()
    assert {row.doc_id: row.matches for row in rows} == {
        0: [(0, 0)],
        1: [(1, 0)],
        2: [],
    }


@pytest.mark.parametrize("passage_chars", [None, PASSAGE_CHARS])
def test_short_items_require_exact_whole_word_match(spark, passage_chars):
    # The questions and their misspellings are synthetic test data.
    items = ["Who built the red mill?", "天地玄黄宇宙洪荒", "ox", "?!"]
    expected = {
        "Quiz: WHO built the red mill": [(0, 0)],
        "Who built the red millstone?": [],
        "Who bilt the red mill?": [],
        "他说天地玄黄宇宙洪荒而已": [(1, 0)],
        "他说天地玄黄宇宙洪水而已": [],
        "ox and ox": [(2, 0)],
        "box of oxen": [],
        "一头ox也": [(2, 0)],
        "?!": [],
    }
    docs_df = create_documents_df(spark, enumerate(expected))
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    rows = sorted(
        find_contamination(docs_df, benchmark_df, passage_chars=passage_chars).collect()
    )
    assert [row.matches for row in rows] == list(expected.values())


@pytest.mark.parametrize("passage_chars", [None, PASSAGE_CHARS])
def test_edge_case_rows(spark, odd_docs, passage_chars):
    long_doc_suffix = generate_text(9, 60_000)[-300:]
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one"),
            (None, generate_text(8)),
            *[(4, generate_text(6))] * 2,
            (5, long_doc_suffix),
        ],
    )
    rows = find_contamination(
        odd_docs, benchmark_df, passage_chars=passage_chars
    ).collect()
    assert len(rows) == odd_docs.count()
    matches = Counter((row.doc_id, *match) for row in rows for match in row.matches)
    assert matches == {
        (None, None, 0): 1,
        (4, 3, 0): 1,
        (5, 3, 0): 1,
        (6, 4, 0): 2,
        (-9, 5, 0): 1,
    }
    clean_rows = [
        row
        for row in odd_docs.collect()
        if row.doc_id not in (4, 5, 6, -9) and row.text != generate_text(8)
    ]
    assert Counter(
        drop_contaminated(odd_docs, benchmark_df, passage_chars=passage_chars).collect()
    ) == Counter(clean_rows)


def test_empty_input(spark, odd_docs, no_docs):
    assert (
        find_contamination(
            no_docs, create_benchmark_df(spark, [(1, generate_text(1))])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(odd_docs, create_benchmark_df(spark, [])).count()
        == odd_docs.count()
    )
    assert (
        drop_contaminated(
            odd_docs, create_benchmark_df(spark, []), passage_chars=PASSAGE_CHARS
        ).count()
        == odd_docs.count()
    )
