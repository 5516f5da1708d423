import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from gaugeline.llm import queries, simple8b, tokenizing
from gaugeline.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

ANY_WIDTH_INTEGERS = st.integers(0, 63).flatmap(
    lambda bits: st.integers(-(bits // 63) << 63, (1 << bits) - 1)
)
RUNS = st.tuples(ANY_WIDTH_INTEGERS, st.integers(1, 300))


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(RUNS, max_size=6), max_size=4))
def test_simple8b_blocks_round_trip_independently(runs):
    blocks = [[value for value, count in block for _ in range(count)] for block in runs]
    values = np.array([value for block in blocks for value in block], np.int64)
    words, offsets = simple8b.encode(
        values, np.array([len(block) for block in blocks], np.int64)
    )
    assert simple8b.decode(words).tolist() == values.tolist()
    assert [
        simple8b.decode(words[start:stop]).tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ] == blocks


def test_simple8b_words_match_documented_bit_layout():
    words, _ = simple8b.encode(
        np.array([*[0] * 240, 1, 2, 3, 32767, 40000, 5, 6, -1]), np.array([248])
    )
    assert words.tolist() == [
        0,
        12 << 60 | 32767 << 45 | 3 << 30 | 2 << 15 | 1,
        13 << 60 | 6 << 40 | 5 << 20 | 40000,
        0b1111,
        2**64 - 1,
    ]


def test_round_trip_matches_reference_tokenizer_on_sample(
    spark, sample_dir, sample_texts
):
    doc_ids, texts = zip(*sorted(sample_texts), strict=True)
    expected, start = [], 0
    for doc_id, tokens in zip(doc_ids, reference_token_ids(texts), strict=True):
        expected.append(
            (doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        )
        start += len(tokens)
    assert (
        sorted(map(tuple, queries.token_round_trip(spark, sample_dir).collect()))
        == expected
    )


def test_cached_word_encoding_matches_full_text_encoding_after_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 3000)
    with open(tokenizer_file(), encoding="utf-8") as json_file:
        encoder = tokenizing.TextEncoder(json_file.read())
    edge_cases = [
        "e \u0301a e\u0301",
        "ΟΔΟΣ Σ",
        "a<|endoftext|>b <|startoftext|>",
        "x\x1cy\x85z\u2003w",
        "it 's 'll",
    ]
    assert encoder.by_word
    for seed in range(5):
        texts = [generate_text(seed), *edge_cases, " ", ""]
        token_ids, counts = encoder.encode(pa.array(texts))
        assert [
            [*doc_tokens, 1]
            for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows(spark, odd_docs, tmp_path, name):
    write_token_files(odd_docs, str(tmp_path), tokenizer_file(name), 1)
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        EDGE_CASE_ROWS,
        reference_token_ids([row[1] for row in EDGE_CASE_ROWS], name),
        strict=True,
    )
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (row[0], *token_ids) for row, token_ids in expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        10,
        2**62,
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]


def test_reads_arbitrary_token_ranges(spark, tmp_path):
    texts = [generate_text(seed, 300) for seed in range(6)]
    write_token_files(
        create_documents_df(spark, enumerate(texts)), str(tmp_path), tokenizer_file(), 1
    )
    corpus_tokens = [
        token for token_ids in reference_token_ids(texts) for token in token_ids
    ]
    for start, stop in [
        (0, 1),
        (256, 512),
        (700, 3000),
        (9, 9),
        (len(corpus_tokens) - 5, 10**9),
        (10**8, 10**9),
    ]:
        chunks = read_token_range(spark, str(tmp_path), start, stop).collect()
        assert [token for row in sorted(chunks) for token in row.ids] == corpus_tokens[
            start:stop
        ]


def test_empty_input_writes_empty_files_and_overwrite_raises(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_file(), 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(no_docs, str(tmp_path), tokenizer_file(), 1)
