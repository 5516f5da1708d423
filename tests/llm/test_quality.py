import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from gaugeline.llm import queries
from gaugeline.llm.quality import fit_prior, evaluate_documents, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    table,
    split_words,
)

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(doc_id, text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_sample(spark, sample_dir, sample_texts):
    rows = queries.document_quality(spark, sample_dir).collect()
    assert {row[:6] for row in rows} == {
        reference_metrics(*row) for row in sample_texts
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_filter_decisions_match_held_out_labels(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    rows = (
        queries.document_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows)


def test_drops_low_quality_host_but_keeps_small_host_after_smoothing(spark):
    host_counts = {
        "farm": (100, 90),
        "unlucky": (3, 2),
        None: (50, 45),
        **{f"site{n}": (30, n % 4) for n in range(12)},
    }
    host_texts = [
        (host, "junk" if n < failures else generate_text(n))
        for host, (size, failures) in host_counts.items()
        for n in range(size)
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text, host) for doc_id, (host, text) in enumerate(host_texts)]
    )
    retained_counts = Counter(
        row.source for row in filter_by_quality(docs_df).collect()
    )
    assert retained_counts == {
        host: size - failures
        for host, (size, failures) in host_counts.items()
        if host != "farm"
    }
    failure_rates = {
        host_texts[row.doc_id][0]: row.host_failure_rate
        for row in evaluate_documents(docs_df).collect()
    }
    assert (
        failure_rates[None] is None
        and 0.1 < failure_rates["unlucky"] < 0.6
        and failure_rates["farm"] > 0.85
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(1)
    sizes = rng.choices(range(2, 90), k=4000)
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    prior = fit_prior(
        table(spark, host_counts, documents=pa.int64(), failures=pa.int64())
    )
    assert (prior.failures, prior.passes) == pytest.approx((2, 8), rel=0.12)


def test_edge_case_rows(odd_docs):
    assert Counter(
        map(tuple, evaluate_documents(odd_docs).select(COLUMNS).collect())
    ) == Counter(reference_metrics(*row[:2]) for row in EDGE_CASE_ROWS)
    filtered_df = filter_by_quality(odd_docs)
    assert Counter(filtered_df.collect()) == Counter(
        row for row in odd_docs.collect() if len(split_words(row.text)) >= 10
    )


def test_empty_input(no_docs):
    assert (
        evaluate_documents(no_docs).count() == filter_by_quality(no_docs).count() == 0
    )
