"""Rule-based document quality filtering, with host blocking based on document failure rates."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import (
    ROW_KEY,
    Texts,
    map_slices,
    mix64,
    counts_to_parent_indices,
    run_start_mask,
    hash_windows,
)
from gaugeline.llm.frames import row_key, unique_column_name
from gaugeline.operators.skew import salted_join
from gaugeline.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)

# Maps each rule name to its failure condition, a SQL predicate over the quality metrics.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "stutter": "100 * n_stutters > 30 * n_words",
}

# Lower and upper bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, expressed as pseudo-counts of failures and passes."""

    failures: float
    passes: float


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `QUALITY_METRICS`, `failed_rules`, `host_failure_rate`, `host_blocked` and `kept`.

    A document is kept if it passes every rule and its host is not blocked (see `evaluate_hosts`). Null or empty text
    has no words and fails `too_short`. Text is never truncated. A null host is never blocked and has a null rate.
    Every row is evaluated and counted, including duplicates and rows without an id. Empty input returns no rows.
    A metric exactly at its threshold passes. Other columns are ignored, regardless of name.
    """
    evaluated = _evaluate_quality(docs, host, rules, max_failure_rate)
    return evaluated.select(
        "row.doc_id",
        *QUALITY_METRICS,
        "failed_rules",
        "host_failure_rate",
        "host_blocked",
        "kept",
    )


def filter_by_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, preserving all columns and duplicate rows."""
    key_col = unique_column_name(docs, "key")
    rejected = _evaluate_quality(docs, host, rules, max_failure_rate).filter(
        ~F.col("kept")
    )
    keyed = docs.withColumn(key_col, F.struct(row_key().alias("row"), _host_name(host)))
    return keyed.join(
        rejected.select(F.struct("row", "host").alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


def evaluate_hosts(hosts: DataFrame, max_failure_rate: float) -> DataFrame:
    """Add `host_failure_rate` and `host_blocked` to per-host counts of `documents` and `failures`.

    The rate is the posterior mean under a prior fitted to all hosts, so small hosts shrink toward the average rate. A
    host is blocked if both its observed rate and its posterior mean minus two standard deviations exceed the limit.
    """
    prior = fit_prior(hosts)
    posterior_count = F.col("documents") + (prior.failures + prior.passes)
    posterior_mean = (F.col("failures") + prior.failures) / posterior_count
    lower_bound = posterior_mean - 2 * F.sqrt(
        posterior_mean * (1 - posterior_mean) / (posterior_count + 1)
    )
    is_blocked = (
        F.least(lower_bound, F.col("failures") / F.col("documents")) > max_failure_rate
    )
    return hosts.withColumns(
        {"host_failure_rate": posterior_mean, "host_blocked": is_blocked}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the overdispersion in host failure rates using the method of moments.

    Hosts are weighted equally so that a very large host does not dominate the prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_count = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    min_strength, strength = _PRIOR_STRENGTH
    if variance and mean_inverse_count < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
            1 - mean_inverse_count
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _host_name(host: Column | str) -> Column:
    return (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")


def _evaluate_quality(
    docs: DataFrame,
    host: Column | str,
    rules: Mapping[str, str],
    max_failure_rate: float,
) -> DataFrame:
    schema = ", ".join(
        [ROW_KEY, "host string", *(f"{name} bigint" for name in QUALITY_METRICS)]
    )
    metrics = map_slices(
        docs.select(row_key().alias("row"), _host_name(host), "text"),
        _compute_metrics,
        schema,
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(condition), name) for name, condition in rules.items()))
    )
    rule_results = materialize(
        metrics.withColumn("failed_rules", failed_rules.cast("array<string>")),
        "quality",
    )
    by_host = rule_results.filter(F.col("host").isNotNull()).groupBy("host")
    hosts = by_host.agg(
        F.count("*").alias("documents"),
        F.count_if(F.size("failed_rules") > 0).alias("failures"),
    )
    host_results = evaluate_hosts(materialize(hosts, "hosts"), max_failure_rate)
    with_host = salted_join(rule_results, host_results, "host", "documents", "row")
    without_host = rule_results.filter(F.col("host").isNull()).withColumn(
        "host_blocked", F.lit(False)
    )
    evaluated = with_host.unionByName(without_host, allowMissingColumns=True)
    return evaluated.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    )


def _compute_metrics(batch: pa.RecordBatch) -> Iterator[list]:
    texts = Texts.of(batch["text"])
    words, n_words = texts.words()
    doc_indices = counts_to_parent_indices(n_words)
    is_char_start = texts.data & 0xC0 != 0x80
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    repeats_previous_word = ~(run_start_mask(words) | run_start_mask(doc_indices))
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    ]
    yield [
        batch["row"],
        batch["host"],
        n_words,
        texts.count(texts.in_words() & is_char_start),
        texts.count(is_symbol),
        [len(lines) for lines in lines_by_doc],
        [len(lines) - len(set(lines)) for lines in lines_by_doc],
        np.bincount(
            doc_indices[_in_repeated_window(words, n_words)], minlength=len(n_words)
        ),
        np.bincount(doc_indices[repeats_previous_word], minlength=len(n_words)),
    ]


def _in_repeated_window(words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any n-gram that occurs at least twice in the same document."""
    hashes, window_starts, n_windows = hash_windows(words, n_words, REPEAT_WINDOW)
    hashes += np.repeat(mix64(np.arange(len(n_words))), n_windows)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated_starts = window_starts[counts[inverse] > 1]
    covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
