"""URL classification by explicit rules, falling back to logistic regression on hashed character n-grams."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import (
    Texts,
    map_slices,
    mix64,
    counts_to_parent_indices,
    hash_windows,
)
from gaugeline.llm.frames import sample_per_label

GRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 18

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule matching URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights for the 2 ** FEATURE_BITS n-gram hash buckets (2 MB in total), plus a bias."""

    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class _Features:
    """A sparse feature matrix in COO format, with one L2-normalised row per URL."""

    rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, hosts: pa.Array, paths: pa.Array) -> "_Features":
        flat_indices = []
        for field_index, texts in enumerate(map(Texts.of, (hosts, paths))):
            byte_hashes = mix64(texts.data + np.uint64(256 * field_index + 1))
            for ngram_size in GRAM_SIZES:
                hashes, _, counts = hash_windows(
                    byte_hashes, texts.lengths + 1, ngram_size
                )
                flat_indices.append(
                    counts_to_parent_indices(counts) << FEATURE_BITS
                    | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
                )
        unique_indices, term_counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row = unique_indices >> FEATURE_BITS
        return cls(
            len(hosts),
            row,
            unique_indices % (1 << FEATURE_BITS),
            term_counts / np.sqrt(np.bincount(row, term_counts**2))[row],
        )

    def probabilities(self, weights: np.ndarray, bias: float) -> np.ndarray:
        logits = bias + np.bincount(
            self.row, weights[self.column] * self.value, self.rows
        )
        return (1 + np.tanh(logits / 2)) / 2


def url_host(url: Column | str) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lower-casing A-Z. Empty if absent."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def train_url_model(
    labelled: DataFrame,
    max_per_class: int = 5000,
    prior: float = 0.05,
    l2_penalty: float = 1e-5,
    iterations: int = 200,
) -> UrlModel:
    """Train on a table of `url` and boolean `blocked`, using at most `max_per_class` distinct URLs per class.

    Class weights are balanced. The bias is not fitted but fixed by `prior`, the block probability of a URL unlike any
    training example, so that URLs are not blocked just for being unseen. Rows with a null URL or label are ignored.
    If either class has no examples, training is skipped and the model predicts the prior for every URL.
    """
    non_null = labelled.select("url", F.col("blocked").cast("boolean")).dropna()
    examples = sample_per_label(
        non_null.select(*_host_and_path(), "blocked"), "blocked", max_per_class
    )
    is_blocked = np.array([example.blocked for example in examples], bool)
    weights = lookahead = np.zeros(1 << FEATURE_BITS)
    bias = log(prior / (1 - prior))
    if is_blocked.all() or not is_blocked.any():
        return UrlModel(weights, bias)
    features = _Features.of(
        *(
            pa.array([example[name] for example in examples])
            for name in ("host", "path")
        )
    )
    sample_weights = 0.5 / np.where(is_blocked, is_blocked.sum(), (~is_blocked).sum())
    # Nesterov accelerated gradient. L2-normalised rows bound the loss curvature by 1/4, allowing a step size of 4.
    for iteration in range(iterations):
        errors = sample_weights * (features.probabilities(lookahead, bias) - is_blocked)
        gradient = np.bincount(
            features.column, errors[features.row] * features.value, 1 << FEATURE_BITS
        )
        prev_weights = weights
        weights = lookahead - 4 * (gradient + l2_penalty * lookahead)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return UrlModel(weights, bias)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` for each (`page_id`, `url`) row.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is null and the URL is
    blocked if its probability exceeds `threshold`. A null URL, or one without `://`, has an empty host and path and is
    classified by the model. URLs are never truncated. Every row is classified, including duplicates and null ids.
    Empty input produces empty output. Extra columns are ignored, regardless of name.
    """
    model_broadcast = pages.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
        features = _Features.of(batch["host"], batch["path"])
        yield [
            *batch.columns[:3],
            features.probabilities(
                model_broadcast.value.weights, model_broadcast.value.bias
            ),
        ]

    parsed = pages.select(F.col("page_id").cast("long"), *_host_and_path(), "url")
    scored = map_slices(
        parsed,
        score_batch,
        "page_id bigint, host string, path string, block_probability double",
        "url",
    )
    with_rule_match = scored.withColumn("fit", _match_longest_rule(rules))
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
    return with_rule_match.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_probability"
    )


def _host_and_path() -> list[Column]:
    return [url_host("url").alias("host"), url_path("url").alias("path")]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dot_prefixed_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
