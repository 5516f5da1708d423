import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gaugeline.llm import queries
from gaugeline.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from gaugeline.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    table,
    split_words,
)


def create_weights_df(spark, **weights):
    return table(spark, weights.items(), source=pa.string(), weight=pa.float64())


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * size_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_cyclic_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            target, rel=1e-3
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_mix_meets_targets_on_sample(spark, sample_dir, sample_texts):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert sorted(row[:2] for row in plan) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text in sample_texts
    )
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_meets_cyclic_targets(plan)


def test_cyclic_weights_continue_across_range_partitions(spark):
    sources = [*sorted(f"{prefix}{i}" for prefix in "aZé😀" for i in range(250)), None]
    docs_df = create_documents_df(
        spark, [(1, "text", source) for source in sources * 2]
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = assign_cyclic_weights(docs_df, (1, 2, 3)).collect()
    assert Counter(weights) == Counter(
        (source, 1 + i % 3) for i, source in enumerate(sources)
    )


def test_mix_preserves_language_distribution_when_reweighting_sources(spark):
    strata = (
        [("a", "en")] * 900
        + [("a", "de")] * 300
        + [("b", "en")] * 300
        + [("b", "de")] * 900
    )
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 20), *stratum)
            for doc_id, stratum in enumerate(strata)
        ],
    )
    plan = plan_mix(docs_df, create_weights_df(spark, a=3, b=1), ["lang"]).collect()
    english_fraction = sum(
        row.copies for row in plan if strata[row.doc_id][1] == "en"
    ) / sum(row.copies for row in plan)
    rates = {strata[row.doc_id]: row.rate for row in plan}
    assert english_fraction == pytest.approx(
        0.5, abs=0.025
    ), "one rate per source would give 0.625"
    assert rates["a", "de"] / rates["a", "en"] == pytest.approx(
        rates["b", "de"] / rates["b", "en"]
    )
    assert sorted(
        plan_mix(
            docs_df.repartition(2), create_weights_df(spark, a=3, b=1), ["lang"]
        ).collect()
    ) == sorted(plan)


def test_source_targets_override_stratification_and_upsampling_is_capped(spark):
    sources = ["Z"] * 600 + ["a"] * 5 + ["é"] * 130 + [None] * 200
    docs_df = create_documents_df(
        spark,
        [
            (n, generate_text(n, 5 + n % 90), source, source)
            for n, source in enumerate(sources)
        ],
    )
    plan = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), ["lang"]
    ).collect()
    assert_meets_cyclic_targets(plan)
    assert {row.copies for row in plan if row.source in ("a", "é")} == {3}


def test_excludes_unweighted_sources_and_scales_output_by_budget(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, "two words", "ab"[doc_id % 2]) for doc_id in range(100)]
    )
    assert Counter(
        row.source
        for row in mix_sources(
            docs_df, create_weights_df(spark, a=1), budget=0.7
        ).collect()
    ) == {"a": 70}


def test_edge_case_rows(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, (1, 2, 3))
    plan = plan_mix(odd_docs, weights_df, ["lang"]).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    assert_meets_cyclic_targets(plan)
    mixed_rows = mix_sources(odd_docs, weights_df, ["lang"]).collect()
    assert set(mixed_rows) <= set(odd_docs.collect())
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_empty_input(no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs, (1, 2, 3))).count() == 0
