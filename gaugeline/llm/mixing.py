"""Mix sources to target weights with entropy balancing (Hainmueller, 2012), using only DataFrame operations.

The sampling rates minimise relative entropy from a uniform rate of 1, subject to meeting each source's target and
preserving the corpus distribution of selected traits, such as language and length. Each rate has the form
exp(source multiplier + the document's trait multipliers), capped at the repeat limit, where the multipliers minimise
a convex dual objective. Newton's method solves for them on word counts per cell (a source and combination of traits).
The source multipliers stay in DataFrames; only the reduced trait system, the Schur complement, is solved on the driver.
"""

from collections.abc import Sequence
from functools import partial
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.frames import row_key, with_prefix_sum, unique_column_name
from gaugeline.operators.skew import salted_join
from gaugeline.sources.scratch import Materializer, materialize, scratch_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Trait values below this share of all words are unconstrained, which limits each column to 100 constraints.
_MIN_TRAIT_SHARE = 0.01

# Ridge penalty that relaxes trait constraints when they conflict with targets, e.g. a language with a single source.
_TRAIT_REGULARIZATION = 0.05

_STEP_LENGTHS = (1.0, 0.5, 0.25, 0.1, 0.02, 0.0)
_MAX_LOG_STEP = 2.0
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def word_count(text: Column | str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, ordering sources by code point, nulls last.

    There can be as many sources as hosts in a crawl, so they are numbered with a range-partitioned prefix sum.
    """
    sources = (
        docs.select("source").distinct().withColumn("is_null", F.col("source").isNull())
    )
    indexed = with_prefix_sum(
        sources,
        [],
        ["is_null", "source"],
        F.lit(1),
        partial(materialize, purpose="sources"),
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        F.col("before") % len(weight_cycle)
    ]
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    traits: Sequence[str] = (),
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target`, `rate` and integer `copies`.

    `budget` times the total word count is allocated to sources in proportion to their `weight` in `weights`. Targets
    are capped at `max_repeats` times the source size, and the excess is redistributed to other sources. The word shares
    of document lengths and of the `traits` columns are preserved as far as the targets allow. Each source's sampled
    word count is within half a document of its target.

    Null sources and null traits are treated as ordinary values. Sources without a positive weight are not sampled.
    Null or blank text has size 0, and its copy count depends only on its rate. Text is never truncated. Duplicate rows
    and rows without an id are planned individually. Empty input returns no rows. Ties are broken by a hash seeded with
    `seed`, so results are deterministic. Other columns are ignored, regardless of name.
    """
    plan = _build_plan(docs, weights, traits, budget, max_repeats, seed)
    return plan.selectExpr(
        "row.doc_id",
        "source.name AS source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    traits: Sequence[str] = (),
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` according to the copy counts from `plan_mix`, preserving all columns."""
    key_col, plan_col, copies_col = (
        unique_column_name(docs, name) for name in ("key", "plan", "copies")
    )
    plan_by_key = _build_plan(docs, weights, traits, budget, max_repeats, seed).groupBy(
        F.col("row").alias(key_col)
    )
    totals = plan_by_key.agg(
        F.struct(F.sum("copies").alias("copies"), F.count("*").alias("rows")).alias(
            plan_col
        )
    )
    joined = docs.withColumn(key_col, row_key("source", *traits)).join(totals, key_col)
    dup_index = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    allocated = joined.withColumn(
        copies_col,
        F.floor((F.col(plan_col).copies + dup_index) / F.col(plan_col).rows).cast(
            "int"
        ),
    )
    return allocated.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(key_col, plan_col, copies_col)


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    traits: Sequence[str],
    budget: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_repeats < 1:
        raise ValueError("budget must not be negative and max_repeats be at least 1")
    source = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    trait_hashes = (
        F.array(*(F.xxhash64(F.lit(name), name) for name in traits))
        .cast("array<bigint>")
        .alias("traits")
    )
    doc_sizes = docs.select(
        row_key("source", *traits).alias("row"),
        source,
        word_count().alias("size"),
        trait_hashes,
    )
    length_bucket = F.floor(F.log2(F.col("size") + 1) / 2)
    with scratch_tables(docs.sparkSession, "mixing") as store:
        rows = store(
            doc_sizes.withColumn("traits", F.array_append("traits", length_bucket))
        )
        cells = store(
            rows.groupBy("source", "traits").agg(
                F.sum("size").alias("words"), F.count("*").alias("rows")
            )
        )
        source_weights = weights.groupBy(source).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            cells.groupBy("source")
            .agg(F.sum("words").alias("source_size"))
            .join(source_weights, "source", "left")
        )
        targets = _allocate_budget(store(sources), budget, max_repeats)
        rates = _solve_sampling_rates(
            store(cells.join(targets, "source")), max_repeats, store
        )

        cell_key = F.struct("source", "traits").alias("cell")
        guaranteed_words = (
            F.sum(F.floor("rate") * F.col("words"))
            .over(Window.partitionBy("source"))
            .alias("certain")
        )
        rate_lookup = store(
            rates.select(
                cell_key, "rows", "source_size", "target", "rate", guaranteed_words
            )
        )
        doc_rates = salted_join(
            rows.select("row", "source", "size", cell_key),
            rate_lookup,
            "cell",
            "rows",
            "row",
        )
        return materialize(
            _round_to_copies(doc_rates.drop("cell", "rows"), seed, store), "mix"
        )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Compute each source's `target` by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * float(max_repeats)
    per_weight = 0.0
    while True:
        is_capped = weight * per_weight >= limit
        remaining_budget = F.sum("source_size") * budget - F.zeroifnull(
            F.sum(F.when(is_capped, limit))
        )
        next_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_per_weight is None or next_per_weight <= per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * per_weight, limit).alias("target"),
            )
        per_weight = next_per_weight


def _solve_sampling_rates(
    cells: DataFrame, max_repeats: int, store: Materializer
) -> DataFrame:
    """Add each cell's `rate`, solved with damped Newton steps on `log_rate`, the sum of the cell's multipliers."""
    base_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    total_words, target_words = cells.agg(
        F.sum("words"), F.sum(F.col("words") * base_rate)
    ).first()
    if not target_words:
        return cells.withColumn("rate", base_rate)
    by_trait = (
        cells.select(F.explode("traits").alias("trait"), "words")
        .groupBy("trait")
        .agg(F.sum("words").alias("n"))
    )
    constrained_traits = dict(
        sorted(by_trait.filter(F.col("n") >= _MIN_TRAIT_SHARE * total_words).collect())
    )
    trait_targets = np.array(list(constrained_traits.values())) * (
        target_words / total_words
    )
    trait_ids = F.lit(list(constrained_traits)).cast("array<bigint>")
    trait_indices = F.filter(
        F.transform("traits", lambda trait: F.array_position(trait_ids, trait) - 1),
        lambda i: i >= 0,
    )
    is_free = (base_rate > 0) & (base_rate < max_repeats)
    rate = F.when(
        is_free, F.least(F.exp("log_rate"), F.lit(float(max_repeats)))
    ).otherwise(base_rate)

    state = cells.withColumns(
        {
            "places": trait_indices.cast("array<int>"),
            "free": is_free,
            "log_rate": F.log(base_rate),
        }
    )
    multipliers, ridge = (
        np.zeros(len(constrained_traits)),
        _TRAIT_REGULARIZATION * trait_targets,
    )
    for _ in range(_MAX_ITERATIONS):
        state = store(_with_derivatives(state.withColumn("rate", rate), max_repeats))
        sampled_words, excess_words, hessian, max_target_error = _build_trait_system(
            state, len(constrained_traits)
        )
        gradient = sampled_words - trait_targets + ridge * multipliers
        if max(max_target_error, np.abs(gradient / trait_targets).max()) < _TOLERANCE:
            break
        direction = np.linalg.solve(hessian + np.diag(ridge), excess_words - gradient)
        with_steps = state.withColumn("step", _cell_steps(direction))
        trait_terms = [
            ridge @ (multipliers + step_length * direction) ** 2 / 2
            - step_length * (trait_targets @ direction)
            for step_length in _STEP_LENGTHS
        ]
        cell_terms = with_steps.agg(
            *(
                F.sum(_dual_objective(step_length, direction, max_repeats))
                for step_length in _STEP_LENGTHS
            )
        ).first()
        step_length = _STEP_LENGTHS[int(np.argmin(np.add(cell_terms, trait_terms)))]
        if not step_length:
            break
        multipliers += step_length * direction
        state = with_steps.withColumn(
            "log_rate", F.col("log_rate") + step_length * F.col("step")
        ).drop("step")
    # Floating-point sums depend on row order, so round the rates to keep the plan deterministic.
    return state.select(*cells.columns, F.round(rate, 9).alias("rate"))


def _with_derivatives(cells: DataFrame, max_repeats: int) -> DataFrame:
    """Add each cell's `curvature`, plus its source's dual gradient (`excess`) and `source_curvature`.

    Cells at the repeat limit keep a small nonzero curvature so that a source can recover if all its cells overshoot.
    """
    source_window = Window.partitionBy("source")
    sampled_words = F.col("words") * F.col("rate")
    curvature = F.when(
        F.col("free"),
        sampled_words * F.when(F.col("rate") < max_repeats, 1.0).otherwise(1e-3),
    ).otherwise(0.0)
    return cells.withColumns(
        {
            "curvature": curvature,
            "excess": F.sum(sampled_words).over(source_window) - F.col("target"),
            "source_curvature": F.sum(curvature).over(source_window),
        }
    )


def _build_trait_system(
    cells: DataFrame, n_traits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Build the reduced Newton system for the traits by eliminating the source multipliers.

    Returns the sampled word count per trait, the portion of it attributable to source excess, the reduced Hessian, and
    the maximum relative error against a source target.
    """
    by_trait = cells.withColumn("i", F.explode("places"))
    trait_pairs = by_trait.select(
        "i", F.explode("places").alias("j"), F.col("curvature").alias("hessian")
    )
    per_source = by_trait.groupBy(
        "source", "target", "excess", "source_curvature", "i"
    ).agg(
        F.sum("curvature").alias("coupling"),
        F.sum(F.col("words") * F.col("rate")).alias("taken"),
    )
    per_source = per_source.withColumn(
        "share", F.zeroifnull(F.try_divide("coupling", "source_curvature"))
    )
    couplings = F.collect_list(F.struct(F.col("i").alias("j"), "coupling")).over(
        Window.partitionBy("source")
    )
    coupling_pairs = per_source.select("i", "share", couplings.alias("others")).select(
        "i", "share", F.inline("others")
    )
    schur_correction = coupling_pairs.select(
        "i", "j", (-F.col("share") * F.col("coupling")).alias("hessian")
    )
    totals = per_source.select(
        "i",
        F.col("i").alias("j"),
        "taken",
        (F.col("share") * F.col("excess")).alias("explained"),
        F.abs(F.try_divide("excess", "target")).alias("miss"),
    )
    terms = (
        trait_pairs.union(schur_correction)
        .unionByName(totals, allowMissingColumns=True)
        .fillna(0.0)
    )
    entries = terms.groupBy("i", "j").agg(
        F.sum("taken"), F.sum("explained"), F.sum("hessian"), F.max("miss")
    )
    system = np.zeros((4, n_traits, n_traits))
    for i, j, *aggregates in entries.collect():
        system[:, i, j] = aggregates
    return system[0].diagonal(), system[1].diagonal(), system[2], system[3].max()


def _sum_trait_steps(direction: np.ndarray) -> Column:
    """Sum `direction` over a cell's traits."""
    return F.aggregate(
        "places", F.lit(0.0), lambda acc, i: acc + F.lit(direction.tolist())[i]
    )


def _cell_steps(direction: np.ndarray) -> Column:
    """Return the Newton step for a cell's log rate: its trait steps plus the back-substituted source step."""
    max_excess = _MAX_LOG_STEP * F.col("source_curvature")
    trait_effect = F.sum(F.col("curvature") * _sum_trait_steps(direction)).over(
        Window.partitionBy("source")
    )
    source_residual = (
        F.greatest(F.least("excess", max_excess), -max_excess) + trait_effect
    )
    return _sum_trait_steps(direction) - F.zeroifnull(
        F.try_divide(source_residual, "source_curvature")
    )


def _dual_objective(
    step_length: float, direction: np.ndarray, max_repeats: int
) -> Column:
    """Return a cell's contribution to the dual objective after a step of `step_length`, up to a constant."""
    new_log_rate = F.col("log_rate") + step_length * F.col("step")
    log_limit = log(max_repeats)
    conjugate = F.when(new_log_rate < log_limit, F.exp(new_log_rate)).otherwise(
        max_repeats * (1 + new_log_rate - log_limit)
    )
    source_term = (
        F.try_divide("target", "source_size")
        * step_length
        * (F.col("step") - _sum_trait_steps(direction))
    )
    fixed_rate_term = F.col("rate") * step_length * _sum_trait_steps(direction)
    return F.col("words") * F.when(F.col("free"), conjugate - source_term).otherwise(
        fixed_rate_term
    )


def _round_to_copies(doc_rates: DataFrame, seed: int, store: Materializer) -> DataFrame:
    """Round rates up in Pareto sampling order (Rosén, 1997) until the source target is met; round the rest down."""
    fraction = F.col("rate") - F.floor("rate")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row"), 12) + 0.5
    ) / float(1 << 52)
    odds = F.try_divide(uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction)
    with_odds = store(
        doc_rates.withColumn("odds", F.coalesce(odds, F.lit(float("inf"))))
    )
    ranked = with_prefix_sum(
        with_odds, ["source"], ["odds", "row"], F.col("size"), store
    )
    within_target = F.col("certain") + F.col("before") + F.col("size") / 2 <= F.col(
        "target"
    )
    should_round_up = (fraction > 0) & F.when(
        F.col("size") > 0, within_target
    ).otherwise(F.col("odds") < 1)
    return ranked.withColumn(
        "copies", F.floor("rate") + should_round_up.cast("long")
    ).drop("odds", "certain", "before")
