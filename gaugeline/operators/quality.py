"""Data quality audits: rejected rows, the machines that send them, and the impact of rule changes."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import is_above, percent, rounded_percent
from gaugeline.operators.metrics import group_by_machine_minute
from gaugeline.operators.shaping import count_sparse_duplicates, explode_records
from gaugeline.operators.synthetic import FAULTS
from gaugeline.operators.validation import (
    build_violation_flags,
    is_valid,
    normalize_readings,
    with_event_time,
)
from gaugeline.schemas import BRONZE, SENSORS, SILVER
from gaugeline.settings import DEFAULT_RULES, OVERHEAT_LIMIT, Rules


def find_corrupt_readings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw rows that show a known fault in their id, temperature, status or timestamp."""
    return raw.filter(
        _has_known_fault(rules) | FAULTS["bad_timestamp"].is_present()
    ).select(*BRONZE.names)


def audit_nulls(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarise normalised readings in one row: row count, null count per column and count of rows with a known fault."""
    return readings.agg(
        *(
            aggregate.alias(name)
            for name, aggregate in _build_audit_aggregates(F.lit(True), rules).items()
        )
    )


def layer_null_audit(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute `audit_nulls` before and after cleaning in a single scan, with one row per `layer`."""
    flagged = normalize_readings(raw, rules).withColumn("is_valid", is_valid(rules))
    layer_filters = {"normalized": F.lit(True), "silver": F.col("is_valid")}
    return flagged.select(
        explode_records(
            {"layer": layer, **_build_audit_aggregates(row_filter, rules)}
            for layer, row_filter in layer_filters.items()
        )
    )


def _build_audit_aggregates(row_filter: Column, rules: Rules) -> dict[str, Column]:
    return {
        "row_count": F.count_if(row_filter),
        **{
            f"{column}_nulls": F.sum(F.when(row_filter, F.isnull(column).cast("long")))
            for column in SILVER.names
        },
        "corrupt_rows": F.count_if(
            row_filter & (_has_known_fault(rules) | F.isnull("event_time"))
        ),
    }


def _has_known_fault(rules: Rules) -> Column:
    exceeds_max_temperature = is_above("temperature", rules.temperature[1])
    return (
        F.isnull("machine_id")
        | exceeds_max_temperature
        | FAULTS["invalid_status"].is_present()
    )


def count_rule_failures(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count per rule, in a single scan, the rows that fail it, have a null in its field, or fail only that rule."""
    violation_flags = build_violation_flags(rules)
    violation_count = reduce(
        operator.add, (flag.cast("int") for flag in violation_flags.values())
    )
    flagged = with_event_time(raw).withColumn("rules_broken", violation_count)
    return flagged.select(
        explode_records(
            {
                "rule_name": name,
                "failed_rows": F.count_if(flag),
                "null_rows": F.count_if(
                    F.isnull(name) if name in BRONZE.names else F.lit(False)
                ),
                "sole_cause_rows": F.count_if(flag & (F.col("rules_broken") == 1)),
                "failed_pct": percent(F.count_if(flag), F.count("*")),
            }
            for name, flag in violation_flags.items()
        )
    )


def quality_scorecard(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each machine's quality rate, duplicate count and most violated rule. Ties go to the earlier rule."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    violation_flags = build_violation_flags(rules)
    machine_stats = (
        with_event_time(count_sparse_duplicates(raw.select(*BRONZE.names)))
        .groupBy("machine_id")
        .agg(
            F.sum("copies").alias("bronze_rows"),
            count_rows_where(is_valid(rules)).alias("valid_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.array(
                *(count_rows_where(flag) for flag in violation_flags.values())
            ).alias("failures"),
        )
    )
    max_failures = F.array_max("failures")
    top_rule = F.element_at(
        F.lit(list(violation_flags)),
        F.array_position("failures", max_failures).cast("int"),
    )
    return machine_stats.select(
        "machine_id",
        "bronze_rows",
        "valid_rows",
        rounded_percent(F.col("valid_rows"), F.col("bronze_rows")).alias(
            "quality_rate_pct"
        ),
        "repeated_rows",
        F.when(max_failures > 0, top_rule).alias("top_failed_rule"),
    )


def resolve_conflicts(clean: DataFrame) -> DataFrame:
    """Deduplicate readings by machine and event time, keeping the latest `landed_at`, then the greatest values.

    `clean` must have a `landed_at` column.
    """
    versions = clean.groupBy(*SILVER.names).agg(
        F.max("landed_at").alias("landed_at"), F.count("*").alias("copies")
    )
    deduplicated = versions.groupBy("event_time", "machine_id").agg(
        F.max(F.struct("landed_at", *SENSORS, "status")).alias("winner"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    resolved_columns = [
        f"winner.{column}" for column in (*SENSORS, "status", "landed_at")
    ]
    return deduplicated.select(
        "machine_id", "event_time", *resolved_columns, "copies", "versions"
    )


def compute_roster_coverage(
    raw: DataFrame, machines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify every machine in the roster or the readings as `unlisted`, `silent`, `only_invalid` or `reporting`."""
    is_valid_row = is_valid(rules)
    machine_stats = (
        with_event_time(raw.filter(F.col("machine_id").isNotNull()))
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(is_valid_row).alias("valid_rows"),
            F.max(F.when(is_valid_row, F.col("event_time"))).alias("last_event_time"),
        )
    )
    coverage = (
        F.when(F.isnull("is_listed"), "unlisted")
        .when(F.col("bronze_rows") == 0, "silent")
        .when(F.col("valid_rows") == 0, "only_invalid")
        .otherwise("reporting")
    )
    return (
        machine_stats.join(
            machines.select("machine_id", "line_id", F.lit(True).alias("is_listed")),
            "machine_id",
            "full",
        )
        .fillna({"bronze_rows": 0, "valid_rows": 0})
        .select(
            "machine_id",
            "line_id",
            coverage.alias("coverage"),
            "bronze_rows",
            "valid_rows",
            "last_event_time",
        )
    )


def compare_rules(
    raw: DataFrame,
    current_rules: Rules,
    proposed_rules: Rules,
    overheat_limit: float = OVERHEAT_LIMIT,
) -> DataFrame:
    """Count valid readings and overheating minutes under both rule sets, per machine whose validation results differ."""
    valid_before = F.col("before")
    valid_after = F.col("after")
    is_overheating = F.col("temperature") > overheat_limit
    flagged = with_event_time(raw).withColumns(
        {"before": is_valid(current_rules), "after": is_valid(proposed_rules)}
    )
    minute_aggregates = {
        "rows_before": F.count_if(valid_before),
        "rows_after": F.count_if(valid_after),
        "rows_gained": F.count_if(valid_after & ~valid_before),
        "rows_lost": F.count_if(valid_before & ~valid_after),
        "overheating_before": F.bool_or(valid_before & is_overheating).cast("long"),
        "overheating_after": F.bool_or(valid_after & is_overheating).cast("long"),
    }
    minutes = group_by_machine_minute(flagged.filter(valid_before | valid_after)).agg(
        *(aggregate.alias(name) for name, aggregate in minute_aggregates.items())
    )
    totals = minutes.groupBy("machine_id").agg(
        *(F.sum(name).alias(name) for name in minute_aggregates)
    )
    return totals.filter(F.col("rows_gained") + F.col("rows_lost") > 0)
