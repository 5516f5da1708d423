"""The six validation rules, one per reading field. All functions support both batch and streaming DataFrames."""

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import parse_time
from gaugeline.schemas import BRONZE, SENSORS, SILVER
from gaugeline.settings import DEFAULT_RULES, Rules


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add `event_time`: the parsed timestamp, or null if parsing fails.

    Parsing is the most expensive per-row step. Spark would re-evaluate a plain expression in every filter on the
    column, but it evaluates a generator only once.
    """
    return raw.withColumn(
        "event_time", F.explode(F.array(parse_time(F.col("timestamp"))))
    )


def normalize_readings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast sensor columns to double, normalize the status and add `event_time`, without dropping any rows."""
    sensor_casts = {sensor: F.col(sensor).try_cast("double") for sensor in SENSORS}
    return with_event_time(raw).withColumns(
        {**sensor_casts, "status": _canonical_status(rules)}
    )


def build_rule_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each rule name to its predicate, in field order. Requires `event_time`; a null result counts as a failure."""
    return {
        "machine_id": F.col("machine_id").isNotNull(),
        **{
            sensor: F.col(sensor).between(*getattr(rules, sensor)) for sensor in SENSORS
        },
        "status": _canonical_status(rules).isin(*rules.statuses),
        "timestamp": F.col("event_time").isNotNull(),
        **{name: F.expr(condition) for name, condition in rules.extra},
    }


def build_violation_flags(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each rule name to a non-null boolean column that is true when the row violates the rule."""
    return {
        name: ~check.eqNullSafe(True)
        for name, check in build_rule_checks(rules).items()
    }


def is_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a non-null boolean column that is true when the row passes all rules."""
    return reduce(operator.and_, build_rule_checks(rules).values()).eqNullSafe(True)


def valid_readings(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
    waive: Sequence[str] = (),
) -> DataFrame:
    """Return normalized rows that pass every rule not listed in `waive`, with the silver and `keep` columns."""
    checks = [
        check for name, check in build_rule_checks(rules).items() if name not in waive
    ]
    return (
        normalize_readings(raw, rules)
        .filter(reduce(operator.and_, checks))
        .select(*SILVER.names, *keep)
    )


def get_rejected_readings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return invalid rows with their original values and `failed_rules`, a comma-separated list of violated rules."""
    failed_rules = F.concat_ws(
        ",",
        *(
            F.when(violated, name)
            for name, violated in build_violation_flags(rules).items()
        )
    )
    return (
        with_event_time(raw)
        .filter(~is_valid(rules))
        .select(*raw.columns, failed_rules.alias("failed_rules"))
    )


def flag_strict_validity(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag each reading with its strict and silver validation results.

    `is_valid` requires an exact status match, as expected of producers; `passes_silver` allows status normalization.
    """
    strict_rules = replace(rules, lower_status=False, trim_status=False)
    return with_event_time(raw).select(
        *BRONZE.names,
        is_valid(strict_rules).alias("is_valid"),
        is_valid(rules).alias("passes_silver")
    )


def _canonical_status(rules: Rules) -> Column:
    status = F.trim("status") if rules.trim_status else F.col("status")
    return F.lower(status) if rules.lower_status else status
