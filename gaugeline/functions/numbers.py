"""Rounding, ratios and deterministic random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round half up to `digits` decimal places, so that a rounded mean does not depend on summation order.

    Rounding to nine decimals first absorbs floating-point error, so 70.24999999999999 and 70.25 both give 70.3.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.round(value.cast("decimal(38,9)"), digits).cast("double")


def is_above(column: str, threshold: float) -> Column:
    """Return whether an unvalidated value exceeds `threshold`, treating NaN as greater than any number.

    Parquet statistics exclude NaN, so predicate pushdown of a plain comparison would skip row groups containing NaN.
    """
    return (F.col(column) > threshold) | F.isnan(column)


def exceeds_with_tolerance(value: Column, threshold: float) -> Column:
    """Return whether `value` exceeds `threshold` at six decimals, so floating-point error cannot trigger an alert."""
    return (value > threshold) & (F.round(value, 6) > threshold)


def snap_to_zero(value: Column) -> Column:
    """Return 0 if `value` is within floating-point tolerance of zero, otherwise `value`."""
    return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two positive integers and round up, using only integer arithmetic."""
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


def total(counts: Column | str) -> Column:
    """Sum `counts`, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(counts), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, or null if `denominator` is 0.

    The result is rounded half up to one decimal place using exact arithmetic.
    """
    return F.when(
        denominator > 0,
        F.call_function(
            "div",
            numerator.cast("long") * 2000 + denominator,
            denominator.cast("long") * 2,
        )
        / 10,
    )


def deterministic_uniform(
    seed: int, purpose: str, key_columns: Sequence[Column | str]
) -> Column:
    """Return a hash-based uniform value in [0, 1) that depends only on the arguments.

    Unlike `rand`, it is stable across clusters, partitionings and task retries. `purpose` salts the hash, so values
    drawn for different purposes on the same row are independent.
    """
    row_hash = F.xxhash64(F.lit(seed).cast("long"), F.lit(purpose), *key_columns)
    return F.shiftrightunsigned(row_hash, 11) / float(1 << 53)


def choose_uniformly(choices: Sequence[str], random_value: Column) -> Column:
    """Select one of `choices` with equal probability, given a uniform `random_value` in [0, 1)."""
    return F.lit(list(choices))[F.floor(random_value * len(choices)).cast("int")]
