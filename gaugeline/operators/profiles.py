"""Statistical profiles of machines and models: distributions, correlations and multivariate outliers."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import exceeds_with_tolerance, snap_to_zero
from gaugeline.operators.fleet import join_machine_attribute
from gaugeline.operators.metrics import filter_running
from gaugeline.operators.ordered import (
    percentile_rank,
    time_block,
    compute_order_statistics,
)
from gaugeline.operators.shaping import count_duplicates
from gaugeline.schemas import SENSORS
from gaugeline.sources.scratch import materialize

_SINGULAR = 1e-9


def profile_sensors(clean: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, sample standard deviation and exact p50, p95 and p99 per machine and sensor."""
    keys = ["machine_id", "sensor"]
    rank_fns = {
        f"p{percentile}": percentile_rank(percentile) for percentile in (50, 95, 99)
    }
    histogram = materialize(
        count_duplicates(clean.unpivot("machine_id", list(SENSORS), "sensor", "value")),
        "histogram",
    )
    return _compute_moments(histogram, keys).join(
        compute_order_statistics(histogram, keys, rank_fns), keys
    )


def _compute_moments(histogram: DataFrame, keys: list[str]) -> DataFrame:
    """Compute count, min, max, mean and sample standard deviation per group from a histogram.

    For numerical stability, squares are summed relative to each value's floor and then re-centred on the mean.
    """
    band = F.col("band")
    count = F.col("count")
    fraction_sum = F.col("drift")
    fraction = F.col("value") - F.floor("value")
    band_stats = histogram.groupBy(*keys, F.floor("value").alias("band")).agg(
        F.sum("copies").alias("count"),
        F.sum(F.col("copies") * fraction).alias("drift"),
        F.sum(F.col("copies") * fraction * fraction).alias("squares"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    group_window = Window.partitionBy(*keys)
    bands_with_mean = band_stats.withColumn(
        "mean",
        F.sum(count * band + fraction_sum).over(group_window)
        / F.sum(count).over(group_window),
    )
    offset = band - F.col("mean")
    sum_of_squares = F.abs(
        F.sum(F.col("squares") + 2 * offset * fraction_sum + count * offset * offset)
    )
    variance = F.try_divide(
        F.when(F.min("least") < F.max("most"), sum_of_squares).otherwise(0.0),
        F.sum(count) - 1,
    )
    return bands_with_mean.groupBy(*keys).agg(
        F.sum(count).alias("reading_count"),
        F.min("least").alias("min_value"),
        F.max("most").alias("max_value"),
        F.max("mean").alias("mean_value"),
        F.sqrt(variance).alias("stddev_value"),
    )


def compute_sensor_correlation(clean: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair per machine, or null if either sensor is constant."""
    pairs = [
        ("temperature", "vibration"),
        ("temperature", "humidity"),
        ("humidity", "vibration"),
    ]
    return clean.groupBy("machine_id").agg(
        F.count("*").alias("reading_count"),
        *(snap_to_zero(_safe_corr(a, b)).alias(f"{a}_{b}") for a, b in pairs),
    )


def _safe_corr(a: str, b: str) -> Column:
    """Return the Pearson correlation clamped to [-1, 1], or null if either column is constant.

    `F.corr` raises on a constant column and can exceed 1 through rounding error.
    """
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))


def multivariate_outliers(
    clean: DataFrame,
    machines: DataFrame,
    threshold: float = 25.0,
    min_readings: int = 30,
) -> DataFrame:
    """Return running readings whose squared Mahalanobis distance from their model's mean exceeds `threshold`.

    A model with too few readings, a constant sensor or collinear sensors has no usable fit and produces no rows.

    Only the moments per machine and time block are joined to the roster. The fits are joined back to the readings on
    the same keys, so scoring a high-volume machine is distributed over many tasks.
    """
    readings = filter_running(clean).withColumn("block", time_block("event_time"))
    block_moments = materialize(compute_block_moments(readings, machines), "moments")
    fits = _pool_moments(block_moments)
    # Z-scores t, h and v, and their quadratic form under the inverse of the 3 x 3 correlation matrix.
    t, h, v = (
        F.try_divide(F.col(s) - F.col(f"mean_{s}"), F.col(f"spread_{s}"))
        for s in SENSORS
    )
    th, tv, hv = (F.col(f"{a}_{b}") for a, b in combinations(SENSORS, 2))
    determinant = 1 + 2 * th * tv * hv - th * th - tv * tv - hv * hv
    squared_terms = (
        t * t * (1 - hv * hv) + h * h * (1 - tv * tv) + v * v * (1 - th * th)
    )
    cross_terms = (
        t * h * (tv * hv - th) + t * v * (th * hv - tv) + h * v * (th * tv - hv)
    )
    distance_squared = F.try_divide(squared_terms + 2 * cross_terms, determinant).alias(
        "distance_squared"
    )

    valid_fits = materialize(
        fits.filter((F.col("readings") >= min_readings) & (determinant >= _SINGULAR)),
        "fits",
    )
    readings_with_fit = readings.join(
        block_moments.select("machine_id", "block", "model").join(valid_fits, "model"),
        ["machine_id", "block"],
    )
    scored = readings_with_fit.select(
        "model", "machine_id", "event_time", *SENSORS, distance_squared
    )
    return scored.filter(exceeds_with_tolerance(F.col("distance_squared"), threshold))


def compute_block_moments(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute the count `n` and sensor means, minima, maxima and covariances per machine and `block`, and join the model."""
    moments = readings.groupBy("machine_id", "block").agg(
        F.count("*").alias("n"),
        *(F.avg(sensor).alias(sensor) for sensor in SENSORS),
        *(F.min(sensor).alias(f"least_{sensor}") for sensor in SENSORS),
        *(F.max(sensor).alias(f"most_{sensor}") for sensor in SENSORS),
        *(
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(SENSORS, 2)
        ),
    )
    return join_machine_attribute(moments, machines, "model")


def _pool_moments(block_moments: DataFrame) -> DataFrame:
    """Pool block moments into each model's reading count, sensor means, sample standard deviations and correlations.

    The standard deviation and correlations of a constant sensor are null.
    """
    n = F.col("n")
    means = block_moments.groupBy("model").agg(
        *((F.sum(n * F.col(s)) / F.sum(n)).alias(f"mean_{s}") for s in SENSORS)
    )

    def sum_cross_products(a: str, b: str) -> Column:
        between_block_term = (F.col(a) - F.col(f"mean_{a}")) * (
            F.col(b) - F.col(f"mean_{b}")
        )
        return F.when(
            F.min(f"least_{a}") < F.max(f"most_{a}"),
            F.sum(n * (F.col(f"{a}_{b}") + between_block_term)),
        )

    return (
        block_moments.join(means, "model")
        .groupBy(*means.columns)
        .agg(
            F.sum(n).alias("readings"),
            *(
                F.sqrt(F.try_divide(sum_cross_products(s, s), F.sum(n) - 1)).alias(
                    f"spread_{s}"
                )
                for s in SENSORS
            ),
            *(
                F.try_divide(
                    sum_cross_products(a, b),
                    F.sqrt(sum_cross_products(a, a) * sum_cross_products(b, b)),
                ).alias(f"{a}_{b}")
                for a, b in combinations(SENSORS, 2)
            ),
        )
    )
