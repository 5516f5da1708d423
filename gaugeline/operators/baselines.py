"""Baseline running temperature per machine, computed by sigma clipping.

Clipping operates on a machine's histogram and always retains a contiguous range, so the fit state is a few numbers.
Sensors have a fixed resolution, so even high-volume machines have few distinct values, which are collected into one
row and clipped there. Machines with higher cardinality are clipped by iterative joins using the same arithmetic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.metrics import filter_running
from gaugeline.operators.shaping import count_duplicates
from gaugeline.sources.scratch import materialize

_MARGIN = 1e-9
_INFINITY = float("inf")

# Statistics of the retained values, each as (initial value, merge function for arrays, aggregate function for rows).
_AGGREGATES = {
    "kept": (0.0, lambda a, b: a + b, F.sum),
    "drift": (0.0, lambda a, b: a + b, F.sum),
    "squares": (0.0, lambda a, b: a + b, F.sum),
    "least": (_INFINITY, F.least, F.min),
    "most": (-_INFINITY, F.greatest, F.max),
}


@dataclass(frozen=True)
class _SigmaClipper:
    sigmas: float
    max_rounds: int

    def in_rows(self, histogram: DataFrame) -> DataFrame:
        """Compute the final `fit` with array functions, for machines whose histogram fits in a single row."""

        def refit(fit: Column, _: Column) -> Column:
            def accumulate(acc: Column, bucket: Column) -> Column:
                terms = _aggregate_terms(fit, bucket["value"], bucket["copies"])
                return _literal_struct(
                    {
                        name: merge(acc[name], terms[name])
                        for name, (_, merge, _) in _AGGREGATES.items()
                    }
                )

            inliers = F.filter(
                "bars", lambda bucket: bucket["value"].between(fit["low"], fit["high"])
            )
            initial_stats = _literal_struct(
                {name: initial for name, (initial, _, _) in _AGGREGATES.items()}
            )
            refitted = F.aggregate(
                inliers,
                initial_stats,
                accumulate,
                lambda stats: self._next_fit(fit, stats),
            )
            return F.when(fit["is_stable"], fit).otherwise(refitted)

        packed = histogram.groupBy("machine_id").agg(
            F.collect_list(F.struct("value", "copies")).alias("bars"),
            _initial_fit().alias("fit"),
        )
        iterations = F.sequence(F.lit(0), F.lit(self.max_rounds))
        return packed.select(
            "machine_id", F.aggregate(iterations, F.col("fit"), refit).alias("fit")
        )

    def by_joins(self, histogram: DataFrame) -> DataFrame:
        """Compute the final `fit` for histograms of any size. One-degree bands in the join key mitigate skew."""
        banded = histogram.withColumn("band", F.floor("value"))
        fits = banded.groupBy("machine_id").agg(
            F.collect_set("band").alias("bands"), _initial_fit().alias("fit")
        )
        fit = F.col("fit")
        terms = _aggregate_terms(fit, F.col("value"), F.col("copies"))
        for _ in range(self.max_rounds + 1):
            fits = materialize(fits, "clipping")
            unconverged = fits.filter(~fit["is_stable"]).select(
                "machine_id", fit, F.explode("bands").alias("band")
            )
            if unconverged.isEmpty():
                break
            stats = (
                banded.join(unconverged, ["machine_id", "band"])
                .filter(F.col("value").between(fit["low"], fit["high"]))
                .groupBy("machine_id")
                .agg(
                    _literal_struct(
                        {
                            name: agg_func(terms[name])
                            for name, (_, _, agg_func) in _AGGREGATES.items()
                        }
                    ).alias("tally")
                )
            )
            refitted = F.when(fit["is_stable"], fit).otherwise(
                self._next_fit(fit, F.col("tally"))
            )
            fits = fits.join(stats, "machine_id", "left").select(
                "machine_id", "bands", refitted.alias("fit")
            )
        return fits.drop("bands")

    def _next_fit(self, fit: Column, stats: Column) -> Column:
        inlier_count = stats["kept"]
        is_constant = stats["least"] == stats["most"]
        shift = stats["drift"] / inlier_count
        mean = F.when(is_constant, stats["least"]).otherwise(fit["mean"] + shift)
        stddev = F.when(is_constant, 0.0).otherwise(
            F.sqrt(F.abs(stats["squares"] / inlier_count - shift * shift))
        )
        max_deviation = self.sigmas * stddev + _MARGIN
        return _literal_struct(
            {
                "low": F.greatest(fit["low"], mean - max_deviation),
                "high": F.least(fit["high"], mean + max_deviation),
                "mean": mean,
                "stddev": stddev,
                "readings": F.greatest(fit["readings"], inlier_count),
                "kept": inlier_count,
                "rounds": fit["rounds"] + (inlier_count < fit["kept"]).cast("int"),
                "is_stable": inlier_count == fit["kept"],
            }
        )


def compute_clipped_baselines(
    clean: DataFrame,
    sigmas: float = 3.0,
    max_rounds: int = 10,
    max_packed_values: int = 50_000,
) -> DataFrame:
    """Compute the mean and population standard deviation of each machine's running temperatures, excluding outliers.

    Each of up to `max_rounds` rounds permanently drops values more than `sigmas` standard deviations from the mean.
    `max_packed_values` selects between the array-based and join-based implementations and does not affect the result.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one deviation could discard every value"
        )
    temperatures = filter_running(clean).select(
        "machine_id", F.col("temperature").alias("value")
    )
    histogram = materialize(count_duplicates(temperatures), "temperatures")
    high_cardinality = (
        histogram.groupBy("machine_id")
        .count()
        .filter(F.col("count") > max_packed_values)
    )
    clipper = _SigmaClipper(sigmas, max_rounds)
    if high_cardinality.isEmpty():
        fits = clipper.in_rows(histogram)
    else:
        packed_fits = clipper.in_rows(
            histogram.join(high_cardinality, "machine_id", "left_anti")
        )
        fits = packed_fits.union(
            clipper.by_joins(
                histogram.join(high_cardinality, "machine_id", "left_semi")
            )
        )
    return fits.select(
        "machine_id",
        F.col("fit.readings").cast("long").alias("reading_count"),
        F.col("fit.kept").cast("long").alias("kept_count"),
        F.col("fit.rounds").alias("rounds"),
        F.col("fit.mean").alias("baseline_mean"),
        F.col("fit.stddev").alias("baseline_stddev"),
    )


def _literal_struct(fields: dict) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _initial_fit() -> Column:
    """Return an aggregate expression for the initial, unbounded fit. Its mean only needs to be approximate."""
    return _literal_struct(
        {
            "low": -_INFINITY,
            "high": _INFINITY,
            "mean": F.avg("value"),
            "stddev": 0.0,
            "readings": 0.0,
            "kept": 0.0,
            "rounds": 0,
            "is_stable": False,
        }
    )


def _aggregate_terms(fit: Column, value: Column, count: Column) -> dict[str, Column]:
    """Return a histogram bucket's term for each aggregate. Sums are centred on the previous mean for precision."""
    deviation = value - fit["mean"]
    return {
        "kept": count.cast("double"),
        "drift": count * deviation,
        "squares": count * deviation * deviation,
        "least": value,
        "most": value,
    }
