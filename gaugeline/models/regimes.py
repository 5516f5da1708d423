"""Operating regimes: k-means clustering of standardised sensor means per machine and minute."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.models.training import feature_vector, partition_for_training
from gaugeline.operators.metrics import compute_minute_means
from gaugeline.schemas import SENSORS
from gaugeline.sources.scratch import materialize

_MEAN_COLUMNS = [f"avg_{sensor}" for sensor in SENSORS]
_Z_SCORE_COLUMNS = [f"z_{sensor}" for sensor in SENSORS]

# Bin width, in standard deviations.
_BIN_WIDTH = 0.1


def operating_regimes(clean: DataFrame, n_regimes: int = 4, seed: int = 0) -> DataFrame:
    """Return each machine-minute's sensor means and `regime`, numbered from 1 by ascending mean temperature.

    K-means runs on fine-grained weighted bins, whose number barely grows with the data. It falls back to the distinct
    unbinned points only if the data is so concentrated that binning leaves a regime empty.
    """
    minute_means = materialize(compute_minute_means(clean, *SENSORS), "minute-means")
    standardised = _with_z_scores(minute_means)
    for group_keys in (
        [F.floor(F.col(z_col) / _BIN_WIDTH) for z_col in _Z_SCORE_COLUMNS],
        _Z_SCORE_COLUMNS,
    ):
        clustered = standardised.withColumn(
            "cluster",
            _nearest_centroid(
                _fit_centroids(standardised, group_keys, n_regimes, seed)
            ),
        )
        cluster_temperatures = dict(
            clustered.groupBy("cluster").agg(F.avg("avg_temperature")).collect()
        )
        if len(cluster_temperatures) == n_regimes:
            break
    ranking = F.lit(
        sorted(
            cluster_temperatures,
            key=lambda cluster: (cluster_temperatures[cluster], cluster),
        )
    ).cast("array<long>")
    return clustered.select(
        *minute_means.columns,
        F.array_position(ranking, F.col("cluster")).cast("int").alias("regime"),
    )


def _with_z_scores(minute_means: DataFrame) -> DataFrame:
    """Add a z-score for each sensor mean, or 0 if its variation is only floating-point noise."""
    moments = minute_means.agg(
        *(
            F.struct(F.avg(mean_col), F.stddev_pop(mean_col))
            for mean_col in _MEAN_COLUMNS
        )
    ).first()
    return minute_means.withColumns(
        {
            z_col: (
                (F.col(mean_col) - mean) / stddev
                if stddev and stddev > 1e-9
                else F.lit(0.0)
            )
            for z_col, mean_col, (mean, stddev) in zip(
                _Z_SCORE_COLUMNS, _MEAN_COLUMNS, moments, strict=True
            )
        }
    )


def _fit_centroids(
    standardised: DataFrame, group_keys: Sequence[Column | str], k: int, seed: int
) -> list[list[float]]:
    """Fit up to `k` centroids to the weighted group means. With `k` or fewer groups, each mean is a centroid."""
    group_means = standardised.groupBy(*group_keys).agg(
        feature_vector([F.avg(z_col) for z_col in _Z_SCORE_COLUMNS]),
        F.count("*").alias("weight"),
    )
    points = materialize(group_means.select("features", "weight"), "regime-points")
    n_points = points.count()
    if n_points <= k:
        return [point.features.toArray().tolist() for point in points.head(k)] or [
            [0.0] * len(_Z_SCORE_COLUMNS)
        ]
    model = KMeans(k=k, weightCol="weight", seed=seed, maxIter=100, tol=5e-3).fit(
        partition_for_training(points, n_points)
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(z_col) - coord) ** 2
                for z_col, coord in zip(_Z_SCORE_COLUMNS, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances))
