"""Decision tree imputation of a reading's status from its sensor values."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.models.training import feature_vector, partition_for_training
from gaugeline.settings import STATUSES
from gaugeline.sources.scratch import materialize

# Bin width per sensor. The valid sensor ranges bound the number of bins.
_BIN_WIDTHS = {"temperature": 1.0, "humidity": 5.0, "vibration": 0.1}


def train_status_model(
    clean: DataFrame, seed: int = 0
) -> DecisionTreeClassificationModel | None:
    """Train a status classifier on all of `clean`, or return None if it is empty.

    Tree training scans its input once per level, so readings are first aggregated by bin and status in a single
    pass, and the tree is trained on the bins weighted by count.
    """
    label = (
        (F.array_position(F.lit(list(STATUSES)), F.col("status")) - 1)
        .cast("double")
        .alias("label")
    )
    bin_counts = materialize(
        clean.groupBy(*_bin_sensors(), label).count(), "status-cells"
    )
    row_count = bin_counts.count()
    if not row_count:
        return None
    examples = partition_for_training(
        bin_counts.select("*", feature_vector(list(_BIN_WIDTHS))), row_count
    )
    tree = DecisionTreeClassifier(weightCol="count", maxDepth=6, maxBins=128, seed=seed)
    return tree.setRawPredictionCol("").setProbabilityCol("").fit(examples)


def with_predicted_status(
    readings: DataFrame, model: DecisionTreeClassificationModel | None
) -> DataFrame:
    """Add `predicted_status`, based only on the three sensors. Defaults to `running` if `model` is None."""
    if model is None:
        return readings.withColumn("predicted_status", F.lit("running"))
    predictions = model.transform(readings.select("*", feature_vector(_bin_sensors())))
    status = F.lit(list(STATUSES))[F.col("prediction").cast("int")]
    return predictions.select(*readings.columns, status.alias("predicted_status"))


def _bin_sensors() -> list[Column]:
    return [
        F.rint(F.col(sensor) / width).alias(sensor)
        for sensor, width in _BIN_WIDTHS.items()
    ]
