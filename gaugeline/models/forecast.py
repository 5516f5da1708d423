"""Short-term machine temperature forecasts, using ridge regression to predict the change from condition features."""

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.models.features import CONDITION_FEATURES
from gaugeline.models.linear import LinearModel
from gaugeline.models.training import feature_vector
from gaugeline.operators.metrics import minute_range_window

FORECAST_MINUTES = 5


def with_forecast_label(features: DataFrame) -> DataFrame:
    """Add `actual`, the mean temperature `FORECAST_MINUTES` later, or null if that minute has no readings."""
    target_window = minute_range_window(FORECAST_MINUTES, FORECAST_MINUTES)
    return features.withColumn("actual", F.max("avg_temperature").over(target_window))


def train_forecast_model(labelled: DataFrame, cutoff: datetime) -> LinearModel:
    """Train in one pass on minutes whose `actual` was complete by `cutoff`. If there are none, predict no change."""
    is_before_cutoff = F.col("window_start") <= cutoff - timedelta(
        minutes=FORECAST_MINUTES + 1
    )
    training_data = labelled.filter(is_before_cutoff & F.col("actual").isNotNull())
    change = F.col("actual") - F.col("avg_temperature")
    mean, stddev = training_data.agg(F.avg(change), F.stddev_pop(change)).first()
    if mean is None or stddev < 1e-6:
        return LinearModel(mean or 0.0)
    examples = training_data.select(
        feature_vector(CONDITION_FEATURES), change.alias("label")
    )
    return LinearModel.of(
        LinearRegression(regParam=0.05, solver="normal").fit(examples),
        CONDITION_FEATURES,
    )


def with_forecast(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add `forecast`, the predicted value of `actual`."""
    return features.withColumn("forecast", F.col("avg_temperature") + model.score())
