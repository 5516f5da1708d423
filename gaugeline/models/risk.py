"""The probability that a machine stops within the next minutes, by logistic regression on its condition."""

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.models.features import CONDITION_FEATURES
from gaugeline.models.linear import LinearModel
from gaugeline.models.training import feature_vector, partition_for_training
from gaugeline.operators.breakdowns import WARNING_MINUTES, find_minutes_before_stops
from gaugeline.schemas import MINUTE_KEY


def with_breakdown_label(conditions: DataFrame, breakdowns: DataFrame) -> DataFrame:
    """Add `breaks_down`: whether a stop begins within `WARNING_MINUTES` of the minute's end."""
    joined = conditions.join(
        find_minutes_before_stops(breakdowns), list(MINUTE_KEY), "left"
    )
    return joined.withColumn("breaks_down", F.col("stops").isNotNull()).drop("stops")


def train_risk_model(labelled: DataFrame, before: datetime) -> LinearModel:
    """Learn from the minutes whose whole horizon lies `before` the cut, so that no later ticket can reach a label.

    Unless both outcomes occur there, the model is the constant base rate.
    """
    known = labelled.filter(
        F.col("window_start") <= before - timedelta(minutes=WARNING_MINUTES + 1)
    )
    stops, calm = known.agg(
        F.count_if("breaks_down"), F.count_if(~F.col("breaks_down"))
    ).first()
    if not stops or not calm:
        return LinearModel(math.log((stops + 1) / (calm + 1)))
    examples = known.select(
        feature_vector(CONDITION_FEATURES),
        F.col("breaks_down").cast("double").alias("label"),
    )
    fitted = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        partition_for_training(examples, stops + calm)
    )
    return LinearModel.of(fitted, CONDITION_FEATURES)


def with_risk(conditions: DataFrame, model: LinearModel) -> DataFrame:
    """Add `risk`, between 0 and 1."""
    return conditions.withColumn("risk", 1 / (1 + F.exp(-model.score())))
