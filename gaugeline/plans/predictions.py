"""Machine learning plans. Those with a `cut` train on data before that cutoff and score the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.jobs.replay import create_temp_workspace
from gaugeline.jobs.risk import score_risk, train_risk
from gaugeline.models import forecast, imputation, lifetime, regimes
from gaugeline.models.features import build_minute_features
from gaugeline.operators.validation import build_rule_checks, valid_readings
from gaugeline.plans.common import load_silver
from gaugeline.schemas import MINUTE_KEY, SENSORS
from gaugeline.sources.dataset import DataSet, read_table
from gaugeline.sources.scratch import materialize

# Two thirds into a 22:00 to 04:00 night shift.
TRAINING_CUT = datetime(2026, 9, 15, 2, tzinfo=UTC)


def breakdown_risk(
    spark: SparkSession, data: DataSet, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Train and save a model, then return each machine-minute's ten-minute breakdown risk and actual outcome."""
    workspace = create_temp_workspace(spark)
    labelled_df = train_risk(
        workspace, read_table(spark, data, "breakdowns"), cut, load_silver(spark, data)
    )
    scored_df = score_risk(workspace, labelled_df.filter(F.col("window_start") >= cut))
    return scored_df.select(*MINUTE_KEY, "breaks_down", "risk")


def temperature_forecast(
    spark: SparkSession, data: DataSet, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Forecast each machine's mean temperature five minutes ahead and return it with the actual value."""
    labelled_df = materialize(
        forecast.with_forecast_label(build_minute_features(load_silver(spark, data))),
        "labelled-minutes",
    )
    model = forecast.train_forecast_model(labelled_df, cut)
    scored_df = forecast.with_forecast(
        labelled_df.filter(F.col("window_start") >= cut), model
    )
    return scored_df.select(*MINUTE_KEY, "avg_temperature", "actual", "forecast")


def status_imputation(
    spark: SparkSession, data: DataSet, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Predict status from sensor values, including for readings rejected only for an invalid status."""
    model = imputation.train_status_model(
        load_silver(spark, data).filter(F.col("event_time") < cut)
    )
    eligible_df = valid_readings(read_table(spark, data, "readings"), waive=["status"])
    reported_status = F.when(build_rule_checks()["status"], F.col("status")).alias(
        "reported_status"
    )
    test_df = eligible_df.filter(F.col("event_time") >= cut).select(
        "machine_id", "event_time", *SENSORS, reported_status
    )
    return imputation.with_predicted_status(test_df, model)


def operating_regimes(spark: SparkSession, data: DataSet) -> DataFrame:
    """Cluster machine-minutes into four operating regimes by temperature, humidity and vibration."""
    return regimes.operating_regimes(load_silver(spark, data))


def remaining_life_estimate(spark: SparkSession, data: DataSet) -> DataFrame:
    """Estimate hours until each machine's next breakdown from its repair history, model and current condition."""
    tickets_df = read_table(spark, data, "breakdowns")
    machines_df = read_table(spark, data, "machines")
    return lifetime.estimate_remaining_life(
        load_silver(spark, data, "landed_at"), tickets_df, machines_df
    )
