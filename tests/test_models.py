"""Tests for the ML models: holdout accuracy, data leakage and degenerate training data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugeline.jobs.risk import score_risk, train_risk
from gaugeline.models import forecast, imputation
from gaugeline.models.features import CONDITION_FEATURES, build_minute_features
from gaugeline.models.lifetime import estimate_remaining_life
from gaugeline.models.regimes import operating_regimes
from gaugeline.plans import predictions
from gaugeline.plans.common import TICKETS, WITH_LAYERS, load_silver
from gaugeline.plans.predictions import TRAINING_CUT
from gaugeline.schemas import BREAKDOWNS, MACHINES, MINUTE_KEY
from gaugeline.sources.dataset import read_table
from gaugeline.sources.literals import create_literal_df
from tests.builders import at, reading, silver, collect_sorted_tuples
from tests.comparison import assert_matches_sql

AFTER_CUTOFF_FILTER = f"window_start >= TIMESTAMP '{TRAINING_CUT:%F %T}'"

OUTCOMES_SQL = f"""{WITH_LAYERS}
SELECT machine_id, window_start, EXISTS (
    FROM {TICKETS} AS ticket WHERE ticket.machine_id = gold.machine_id
        AND started_at >= window_end AND started_at < window_end + INTERVAL 10 MINUTE) AS breaks_down
FROM gold WHERE {AFTER_CUTOFF_FILTER}
"""

ACTUALS_SQL = f"""{WITH_LAYERS}
SELECT machine_id, window_start, avg_temperature, actual
FROM gold LEFT JOIN (
    SELECT machine_id, window_start - INTERVAL 5 MINUTE AS window_start, avg_temperature AS actual FROM gold
) USING (machine_id, window_start) WHERE {AFTER_CUTOFF_FILTER}
"""

USABLE_READINGS_SQL = f"""{WITH_LAYERS}
SELECT machine_id, event_time, temperature, humidity, vibration, if(bad_status, NULL, lower(status)) AS reported_status
FROM judged WHERE faults = bad_status::INT AND {AFTER_CUTOFF_FILTER}
"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def to_sorted_pandas(df, *sort_cols):
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


@pytest.mark.parametrize(
    "name",
    [
        "breakdown_risk",
        "temperature_forecast",
        "status_imputation",
        "operating_regimes",
        "remaining_life_estimate",
    ],
)
def test_models_handle_empty_and_edge_case_tables(spark, empty_dir, awkward_dir, name):
    assert getattr(predictions, name)(spark, empty_dir).count() == 0
    estimates = to_sorted_pandas(getattr(predictions, name)(spark, awkward_dir)).iloc[
        :, -1
    ]
    assert len(estimates) > 0 and estimates.notna().all()


def test_features_do_not_leak_future_data(spark, awkward_dir):
    silver_df = load_silver(spark, awkward_dir)
    cutoff = TRAINING_CUT
    full_pdf = to_sorted_pandas(
        build_minute_features(silver_df).where(F.col("window_start") < cutoff),
        *MINUTE_KEY,
    )
    truncated_pdf = to_sorted_pandas(
        build_minute_features(silver_df.where(F.col("event_time") < cutoff)),
        *MINUTE_KEY,
    )
    pd.testing.assert_frame_equal(full_pdf, truncated_pdf, atol=1e-9)
    assert np.isfinite(full_pdf[list(CONDITION_FEATURES)]).all(axis=None)


def test_risk_ranks_held_out_breakdowns(spark, sample_dir):
    result_df = predictions.breakdown_risk(spark, sample_dir)
    assert_matches_sql(result_df.drop("risk"), OUTCOMES_SQL, sample_dir)
    scored_pdf = to_sorted_pandas(result_df)
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_roc(scored_pdf.breaks_down, scored_pdf.risk) > 0.85


def test_saved_risk_model_ignores_training_data_after_cutoff(
    spark, workspace, awkward_dir
):
    breakdowns_df = read_table(spark, awkward_dir, "breakdowns")
    cutoff = TRAINING_CUT
    workspace.silver.append(load_silver(spark, awkward_dir))
    with pytest.raises(FileNotFoundError):
        score_risk(workspace)
    train_risk(workspace, breakdowns_df, cutoff)
    full_data_risk = to_sorted_pandas(score_risk(workspace), *MINUTE_KEY).risk

    history_df = workspace.silver.read(F.col("event_time") < cutoff)
    train_risk(
        workspace, breakdowns_df.where(F.col("started_at") < cutoff), cutoff, history_df
    )
    assert full_data_risk.std() > 0
    np.testing.assert_allclose(
        to_sorted_pandas(score_risk(workspace), *MINUTE_KEY).risk,
        full_data_risk,
        atol=1e-6,
    )


def test_risk_is_constant_without_any_breakdown(spark, workspace):
    workspace.silver.append(silver(spark, reading(0), reading(60, temperature=99.0)))
    train_risk(workspace, create_literal_df(spark, [], BREAKDOWNS), at(3600))
    assert to_sorted_pandas(score_risk(workspace)).risk.tolist() == pytest.approx(
        [0.25, 0.25]
    )


def test_forecast_beats_naive_baseline_on_held_out_minutes(spark, sample_dir):
    result_df = predictions.temperature_forecast(spark, sample_dir)
    assert_matches_sql(result_df.drop("forecast"), ACTUALS_SQL, sample_dir)
    pdf = to_sorted_pandas(result_df).dropna()
    assert np.linalg.norm(pdf.forecast - pdf.actual) < 0.9 * np.linalg.norm(
        pdf.avg_temperature - pdf.actual
    )


@pytest.mark.parametrize("cut", [0, 1200])
def test_forecast_matches_naive_baseline_without_history_or_variance(spark, cut):
    labelled_df = forecast.with_forecast_label(
        build_minute_features(
            silver(spark, *(reading(60 * minute) for minute in range(20)))
        )
    )
    model = forecast.train_forecast_model(labelled_df, at(cut))
    assert set(
        collect_sorted_tuples(forecast.with_forecast(labelled_df, model), "forecast")
    ) == {(70.0,)}


def test_status_imputation_is_accurate_on_held_out_readings(spark, sample_dir):
    result_df = predictions.status_imputation(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("predicted_status"), USABLE_READINGS_SQL, sample_dir
    )
    labelled_pdf = to_sorted_pandas(result_df).dropna()
    assert (labelled_pdf.predicted_status == labelled_pdf.reported_status).mean() > 0.95
    assert (
        labelled_pdf.groupby(["temperature", "humidity", "vibration"])
        .predicted_status.nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize(
    ("history", "expected"),
    [([], "running"), (["running"], "running"), (["idle"], "idle")],
)
def test_status_imputation_handles_empty_or_single_row_training_data(
    spark, history, expected
):
    model = imputation.train_status_model(
        silver(spark, *(reading(status=status) for status in history))
    )
    assert (
        imputation.with_predicted_status(silver(spark, reading()), model)
        .first()
        .predicted_status
        == expected
    )


def test_regime_clusters_are_compact_converged_and_ordered_by_temperature(
    spark, sample_dir
):
    regimes_pdf = to_sorted_pandas(predictions.operating_regimes(spark, sample_dir))
    features = regimes_pdf.filter(like="avg_")
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(regimes_pdf.regime).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert (
        centroids.index.tolist() == [1, 2, 3, 4]
        and centroids.avg_temperature.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == regimes_pdf.regime - 1).mean() > 0.97
    assert (
        distances[np.arange(len(scaled)), regimes_pdf.regime - 1].sum()
        < 0.6 * (scaled.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    ("temperatures", "expected"),
    [([60.0, 60.001, 60.002, 140.0, 60.0], [1, 1, 2, 3, 4]), ([70.1, 70.1], [1, 1])],
)
def test_regime_clustering_handles_few_or_near_identical_points(
    spark, temperatures, expected
):
    silver_df = silver(
        spark,
        *(
            reading(60 * minute, temperature=value)
            for minute, value in enumerate(temperatures)
        ),
    )
    assert [
        regime
        for _, regime in collect_sorted_tuples(
            operating_regimes(silver_df), "avg_temperature", "regime"
        )
    ] == expected


def test_remaining_life_ranks_held_out_breakdowns(spark, large_sample_dir):
    breakdowns_df, machines_df = (
        read_table(spark, large_sample_dir, name) for name in ("breakdowns", "machines")
    )
    silver_df = load_silver(spark, large_sample_dir, "landed_at")
    pdf = to_sorted_pandas(
        estimate_remaining_life(
            silver_df, breakdowns_df, machines_df, as_of=TRAINING_CUT
        )
    )
    next_hour_df = breakdowns_df.where(
        F.col("started_at").between(TRAINING_CUT, TRAINING_CUT + timedelta(hours=1))
    )
    has_breakdown = pdf.machine_id.isin(to_sorted_pandas(next_hour_df).machine_id)

    assert pdf.machine_id.is_unique and set(
        to_sorted_pandas(machines_df).machine_id
    ) <= set(pdf.machine_id)
    assert (
        pdf.early_hours.min() > 0
        and pdf.median_hours.between(pdf.early_hours, pdf.late_hours, "neither").all()
    )
    assert (pdf.last_stop.dropna() < TRAINING_CUT).all()
    assert area_under_roc(has_breakdown, pdf.risk_next_hour) > 0.65
    assert pdf.risk_next_hour.mean() == pytest.approx(has_breakdown.mean(), rel=0.3)


def test_remaining_life_falls_back_to_machine_model_without_history(spark):
    breakdown_counts = {"fragile": 30, "usual": 5, "new": 0}
    tickets = [
        {
            "breakdown_id": 100 * count + hour,
            "machine_id": machine,
            "started_at": at(-3600 * hour),
        }
        for machine, count in breakdown_counts.items()
        for hour in range(1, count + 1)
    ]
    machines = [
        {"machine_id": machine, "model": "press"} for machine in breakdown_counts
    ] + [{"machine_id": "x", "model": "oven"}]
    result_df = estimate_remaining_life(
        silver(spark),
        create_literal_df(spark, tickets, BREAKDOWNS),
        create_literal_df(spark, machines, MACHINES),
    )
    assert to_sorted_pandas(result_df, "median_hours").machine_id.tolist() == [
        "fragile",
        "usual",
        "new",
        "x",
    ]
