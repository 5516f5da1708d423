"""Train and persist a breakdown risk model in the workspace, so that scoring does not require retraining."""

from datetime import datetime

from pyspark.sql import DataFrame

from gaugeline.models.features import build_minute_features
from gaugeline.models.linear import LinearModel
from gaugeline.models.risk import train_risk_model, with_breakdown_label, with_risk
from gaugeline.sources.scratch import materialize
from gaugeline.sources.storage import StoragePath
from gaugeline.sources.workspace import Workspace


def train_risk(
    workspace: Workspace,
    breakdowns_df: DataFrame,
    cutoff: datetime,
    clean_df: DataFrame | None = None,
) -> DataFrame:
    """Train on `clean_df` (default: silver) up to `cutoff`, save the model and return all labelled feature rows."""
    features_df = build_minute_features(
        workspace.silver.read() if clean_df is None else clean_df
    )
    labelled_df = materialize(
        with_breakdown_label(features_df, breakdowns_df), "labelled-minutes"
    )
    train_risk_model(labelled_df, cutoff).save(_get_model_path(workspace))
    return labelled_df


def score_risk(workspace: Workspace, features_df: DataFrame | None = None) -> DataFrame:
    """Add the saved model's `risk` score to `features_df` (default: silver's features per machine and minute)."""
    model = LinearModel.load(_get_model_path(workspace))
    return with_risk(
        (
            build_minute_features(workspace.silver.read())
            if features_df is None
            else features_df
        ),
        model,
    )


def _get_model_path(workspace: Workspace) -> StoragePath:
    return workspace.root / "models" / "breakdown_risk.json"
