"""Publishing of the dashboard datasets.

Each refresh writes a new snapshot directory under `reports/` and is committed only after all seven datasets are written,
so readers always see a consistent snapshot. Older snapshots are left to expire under the storage retention policy.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.jobs.setup import set_up_workspace
from gaugeline.operators import reports
from gaugeline.operators.health import layer_health
from gaugeline.operators.shaping import union_by_name
from gaugeline.session import default_settings
from gaugeline.sources.literals import materialize_row
from gaugeline.sources.storage import PARQUET_SETTINGS
from gaugeline.sources.workspace import Workspace

_COMPLETE_MARKER = "_COMPLETE"


def build_dashboard_reports(workspace: Workspace) -> dict[str, DataFrame]:
    """Build the seven datasets, keyed by name. Each table's files are listed once, so all datasets see the same state."""
    # List downstream layers first, so that a concurrent run cannot make a layer appear larger than its source.
    runs_df, gold_df, silver_df, bronze_df = (
        table.read() for table in reversed(workspace.layers.values())
    )
    health_df = materialize_row(layer_health(bronze_df, silver_df, gold_df))
    locations = {
        "Landing": workspace.landing.location.path,
        "Bronze": workspace.bronze.path,
        "Silver": workspace.silver.path,
        "Gold": workspace.gold.path,
    }
    return {
        "stage_flow": reports.stage_flow(health_df, locations),
        "quality_funnel": reports.quality_funnel(health_df),
        "ingestion_activity": reports.ingestion_activity(silver_df),
        "temperature_trend": reports.temperature_trend(gold_df),
        "health_alerts": reports.health_alerts(gold_df),
        "run_history": reports.run_history(runs_df),
        "vibration_trend": reports.vibration_trend(gold_df),
    }


def refresh_dashboard(workspace: Workspace) -> DataFrame:
    """Ensure the SQL views exist, publish all datasets concurrently, and return the published row count of each."""
    spark = workspace.spark
    set_up_workspace(workspace)
    snapshot_dir = workspace.root / "reports" / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    datasets = build_dashboard_reports(workspace)

    def publish(name: str) -> DataFrame:
        path = (snapshot_dir / name).path
        datasets[name].write.parquet(path)
        published_df = spark.read.schema(datasets[name].schema).parquet(path)
        return published_df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )

    with default_settings(spark, PARQUET_SETTINGS), ThreadPoolExecutor(
        len(datasets)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish), name)
            for name in datasets
        ]
        count_dfs = [future.result() for future in futures]
    (snapshot_dir / _COMPLETE_MARKER).write_note("")
    return union_by_name(count_dfs)


def get_published_path(workspace: Workspace, report_name: str) -> str:
    """Return the report's path in the latest complete snapshot. Reading its files in name order preserves row order."""
    markers = workspace.root.find(f"reports/*/{_COMPLETE_MARKER}")
    if not markers:
        raise FileNotFoundError(
            f"no dashboard has been published under {workspace.root.path}"
        )
    return (
        workspace.root / markers[-1].removesuffix(_COMPLETE_MARKER) / report_name
    ).path
