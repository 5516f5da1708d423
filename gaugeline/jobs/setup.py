"""Initialize a storage root and register its SQL views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.shaping import union_by_name
from gaugeline.sources.table import Table
from gaugeline.sources.workspace import TABLE_NAMES, Workspace

HEALTH_VIEW = "pipeline_health"

_HEALTH_VIEW_SQL = """
SELECT bronze.size AS bronze_rows,
       silver.size AS silver_rows,
       gold.size AS gold_window_rows,
       bronze.size - silver.size AS rejected_rows,
       (2000 * silver.size + bronze.size) DIV nullif(2 * bronze.size, 0) / 10 AS quality_rate_pct,
       bronze.newest AS last_bronze_timestamp,
       silver.newest AS last_silver_event_time,
       gold.newest AS last_gold_window_end,
       last_pipeline_run
FROM (SELECT (SELECT struct(count(*) AS size, max(`timestamp`) AS newest) FROM {bronze}) AS bronze,
             (SELECT struct(count(*) AS size, max(event_time) AS newest) FROM {silver}) AS silver,
             (SELECT struct(count(*) AS size, max(window_end) AS newest) FROM {gold}) AS gold,
             (SELECT max(run_timestamp) FROM {runs}) AS last_pipeline_run)
"""


def set_up_workspace(workspace: Workspace, database: str | None = None) -> list[str]:
    """Create any missing folders and tables, register the views, and return the layers that were created.

    Idempotent: existing rows are never modified, and an unreadable table raises an error.
    """
    workspace.landing.ensure()
    for stream in ("bronze", "silver", "gold"):
        workspace.checkpoint(stream).make_folder()
    created_layers = [
        layer for layer, table in workspace.layers.items() if table.ensure()
    ]
    create_views(workspace, database)
    return created_layers


def create_views(workspace: Workspace, database: str | None = None) -> None:
    """Create a view per table and the single-row health view in `database`, or as temporary views if it is omitted.

    The views are defined as SQL text, which is resolved on every query, so they always reflect the current files.
    """
    view_names = {
        layer: _qualify_name(name, database) for layer, name in TABLE_NAMES.items()
    }
    definitions = {
        view_names[layer]: _build_select_sql(table)
        for layer, table in workspace.layers.items()
    }
    definitions[_qualify_name(HEALTH_VIEW, database)] = _HEALTH_VIEW_SQL.format(
        **view_names
    )
    for name, definition in definitions.items():
        workspace.spark.sql(
            f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} VIEW {name} AS {definition}"
        )


def describe_views(workspace: Workspace, database: str | None = None) -> DataFrame:
    """Return the column names and row count of each layer's view."""
    views = {
        layer: workspace.spark.table(_qualify_name(name, database))
        for layer, name in TABLE_NAMES.items()
    }
    return union_by_name(
        view_df.agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"),
            F.lit(",".join(view_df.columns)).alias("column_names"),
            "row_count",
        )
        for layer, view_df in views.items()
    )


def _build_select_sql(table: Table) -> str:
    return f"SELECT {', '.join(map(_quote_identifier, table.schema.names))} FROM parquet.{_quote_identifier(table.location.absolute())}"


def _qualify_name(name: str, database: str | None) -> str:
    return ".".join(
        map(_quote_identifier, [*database.split("."), name] if database else [name])
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
