"""Small typed DataFrames built from Python values, for run records and summaries."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Build a local relation from `rows`, so reading it starts no Python worker. Timestamps must be timezone-aware."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def materialize_row(summary_df: DataFrame) -> DataFrame:
    """Eagerly evaluate the single-row `summary_df`, so later changes to its source tables do not affect it."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )
