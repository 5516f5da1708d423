"""Helpers that prepare training data for Spark ML estimators."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_ROWS_PER_TASK = 25_000


def feature_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble `columns` into the `features` vector that Spark ML estimators expect."""
    return array_to_vector(F.array(*columns).cast("array<double>")).alias("features")


def partition_for_training(examples: DataFrame, row_count: int) -> DataFrame:
    """Coalesce `examples` based on `row_count` to limit task overhead, which every training iteration incurs."""
    return examples.coalesce(math.ceil(row_count / _MIN_ROWS_PER_TASK))
