"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans import (
    breakdowns,
    dashboard,
    exploration,
    fleet,
    landing,
    machines,
    monitors,
    pipeline,
    predictions,
    quality,
    runs,
)
from gaugeline.sources.dataset import DataSet

Query = Callable[[SparkSession, DataSet], DataFrame]

_TOPICS = (
    pipeline,
    landing,
    dashboard,
    exploration,
    quality,
    monitors,
    machines,
    fleet,
    breakdowns,
    runs,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for `query`, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
