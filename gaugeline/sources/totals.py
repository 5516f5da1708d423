"""Table statistics that are updated incrementally on each write, so they can be read without a table scan."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Totals = dict[str, Any]


@dataclass(frozen=True)
class TotalsSpec:
    """Statistics to track besides `rows`: `maxima` of SQL expressions and `counts` of rows matching SQL conditions."""

    maxima: Mapping[str, str] = field(default_factory=dict)
    counts: Mapping[str, str] = field(default_factory=dict)

    def aggregates(self) -> list[Column]:
        return [
            F.count("*").alias("rows"),
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in self.counts.items()
            ),
            *(
                F.max(F.expr(expression)).alias(name)
                for name, expression in self.maxima.items()
            ),
        ]

    def of(self, df: DataFrame) -> Totals:
        return df.agg(*self.aggregates()).first().asDict()

    def of_nothing(self) -> Totals:
        return {
            **dict.fromkeys(["rows", *self.counts], 0),
            **dict.fromkeys(self.maxima),
        }

    def after(self, previous: Totals, added: Totals, removed: Totals) -> Totals | None:
        """Return the updated totals, or None if the removed rows held a maximum that must be recomputed."""
        totals = {
            name: previous[name] + added[name] - removed[name]
            for name in ("rows", *self.counts)
        }
        for name in self.maxima:
            totals[name] = max(
                (value for value in (previous[name], added[name]) if value is not None),
                default=None,
            )
            if removed[name] == totals[name] != added[name]:
                return None
        return totals
