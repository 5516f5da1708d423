"""Fitted linear models stored compactly as coefficients and scored with a column expression."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import Model
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.sources.storage import StoragePath


@dataclass(frozen=True)
class LinearModel:
    """An intercept and weights keyed by column name. Intercept-only models are the fallback when fitting is skipped."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def of(cls, spark_model: Model, feature_names: Sequence[str]) -> "LinearModel":
        """Extract the coefficients of a Spark model fitted on `feature_vector(feature_names)`."""
        return cls(
            spark_model.intercept,
            dict(
                zip(
                    feature_names,
                    spark_model.coefficients.toArray().tolist(),
                    strict=True,
                )
            ),
        )

    @classmethod
    def load(cls, location: StoragePath) -> "LinearModel":
        text = location.read_note()
        if text is None:
            raise FileNotFoundError(f"no model has been saved at {location.path}")
        return cls(**json.loads(text))

    def save(self, location: StoragePath) -> None:
        location.write_note(json.dumps(asdict(self), indent=2))

    def score(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
