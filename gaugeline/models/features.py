"""Features for the predictive models, describing each machine's condition at the end of each minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.metrics import (
    group_by_machine_minute,
    minute_range_window,
    with_minute_no,
)
from gaugeline.schemas import MINUTE_KEY

CONDITION_FEATURES = (
    "avg_temperature",
    "avg_vibration",
    "idle_share",
    "error_share",
    "recent_idle_share",
    "recent_error_share",
    "temperature_offset",
    "vibration_offset",
    "temperature_change",
    "vibration_change",
    "temperature_excess",
    "vibration_excess",
    "temperature_surge",
    "vibration_surge",
    "heat_to_lose",
)

_RECENT_MINUTES = 4


def build_minute_features(clean: DataFrame) -> DataFrame:
    """Compute `CONDITION_FEATURES` per machine and minute. Features are never null and use no future data.

    For each sensor, the offset is relative to the machine's cumulative mean while running, and the change is relative
    to its trailing mean. The excess is the positive offset scaled by load, and the surge is its recent component.
    """
    sensors = ("temperature", "vibration")
    status = F.col("status")
    minute_stats = group_by_machine_minute(clean).agg(
        *(F.avg(sensor).alias(f"avg_{sensor}") for sensor in sensors),
        *(
            F.avg(F.when(status == "running", F.col(sensor))).alias(f"running_{sensor}")
            for sensor in sensors
        ),
        *(
            F.avg((status == name).cast("int")).alias(f"{name}_share")
            for name in ("idle", "error")
        ),
    )
    cumulative_window = minute_range_window(Window.unboundedPreceding, 0)
    trailing_window = minute_range_window(-_RECENT_MINUTES, -1)

    window_features = {
        f"recent_{name}": F.avg(name).over(trailing_window)
        for name in ("idle_share", "error_share")
    }
    for sensor in sensors:
        window_features[f"{sensor}_offset"] = F.col(f"avg_{sensor}") - F.avg(
            f"running_{sensor}"
        ).over(cumulative_window)
        window_features[f"{sensor}_change"] = F.col(f"avg_{sensor}") - F.avg(
            f"avg_{sensor}"
        ).over(trailing_window)

    def scale_by_load(increase: Column) -> Column:
        return F.greatest(increase, F.lit(0.0)) * (
            1 - F.col("idle_share") - F.col("error_share")
        )

    interaction_features = {
        "heat_to_lose": F.col("temperature_offset") * F.col("error_share")
    }
    for sensor in sensors:
        interaction_features[f"{sensor}_excess"] = scale_by_load(
            F.col(f"{sensor}_offset")
        )
        interaction_features[f"{sensor}_surge"] = scale_by_load(
            F.least(f"{sensor}_offset", f"{sensor}_change")
        )

    windowed = with_minute_no(minute_stats).withColumns(
        {name: F.zeroifnull(value) for name, value in window_features.items()}
    )
    return windowed.withColumns(interaction_features).select(
        *MINUTE_KEY, "minute_no", *CONDITION_FEATURES
    )
