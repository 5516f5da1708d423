"""Deterministic synthetic data at any scale: reading generation and fault injection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import choose_uniformly, deterministic_uniform
from gaugeline.functions.times import format_iso, shift_time
from gaugeline.operators.shaping import number_duplicates
from gaugeline.operators.validation import is_valid, with_event_time
from gaugeline.schemas import BRONZE, SENSORS
from gaugeline.settings import DEFAULT_RULES, STATUSES, Rules
from gaugeline.sources.literals import create_literal_df

FAULT_RATE = 0.05

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Fault:
    """An invalid `value` to inject into one `field` of a reading."""

    field: str
    value: float | str | None

    def is_present(self) -> Column:
        return F.col(self.field).eqNullSafe(self.value)


# Supported faults; each violates exactly one of the default rules.
FAULTS = {
    "null_machine_id": Fault("machine_id", None),
    "high_temperature": Fault("temperature", 999.0),
    "high_humidity": Fault("humidity", 150.0),
    "high_vibration": Fault("vibration", 75.0),
    "invalid_status": Fault("status", "melting"),
    "bad_timestamp": Fault("timestamp", "abc"),
}


@dataclass(frozen=True)
class BurstConfig:
    """Load test settings: `machines` each send `per_second` readings per second for `seconds`.

    Sensor values are drawn uniformly from the configured ranges.
    """

    start: datetime
    machines: int = 10
    seconds: float = 30.0
    per_second: float = 1.0
    fault_rate: float = FAULT_RATE
    seed: int = 0
    temperature: tuple[float, float] = (45.0, 80.0)
    humidity: tuple[float, float] = (30.0, 70.0)
    vibration: tuple[float, float] = (0.1, 5.0)

    def __post_init__(self) -> None:
        if self.machines < 1:
            raise ValueError("a burst needs at least one machine")
        if not self.per_second > 0:
            raise ValueError("the number of readings per second must be positive")
        if self.seconds < 0:
            raise ValueError("a burst cannot last a negative time")
        if self.start.tzinfo is None:
            raise ValueError("the start of a burst needs a time zone")

    @property
    def ticks(self) -> int:
        """Number of readings per machine."""
        return math.ceil(round(self.seconds * self.per_second, 9))


def format_machine_id(machine_number: Column, num_machines: int) -> Column:
    """Format an ID such as `machine_01`, zero-padded to fit the fleet size so that IDs sort in numeric order."""
    return F.concat(
        F.lit("machine_"),
        F.lpad(machine_number.cast("string"), max(2, len(str(num_machines))), "0"),
    )


def generate_burst(spark: SparkSession, config: BurstConfig) -> DataFrame:
    """Generate a burst of raw readings with additional `source_machine`, `tick` and `is_corrupt` columns."""
    num_rows = config.machines * config.ticks
    num_tasks = max(
        math.ceil(num_rows / _ROWS_PER_TASK),
        min(spark.sparkContext.defaultParallelism, 1 + num_rows // 10_000),
    )
    grid_df = spark.range(0, num_rows, numPartitions=num_tasks).select(
        format_machine_id(F.col("id") % config.machines + 1, config.machines).alias(
            "source_machine"
        ),
        F.call_function("div", F.col("id"), F.lit(config.machines))
        .cast("int")
        .alias("tick"),
    )

    def sample_sensor_value(sensor: str) -> Column:
        low, high = getattr(config, sensor)
        return (
            F.rint(
                (
                    low
                    + (high - low)
                    * deterministic_uniform(config.seed, sensor, grid_df.columns)
                )
                * 10
            )
            / 10
        )

    valid_df = grid_df.withColumns(
        {
            "machine_id": F.col("source_machine"),
            **{sensor: sample_sensor_value(sensor) for sensor in SENSORS},
            "status": choose_uniformly(
                STATUSES, deterministic_uniform(config.seed, "status", grid_df.columns)
            ),
            "timestamp": format_iso(
                shift_time(
                    F.lit(config.start), F.floor(F.col("tick") / config.per_second)
                )
            ),
        }
    )
    return inject_faults(
        valid_df, config.fault_rate, seed=config.seed, key=grid_df.columns
    ).drop("fault")


def inject_faults(
    raw: DataFrame,
    rate: float = FAULT_RATE,
    fault: str | None = None,
    seed: int = 0,
    key: Sequence[str] = (),
) -> DataFrame:
    """Inject the named fault, or a random one from `FAULTS`, into each row with probability `rate`.

    Adds `fault` and `is_corrupt`. Sampling is determined by the seed and the row's unique `key`. Without a key,
    duplicate rows are numbered first, at the cost of a shuffle, so that each is still sampled independently.
    """
    if fault is not None and fault not in FAULTS:
        raise ValueError(f"unknown fault {fault!r}; choose from {', '.join(FAULTS)}")
    keyed_df = raw if key else number_duplicates(raw)
    hashed_df = keyed_df.withColumn("row_hash", F.xxhash64(*(key or keyed_df.columns)))
    should_corrupt = deterministic_uniform(seed, "corrupt", ["row_hash"]) < rate
    fault_name = choose_uniformly(
        [fault] if fault else list(FAULTS),
        deterministic_uniform(seed, "fault", ["row_hash"]),
    )
    labeled_df = hashed_df.select(
        *raw.columns, F.when(should_corrupt, fault_name).alias("fault")
    )
    corrupted_columns = {
        spec.field: F.when(F.col("fault") == name, F.lit(spec.value)).otherwise(
            F.col(spec.field)
        )
        for name, spec in FAULTS.items()
    }
    return labeled_df.withColumns(
        {**corrupted_columns, "is_corrupt": F.col("fault").isNotNull()}
    )


def fault_drill(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    rate: float = FAULT_RATE,
    fault: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Inject faults into valid readings, revalidate, and count total and rejected rows per fault, including `none`."""
    valid_df = with_event_time(raw).filter(is_valid(rules)).select(*BRONZE.names)
    counts_df = (
        with_event_time(inject_faults(valid_df, rate, fault, seed))
        .groupBy(F.coalesce("fault", F.lit("none")).alias("fault"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_valid(rules)).alias("rejected_rows"),
        )
    )
    zero_counts = [
        {"fault": name, "row_count": 0, "rejected_rows": 0}
        for name in (*FAULTS, "none")
    ]
    return (
        counts_df.union(
            create_literal_df(raw.sparkSession, zero_counts, counts_df.schema)
        )
        .groupBy("fault")
        .agg(
            F.sum(F.sum("row_count")).over(Window.partitionBy()).alias("input_rows"),
            F.sum("row_count").alias("row_count"),
            F.sum("rejected_rows").alias("rejected_rows"),
        )
    )
