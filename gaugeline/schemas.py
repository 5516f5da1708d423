"""Explicit table schemas. Schemas are never inferred, so an empty directory reads as an empty, typed table."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SENSORS = ("temperature", "humidity", "vibration")

_MEASUREMENT = build_schema(
    machine_id=TEXT, temperature=DOUBLE, humidity=DOUBLE, vibration=DOUBLE, status=TEXT
)

BRONZE = build_schema(_MEASUREMENT, timestamp=TEXT)

SILVER = build_schema(_MEASUREMENT, event_time=TIMESTAMP)

GOLD = build_schema(
    machine_id=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    avg_temperature=DOUBLE,
    max_temperature=DOUBLE,
    avg_vibration=DOUBLE,
    event_count=BIGINT,
    error_count=BIGINT,
    is_overheating=BOOLEAN,
)

MINUTE_KEY = ("machine_id", "window_start")

RUNS = build_schema(
    run_id=TEXT,
    run_timestamp=TIMESTAMP,
    landing_files_added=BIGINT,
    bronze_rows_added=BIGINT,
    silver_rows_added=BIGINT,
    gold_windows_added=BIGINT,
    bronze_rows_total=BIGINT,
    silver_rows_total=BIGINT,
    gold_windows_total=BIGINT,
    rejected_rows_total=BIGINT,
    quality_rate_pct=DOUBLE,
    duration_seconds=DOUBLE,
    status=TEXT,
)

READINGS = build_schema(BRONZE, landed_at=TIMESTAMP)

CLEAN_READINGS = build_schema(SILVER, landed_at=TIMESTAMP)

LANDING_FILES = build_schema(file_name=TEXT, landed_at=TIMESTAMP, body=TEXT)

RUN_LOG = build_schema(RUNS, line_id=BIGINT)

MACHINES = build_schema(
    machine_id=TEXT, site_id=BIGINT, line_id=BIGINT, model=TEXT, report_interval_s=INT
)

BREAKDOWNS = build_schema(
    breakdown_id=BIGINT,
    machine_id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    cause=TEXT,
    note=TEXT,
)
