"""Shared query helpers: Spark layer loaders, their SQL equivalents and the replay schedule."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.metrics import compute_window_metrics
from gaugeline.operators.validation import valid_readings
from gaugeline.schemas import SILVER
from gaugeline.sources.dataset import DataSet, StoredLayers, read_table, stream_table

# Replay cutoffs that split a 22:00 to 04:00 night shift into three batches. A final run processes the remaining data.
RUN_TIMES = (datetime(2026, 9, 15, 0, tzinfo=UTC), datetime(2026, 9, 15, 2, tzinfo=UTC))


def load_silver(spark: SparkSession, data: DataSet, *extra_columns: str) -> DataFrame:
    """Load the dataset's valid readings. For a workspace, read the stored silver layer."""
    if isinstance(data, StoredLayers):
        return data.workspace.clean_readings.read_dates(data.dates).select(
            *SILVER.names, *extra_columns
        )
    return valid_readings(read_table(spark, data, "readings"), keep=extra_columns)


def load_silver_stream(
    spark: SparkSession, data: DataSet, *extra_columns: str
) -> DataFrame:
    """Load the dataset's valid readings as a stream delivered in a single micro-batch."""
    if isinstance(data, StoredLayers):
        stream_df = data.workspace.clean_readings.read_stream(datetime.now(UTC))
        return data.on_dates(stream_df, "event_time").select(
            *SILVER.names, *extra_columns
        )
    return valid_readings(stream_table(spark, data, "readings"), keep=extra_columns)


def load_gold(spark: SparkSession, data: DataSet) -> DataFrame:
    """Compute metrics per machine and minute, including late data and the latest windows.

    For a workspace, read the stored gold layer instead.
    """
    if isinstance(data, StoredLayers):
        return data.workspace.gold.read_dates(data.dates)
    return compute_window_metrics(load_silver(spark, data))


READING_FIELDS = 'machine_id, temperature, humidity, vibration, status, "timestamp"'

SILVER_FIELDS = "machine_id, temperature, humidity, vibration, status, event_time"

GOLD_FIELDS = """machine_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    avg(temperature) AS avg_temperature, max(temperature) AS max_temperature, avg(vibration) AS avg_vibration,
    count(*) AS event_count, count(*) FILTER (status = 'error') AS error_count,
    max(temperature) > 85 AS is_overheating"""

# The `judged` CTE is bronze with a violation flag per rule. Timestamps are timezone-naive UTC.
WITH_LAYERS = rf"""
WITH parsed AS (
    SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at),
        CASE
            WHEN NOT regexp_full_match(
                "timestamp", '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?') THEN NULL
            WHEN regexp_matches("timestamp", '[+-]\d\d:\d\d$')
                THEN try_cast("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE try_cast("timestamp" AS TIMESTAMP)
        END AS event_time
    FROM readings
), checked AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        machine_id IS NULL AS bad_machine_id,
        (temperature BETWEEN -20 AND 150) IS NOT TRUE AS bad_temperature,
        (humidity BETWEEN 0 AND 100) IS NOT TRUE AS bad_humidity,
        (vibration BETWEEN 0 AND 50) IS NOT TRUE AS bad_vibration,
        (lower(status) IN ('running', 'idle', 'error')) IS NOT TRUE AS bad_status,
        event_time IS NULL AS bad_timestamp
    FROM parsed
), judged AS (
    SELECT *, bad_machine_id::INT + bad_temperature::INT + bad_humidity::INT + bad_vibration::INT + bad_status::INT
        + bad_timestamp::INT AS faults
    FROM checked
), silver AS (
    SELECT machine_id, temperature, humidity, vibration, lower(status) AS status, event_time, window_start, landed_at
    FROM judged WHERE faults = 0
), gold AS (
    SELECT {GOLD_FIELDS} FROM silver GROUP BY machine_id, window_start
)"""

# One row per machine and event time with its highest-priority status, plus the next event time and status.
WITH_STATUS_STEPS = f"""{WITH_LAYERS}, instants AS (
    SELECT machine_id, event_time,
        CASE WHEN bool_or(status = 'error') THEN 'error' WHEN bool_or(status = 'running') THEN 'running' ELSE 'idle' END
            AS status
    FROM silver GROUP BY machine_id, event_time
), steps AS (
    SELECT *, lead(event_time) OVER series AS next_time, lead(status) OVER series AS next_status
    FROM instants WINDOW series AS (PARTITION BY machine_id ORDER BY event_time)
)"""

TICKETS = """(
    SELECT DISTINCT breakdown_id, machine_id, started_at AT TIME ZONE 'UTC' AS started_at,
        ended_at AT TIME ZONE 'UTC' AS ended_at
    FROM breakdowns)"""

WATERMARK = "(SELECT max(event_time) - INTERVAL 2 MINUTE FROM silver)"

RUN_NO = (
    "(1 + "
    + " + ".join(f"(landed_at >= TIMESTAMP '{time:%F %T}')::INT" for time in RUN_TIMES)
    + ")"
)

# Replay silver in three runs: `runs` holds the watermark after each run, and `replayed` flags late readings.
WITH_REPLAY = f"""{WITH_LAYERS}, runs AS (
    SELECT run_no, max(event_time) AS newest, newest - INTERVAL 2 MINUTE AS watermark
    FROM (VALUES (1), (2), (3)) AS numbers(run_no) LEFT JOIN silver ON {RUN_NO} <= run_no GROUP BY run_no
), replayed AS (
    SELECT silver.*, {RUN_NO} AS run_no, earlier.newest AS newest_before,
        (window_start + INTERVAL 1 MINUTE <= earlier.watermark) IS TRUE AS is_late
    FROM silver LEFT JOIN runs AS earlier ON earlier.run_no = {RUN_NO} - 1
), streamed_gold AS (
    SELECT {GOLD_FIELDS}, min(run_no) AS first_run, max(run_no) AS last_run
    FROM replayed WHERE NOT is_late GROUP BY machine_id, window_start
)"""

# Parse `landing_files` into records, their top-level JSON `members` and the resulting readings. NaN and trailing
# commas are rejected explicitly because DuckDB accepts them even though they are invalid JSON.
WITH_RECORDS = r"""
WITH pieces AS (
    SELECT file_name, landed_at AT TIME ZONE 'UTC' AS landed_at,
        CASE WHEN file_name LIKE '%.jsonl' THEN string_split(body, chr(10)) ELSE [body] END AS texts
    FROM landing_files
), records AS (
    SELECT file_name, line_no, landed_at,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN text END AS document
    FROM (SELECT file_name, landed_at, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no FROM pieces)
    WHERE regexp_matches(text, '\S')
), members AS (
    SELECT file_name, line_no, landed_at, member.key AS field, member.value ->> '$' AS content,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(member.type) END AS json_type
    FROM records, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no, member.key ORDER BY member.id DESC) = 1
), landed AS (
    SELECT file_name, landed_at,
        max(content) FILTER (field = 'machine_id') AS machine_id,
        (max(content) FILTER (field = 'temperature' AND json_type = 'number'))::DOUBLE AS temperature,
        (max(content) FILTER (field = 'humidity' AND json_type = 'number'))::DOUBLE AS humidity,
        (max(content) FILTER (field = 'vibration' AND json_type = 'number'))::DOUBLE AS vibration,
        max(content) FILTER (field = 'status') AS status,
        max(content) FILTER (field = 'timestamp') AS "timestamp"
    FROM records LEFT JOIN members USING (file_name, line_no, landed_at)
    GROUP BY file_name, line_no, landed_at
)"""


def round_half_up_sql(expression: str, digits: int) -> str:
    """Return SQL that rounds `expression` to nine decimal places, then half away from zero to `digits` places."""
    return f"round(({expression})::DECIMAL(38, 9), {digits})::DOUBLE"


def rate(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to one decimal place."""
    return round_half_up_sql(f"100 * ({numerator}) / nullif({denominator}, 0)", 1)
