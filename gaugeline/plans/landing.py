"""Plans for writing, reading, validating and compacting JSON files in the landing zone."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.jobs.compaction import compact_landing
from gaugeline.jobs.load_test import land_burst
from gaugeline.jobs.replay import create_temp_workspace
from gaugeline.operators import explore, landed_files
from gaugeline.operators.synthetic import BurstConfig, generate_burst
from gaugeline.plans.common import READING_FIELDS, WITH_RECORDS
from gaugeline.sources.dataset import DataSet, read_table
from gaugeline.sources.records import parse_readings

# A fixed start time keeps the load test reproducible.
BURST_START = datetime(2026, 9, 15, 5, tzinfo=UTC)


def land_readings_json(spark: SparkSession, data: DataSet) -> DataFrame:
    """Write all readings to the landing zone as JSON and read them back. The round trip is lossless."""
    landing = create_temp_workspace(spark).landing
    landing.land(read_table(spark, data, "readings"))
    return landing.read()


LAND_READINGS_JSON_SQL = f"SELECT {READING_FIELDS} FROM readings"


def load_test_burst(
    spark: SparkSession, data: DataSet, start: datetime = BURST_START
) -> DataFrame:
    """Write 30 seconds of synthetic readings for a roster-sized fleet to the landing zone and return them."""
    burst_config = BurstConfig(
        start, machines=read_table(spark, data, "machines").count()
    )
    land_burst(create_temp_workspace(spark), burst_config)
    return generate_burst(spark, burst_config)


def landing_file_encoding(spark: SparkSession, data: DataSet) -> DataFrame:
    """Encode each raw reading as a landing message with a unique file name, for export or replay."""
    source_position_cols = ["_metadata.file_name", "_metadata.row_index"]
    return landed_files.encode_messages(
        read_table(spark, data, "readings"), source_position_cols
    )


def landing_exploration(spark: SparkSession, data: DataSet) -> DataFrame:
    """Parse the landing records without validation and summarize them per machine."""
    return explore.build_readings_overview(
        parse_readings(read_table(spark, data, "landing_files"))
    ).machines


LANDING_EXPLORATION_SQL = f"""{WITH_RECORDS}
SELECT machine_id, avg(temperature) AS avg_temperature, count(*) AS event_count FROM landed GROUP BY machine_id
"""


def landing_inventory(spark: SparkSession, data: DataSet) -> DataFrame:
    """Count the files and bytes landed per minute, with a cumulative file count."""
    files_df = read_table(spark, data, "landing_files")
    return landed_files.build_file_inventory(
        files_df.withColumn("size", F.octet_length("body"))
    )


LANDING_INVENTORY_SQL = """
SELECT date_trunc('minute', landed_at AT TIME ZONE 'UTC') AS landed_minute, count(*) AS files_added,
    sum(strlen(body))::BIGINT AS bytes_added, count(*) FILTER (body = '') AS empty_files,
    max(strlen(body)) AS largest_bytes, (sum(count(*)) OVER (ORDER BY landed_minute))::BIGINT AS files_total
FROM landing_files GROUP BY landed_minute
"""


def landing_schema_drift(spark: SparkSession, data: DataSet) -> DataFrame:
    """Detect drift masked by the fixed schema: unknown or missing fields, type mismatches and malformed records."""
    return landed_files.detect_schema_drift(read_table(spark, data, "landing_files"))


LANDING_SCHEMA_DRIFT_SQL = f"""{WITH_RECORDS}, required AS (
    SELECT *, unnest(['machine_id', 'temperature', 'humidity', 'vibration', 'status', 'timestamp']) AS field
    FROM records WHERE document IS NOT NULL
), findings AS (
    SELECT field, json_type, landed_at FROM members
    UNION ALL SELECT field, 'missing', landed_at FROM required ANTI JOIN members USING (file_name, line_no, field)
    UNION ALL SELECT NULL, 'malformed', landed_at FROM records WHERE document IS NULL
)
SELECT field, json_type, count(*) AS record_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    json_type = 'number' AND field IN ('temperature', 'humidity', 'vibration')
        OR json_type = 'string' AND field IN ('machine_id', 'status', 'timestamp') AS is_expected
FROM findings GROUP BY field, json_type
"""


def landing_bronze_reconcile(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find landing records missing from bronze, distinguishing overdue records from pending ones."""
    files_df = read_table(spark, data, "landing_files")
    readings_df = read_table(spark, data, "readings")
    return landed_files.find_missing_from_bronze(files_df, readings_df)


LANDING_BRONZE_RECONCILE_SQL = f"""{WITH_RECORDS}
SELECT {READING_FIELDS}, count(file_name) AS landed_copies, count(*) - count(file_name) AS bronze_copies,
    min(file_name) AS first_file,
    (min(landed_at) <= (SELECT max(landed_at) AT TIME ZONE 'UTC' FROM readings)) IS TRUE AS is_overdue
FROM (SELECT * FROM landed UNION ALL BY NAME SELECT {READING_FIELDS} FROM readings)
GROUP BY {READING_FIELDS} HAVING landed_copies > bronze_copies
"""


def landing_compaction(spark: SparkSession, data: DataSet) -> DataFrame:
    """Compact the landing files into a few JSON Lines files per hour, separating out malformed records."""
    return compact_landing(
        create_temp_workspace(spark), read_table(spark, data, "landing_files")
    )


LANDING_COMPACTION_SQL = f"""{WITH_RECORDS}
SELECT date_trunc('hour', landed_at) AS landed_hour, count(DISTINCT file_name) AS source_files,
    count(document) AS archived_records, count(line_no) - count(document) AS malformed_records,
    ceil(count(document) / 1000000)::BIGINT AS archive_files
FROM pieces LEFT JOIN records USING (file_name, landed_at) GROUP BY landed_hour
"""
