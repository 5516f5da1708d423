"""Plans for measuring data quality and evaluating the validation rules."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import continuity, lateness, quality, synthetic, validation
from gaugeline.plans.common import READING_FIELDS, WITH_LAYERS, rate, load_silver
from gaugeline.schemas import BRONZE
from gaugeline.settings import DEFAULT_RULES, Rules
from gaugeline.sources.dataset import DataSet, read_table

PROPOSED_RULES = Rules(temperature=(-20.0, 120.0), trim_status=True)


def normalize_readings(spark: SparkSession, data: DataSet) -> DataFrame:
    """Lowercase the status and parse the event time of every raw reading."""
    return validation.normalize_readings(
        read_table(spark, data, "readings").select(*BRONZE.names)
    )


NORMALIZE_READINGS_SQL = f"""{WITH_LAYERS}
SELECT machine_id, temperature, humidity, vibration, lower(status) AS status, "timestamp", event_time FROM parsed
"""


def strict_validity(spark: SparkSession, data: DataSet) -> DataFrame:
    """Validate each raw reading against both the producers' strict rules and the silver rules."""
    return validation.flag_strict_validity(read_table(spark, data, "readings"))


STRICT_VALIDITY_SQL = f"""{WITH_LAYERS}
SELECT {READING_FIELDS}, faults = 0 AND status = lower(status) AS is_valid, faults = 0 AS passes_silver FROM judged
"""


def raw_corruption_probe(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find raw readings that match a known corruption pattern, to confirm that bronze retains them."""
    return quality.find_corrupt_readings(read_table(spark, data, "readings"))


RAW_CORRUPTION_PROBE_SQL = f"""
SELECT {READING_FIELDS} FROM readings
WHERE machine_id IS NULL OR status = 'melting' OR "timestamp" = 'abc' OR temperature > 150
"""


def layer_null_audit(spark: SparkSession, data: DataSet) -> DataFrame:
    """Count nulls per column and corrupt rows before and after cleaning."""
    return quality.layer_null_audit(read_table(spark, data, "readings"))


_NULL_AUDIT = """count(*) AS row_count,
    sum((machine_id IS NULL)::INT)::BIGINT AS machine_id_nulls,
    sum((temperature IS NULL)::INT)::BIGINT AS temperature_nulls,
    sum((humidity IS NULL)::INT)::BIGINT AS humidity_nulls,
    sum((vibration IS NULL)::INT)::BIGINT AS vibration_nulls,
    sum((status IS NULL)::INT)::BIGINT AS status_nulls,
    sum((event_time IS NULL)::INT)::BIGINT AS event_time_nulls,
    count(*) FILTER (machine_id IS NULL OR lower(status) = 'melting' OR temperature > 150 OR event_time IS NULL)
        AS corrupt_rows"""

LAYER_NULL_AUDIT_SQL = f"""{WITH_LAYERS}
SELECT 'normalized' AS layer, {_NULL_AUDIT} FROM parsed UNION ALL SELECT 'silver', {_NULL_AUDIT} FROM silver
"""


def fault_injection(spark: SparkSession, data: DataSet) -> DataFrame:
    """Inject six known fault types into 5% of the valid readings and count how many are rejected."""
    return synthetic.fault_drill(read_table(spark, data, "readings"))


def rule_failure_breakdown(spark: SparkSession, data: DataSet) -> DataFrame:
    """Count failures per rule, including those caused by nulls and those where no other rule failed."""
    return quality.count_rule_failures(read_table(spark, data, "readings"))


RULE_FAILURE_BREAKDOWN_SQL = WITH_LAYERS + " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule_name, count(*) FILTER (bad_{rule}) AS failed_rows,
        count(*) FILTER ("{rule}" IS NULL) AS null_rows, count(*) FILTER (bad_{rule} AND faults = 1) AS sole_cause_rows,
        100 * avg(bad_{rule}::INT) AS failed_pct
    FROM judged""" for rule in BRONZE.names)


def machine_quality_scorecard(spark: SparkSession, data: DataSet) -> DataFrame:
    """Report the quality rate, duplicate count and most frequently failed rule per machine."""
    return quality.quality_scorecard(read_table(spark, data, "readings"))


MACHINE_QUALITY_SCORECARD_SQL = f"""{WITH_LAYERS}, senders AS (
    SELECT machine_id, count(*) AS bronze_rows, count(*) FILTER (faults = 0) AS valid_rows,
        count(DISTINCT ({READING_FIELDS})) AS distinct_rows,
        [{", ".join(f"count(*) FILTER (bad_{rule})" for rule in BRONZE.names)}] AS failures
    FROM judged GROUP BY machine_id
)
SELECT machine_id, bronze_rows, valid_rows, {rate("valid_rows", "bronze_rows")} AS quality_rate_pct,
    bronze_rows - distinct_rows AS repeated_rows,
    if(valid_rows < bronze_rows, {BRONZE.names}[list_position(failures, list_max(failures))], NULL) AS top_failed_rule
FROM senders
"""


def resolve_conflicting_readings(spark: SparkSession, data: DataSet) -> DataFrame:
    """Deduplicate readings by machine and event time, keeping the latest arrival."""
    return quality.resolve_conflicts(load_silver(spark, data, "landed_at"))


RESOLVE_CONFLICTING_READINGS_SQL = f"""{WITH_LAYERS}
SELECT machine_id, event_time, temperature, humidity, vibration, status, landed_at, count(*) OVER instant AS copies,
    count(DISTINCT (temperature, humidity, vibration, status)) OVER instant AS versions
FROM silver
WINDOW instant AS (PARTITION BY machine_id, event_time)
QUALIFY row_number() OVER (
    instant ORDER BY landed_at DESC, temperature DESC, humidity DESC, vibration DESC, status DESC) = 1
"""


def roster_coverage(spark: SparkSession, data: DataSet) -> DataFrame:
    """Classify each machine as reporting, silent, missing from the roster or sending only invalid data."""
    return quality.compute_roster_coverage(
        read_table(spark, data, "readings"), read_table(spark, data, "machines")
    )


ROSTER_COVERAGE_SQL = f"""{WITH_LAYERS}
SELECT machine_id, line_id,
    CASE WHEN count(machines.machine_id) = 0 THEN 'unlisted' WHEN count(faults) = 0 THEN 'silent'
        WHEN min(faults) > 0 THEN 'only_invalid' ELSE 'reporting' END AS coverage,
    count(faults) AS bronze_rows, count(*) FILTER (faults = 0) AS valid_rows,
    max(event_time) FILTER (faults = 0) AS last_event_time
FROM judged FULL JOIN machines USING (machine_id) WHERE machine_id IS NOT NULL GROUP BY ALL
"""


def rule_change_replay(
    spark: SparkSession,
    data: DataSet,
    current: Rules = DEFAULT_RULES,
    proposed: Rules = PROPOSED_RULES,
) -> DataFrame:
    """Compare silver row counts and overheating alerts per machine under the current and proposed rules."""
    return quality.compare_rules(read_table(spark, data, "readings"), current, proposed)


RULE_CHANGE_REPLAY_SQL = f"""{WITH_LAYERS}, verdicts AS (
    SELECT *, faults = 0 AS today,
        (faults = bad_status::INT AND temperature <= 120 AND lower(trim(status, ' ')) IN ('running', 'idle', 'error'))
            IS TRUE AS proposed
    FROM judged
)
SELECT machine_id, count(*) FILTER (today) AS rows_before, count(*) FILTER (proposed) AS rows_after,
    count(*) FILTER (proposed AND NOT today) AS rows_gained, count(*) FILTER (today AND NOT proposed) AS rows_lost,
    count(DISTINCT window_start) FILTER (today AND temperature > 85) AS overheating_before,
    count(DISTINCT window_start) FILTER (proposed AND temperature > 85) AS overheating_after
FROM verdicts GROUP BY machine_id HAVING bool_or(today <> proposed)
"""


def stuck_sensors(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find stuck sensors, which pass the range checks but keep reporting the same value."""
    return continuity.stuck_sensors(load_silver(spark, data))


STUCK_SENSORS_SQL = f"""{WITH_LAYERS}, series AS (
    SELECT machine_id, sensor, event_time, max(value) AS value
    FROM silver UNPIVOT (value FOR sensor IN (temperature, humidity, vibration)) GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id, sensor ORDER BY event_time)
        - row_number() OVER (PARTITION BY machine_id, sensor, value ORDER BY event_time) AS stretch
    FROM series
)
SELECT machine_id, sensor, min(event_time) AS first_time, max(event_time) AS last_time, value AS stuck_value,
    count(*) AS instants
FROM stretches GROUP BY machine_id, sensor, value, stretch HAVING count(*) >= 10
"""


def reporting_gaps(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find gaps longer than one minute in each machine's time series and estimate the number of missed readings."""
    return continuity.find_reporting_gaps(
        load_silver(spark, data), read_table(spark, data, "machines")
    )


REPORTING_GAPS_SQL = f"""{WITH_LAYERS}, steps AS (
    SELECT machine_id, lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time) AS gap_start,
        event_time AS gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
    FROM silver
)
SELECT steps.*, if(report_interval_s > 0, ceil(gap_seconds / report_interval_s) - 1, NULL)::BIGINT AS missed_readings
FROM steps LEFT JOIN machines USING (machine_id) WHERE gap_seconds > 60
"""


def clock_skew(spark: SparkSession, data: DataSet) -> DataFrame:
    """Flag machine clocks that are ahead, behind or reset. Clock skew closes windows early or makes readings late."""
    return lateness.clock_offsets(load_silver(spark, data, "landed_at"))


CLOCK_SKEW_SQL = f"""{WITH_LAYERS}, senders AS (
    SELECT machine_id, count(*) AS reading_count, count(*) FILTER (abs(lag) > 12 * 3600) AS reset_readings,
        list_sort(list(lag) FILTER (abs(lag) <= 12 * 3600)) AS lags
    FROM (SELECT machine_id, floor(date_diff('microsecond', event_time, landed_at) / 1e6)::BIGINT AS lag FROM silver)
    GROUP BY machine_id
)
SELECT * EXCLUDE (lags), lags[(len(lags) * 50 + 99) // 100] AS median_lag_seconds,
    lags[(len(lags) * 99 + 99) // 100] AS p99_lag_seconds,
    CASE WHEN reset_readings > 0 THEN 'reset' WHEN median_lag_seconds < -10 THEN 'ahead'
        WHEN median_lag_seconds > 10 THEN 'behind' ELSE 'ok' END AS clock
FROM senders
"""
