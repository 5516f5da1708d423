"""Queries on breakdown tickets, standalone and joined to sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import breakdowns
from gaugeline.plans.common import TICKETS, WITH_LAYERS, load_gold, load_silver
from gaugeline.sources.dataset import DataSet, read_table


def breakdown_last_reading(spark: SparkSession, data: DataSet) -> DataFrame:
    """Join each breakdown to the machine's latest preceding reading (an as-of join)."""
    return breakdowns.join_last_reading(
        read_table(spark, data, "breakdowns"), load_silver(spark, data)
    )


BREAKDOWN_LAST_READING_SQL = f"""{WITH_LAYERS}
SELECT breakdown_id, tickets.machine_id, started_at, event_time, temperature, vibration, status,
    date_diff('microsecond', event_time, started_at) / 1e6 AS age_seconds
FROM {TICKETS} AS tickets LEFT JOIN silver ON tickets.machine_id = silver.machine_id AND event_time < started_at
QUALIFY row_number() OVER (
    PARTITION BY breakdown_id ORDER BY event_time DESC, temperature DESC, vibration DESC, status DESC) = 1
"""


def overheat_threshold_backtest(spark: SparkSession, data: DataSet) -> DataFrame:
    """Backtest the current and alternative overheating thresholds against recorded breakdowns."""
    return breakdowns.backtest_thresholds(
        load_gold(spark, data), read_table(spark, data, "breakdowns")
    )


OVERHEAT_THRESHOLD_BACKTEST_SQL = f"""{WITH_LAYERS}, pairs AS (
    SELECT * FROM gold JOIN {TICKETS} USING (machine_id)
    WHERE started_at >= window_end AND started_at < window_end + INTERVAL 10 MINUTE
), counts AS (
    SELECT threshold, (SELECT count(*) FROM gold WHERE max_temperature > threshold) AS alert_minutes,
        (SELECT count(DISTINCT (machine_id, window_start)) FROM pairs WHERE max_temperature > threshold) AS true_alerts,
        (SELECT count(DISTINCT breakdown_id) FROM pairs) AS watched_breakdowns,
        (SELECT count(DISTINCT breakdown_id) FROM pairs WHERE max_temperature > threshold) AS caught_breakdowns
    FROM (VALUES (70), (75), (80), (85), (90), (95)) AS thresholds(threshold)
)
SELECT *, true_alerts / nullif(alert_minutes, 0) AS alert_precision,
    caught_breakdowns / nullif(watched_breakdowns, 0) AS alert_recall
FROM counts
"""


def unticketed_stops(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find machine stops that appear in the readings but have no matching ticket."""
    return breakdowns.find_unticketed_stops(
        load_gold(spark, data), read_table(spark, data, "breakdowns")
    )


UNTICKETED_STOPS_SQL = f"""{WITH_LAYERS}, still AS (
    SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY machine_id ORDER BY window_start)) AS run
    FROM gold WHERE error_count = event_count
), standstills AS (
    SELECT machine_id, min(window_start) AS stop_start, max(window_end) AS stop_end, count(*) AS duration_minutes,
        sum(error_count)::BIGINT AS error_count
    FROM still GROUP BY machine_id, run HAVING count(*) >= 2
)
SELECT * FROM standstills WHERE NOT EXISTS (
    FROM {TICKETS} AS ticket WHERE ticket.machine_id = standstills.machine_id AND started_at < stop_end
        AND (started_at >= stop_start - INTERVAL 5 MINUTE OR ended_at > stop_start))
"""


def machine_downtime(spark: SparkSession, data: DataSet) -> DataFrame:
    """Compute downtime, mean time to repair and mean time between failures per machine, merging overlapping tickets."""
    return breakdowns.machine_downtime(read_table(spark, data, "breakdowns"))


MACHINE_DOWNTIME_SQL = f"""
WITH finished AS (
    SELECT *, max(ended_at) OVER (
        PARTITION BY machine_id ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM {TICKETS} WHERE machine_id IS NOT NULL AND ended_at > started_at
), numbered AS (
    SELECT *, count(*) FILTER (started_at > covered_until) OVER (PARTITION BY machine_id ORDER BY started_at) AS outage
    FROM finished
), outages AS (
    SELECT machine_id, count(*) AS tickets, epoch_us(min(started_at)) AS down_at, epoch_us(max(ended_at)) AS up_at,
        lag(epoch_us(max(ended_at))) OVER (PARTITION BY machine_id ORDER BY outage) AS last_up_at
    FROM numbered GROUP BY machine_id, outage
)
SELECT machine_id, sum(tickets)::BIGINT AS tickets, count(*) AS outages, sum(up_at - down_at) / 1e6 AS downtime_seconds,
    avg(up_at - down_at) / 1e6 AS mean_repair_seconds, avg(down_at - last_up_at) / 1e6 AS mean_between_seconds
FROM outages GROUP BY machine_id
"""
