"""Fleet-level queries that compare machines by production line, site and model."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.maintenance import write_activity_sketches
from gaugeline.jobs.replay import create_temp_workspace
from gaugeline.operators import clusters, fleet, profiles, status
from gaugeline.operators.metrics import compute_hourly_metrics
from gaugeline.plans.common import (
    WITH_LAYERS,
    WITH_STATUS_STEPS,
    load_gold,
    load_silver,
)
from gaugeline.sources.dataset import DataSet, read_table


def fleet_rollup(spark: SparkSession, data: DataSet) -> DataFrame:
    """Roll up hourly machine health metrics to the production line, site and fleet levels."""
    return fleet.fleet_rollup(
        compute_hourly_metrics(load_gold(spark, data)),
        read_table(spark, data, "machines"),
    )


FLEET_ROLLUP_SQL = f"""{WITH_LAYERS}
SELECT date_trunc('hour', event_time) AS hour_start,
    CASE grouping(site_id, line_id) WHEN 0 THEN 'line' WHEN 1 THEN 'site' ELSE 'fleet' END AS scope, site_id, line_id,
    count(DISTINCT machine_id) AS active_machines, count(*) AS event_count,
    count(*) FILTER (status = 'error') AS error_count, avg(temperature) AS avg_temperature,
    max(temperature) AS max_temperature,
    count(DISTINCT (machine_id, window_start)) FILTER (temperature > 85) AS overheating_minutes
FROM silver LEFT JOIN machines USING (machine_id) GROUP BY hour_start, ROLLUP (site_id, line_id)
"""


def hottest_machines(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return the top five machines per site and hour, ranked by overheating minutes and then maximum temperature."""
    return fleet.hottest_machines(
        compute_hourly_metrics(load_gold(spark, data)),
        read_table(spark, data, "machines"),
    )


HOTTEST_MACHINES_SQL = f"""{WITH_LAYERS}, hours AS (
    SELECT site_id, date_trunc('hour', window_start) AS hour_start, machine_id,
        count(*) FILTER (is_overheating) AS overheating_minutes, max(max_temperature) AS max_temperature
    FROM gold JOIN machines USING (machine_id) WHERE site_id IS NOT NULL GROUP BY ALL
)
SELECT site_id, hour_start, row_number() OVER (
        PARTITION BY site_id, hour_start ORDER BY overheating_minutes DESC, max_temperature DESC, machine_id
    )::INT AS position, machine_id, overheating_minutes, max_temperature
FROM hours QUALIFY position <= 5
"""


def line_peer_deviation(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find machines whose mean temperature is well above their production line's median for the same minute."""
    return fleet.find_line_temperature_outliers(
        load_gold(spark, data), read_table(spark, data, "machines")
    )


LINE_PEER_DEVIATION_SQL = f"""{WITH_LAYERS}
SELECT machine_id, window_start, line_id, avg_temperature, count(*) OVER peers AS line_machines,
    median(avg_temperature) OVER peers AS line_median, avg_temperature - line_median AS excess
FROM gold JOIN machines USING (machine_id) WHERE line_id IS NOT NULL
WINDOW peers AS (PARTITION BY line_id, window_start) QUALIFY line_machines >= 3 AND round(excess, 6) > 15
"""


def overheating_clusters(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find connected components of machines on a line that overheat together, which suggests a shared cause."""
    return clusters.find_overheating_clusters(
        load_silver(spark, data), read_table(spark, data, "machines")
    )


OVERHEATING_CLUSTERS_SQL = f"""{WITH_LAYERS}, hot AS (
    SELECT machine_id, line_id, window_start FROM gold JOIN machines USING (machine_id) WHERE is_overheating
), links AS (
    SELECT one.machine_id, line_id, other.machine_id AS peer
    FROM hot AS one JOIN hot AS other USING (line_id, window_start)
    WHERE one.machine_id <> other.machine_id GROUP BY ALL HAVING count(*) >= 3
), clusters AS (
    WITH RECURSIVE reach AS (
        SELECT machine_id, peer FROM links
        UNION SELECT reach.machine_id, links.peer FROM reach JOIN links ON reach.peer = links.machine_id
    )
    SELECT machine_id, min(peer) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY machine_id
)
SELECT machine_id, line_id, cluster_id, cluster_size, count(*) AS direct_links
FROM links JOIN clusters USING (machine_id) GROUP BY ALL
"""


def status_transitions(spark: SparkSession, data: DataSet) -> DataFrame:
    """Count transitions between the running, idle and error statuses per machine model."""
    return status.count_status_transitions(
        load_silver(spark, data), read_table(spark, data, "machines")
    )


STATUS_TRANSITIONS_SQL = f"""{WITH_STATUS_STEPS}
SELECT model, status AS from_status, next_status AS to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY model, status) AS probability
FROM steps LEFT JOIN machines USING (machine_id)
WHERE next_time <= event_time + INTERVAL 60 SECOND GROUP BY model, status, next_status
"""


def multivariate_outliers(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find readings whose sensor values are individually in range but jointly anomalous for the machine model."""
    return profiles.multivariate_outliers(
        load_silver(spark, data), read_table(spark, data, "machines")
    )


# The squared Mahalanobis distance is the sum of squared z-scores of successive regression residuals.
MULTIVARIATE_OUTLIERS_SQL = f"""{WITH_LAYERS}, centred AS (
    SELECT *, temperature - avg(temperature) OVER fit AS t, humidity - avg(humidity) OVER fit AS h,
        vibration - avg(vibration) OVER fit AS v
    FROM silver JOIN machines USING (machine_id) WHERE status = 'running' AND model IS NOT NULL
    WINDOW fit AS (PARTITION BY model)
    QUALIFY count(*) OVER fit >= 30
        AND var_pop(temperature) OVER fit * var_pop(humidity) OVER fit * var_pop(vibration) OVER fit > 0
), beyond_t AS (
    SELECT *, h - t * regr_slope(h, t) OVER fit AS h_rest, v - t * regr_slope(v, t) OVER fit AS v_part
    FROM centred WINDOW fit AS (PARTITION BY model) QUALIFY regr_r2(h, t) OVER fit <= 1 - 1e-9
), beyond_h AS (
    SELECT *, v_part - h_rest * regr_slope(v_part, h_rest) OVER (PARTITION BY model) AS v_rest FROM beyond_t
)
SELECT model, machine_id, event_time, temperature, humidity, vibration,
    t * t / var_samp(t) OVER fit + h_rest * h_rest / var_samp(h_rest) OVER fit
        + v_rest * v_rest / var_samp(v_rest) OVER fit AS distance_squared
FROM beyond_h WINDOW fit AS (PARTITION BY model)
QUALIFY round(distance_squared, 6) > 25
    AND var_samp(h_rest) OVER fit * var_samp(v_rest) OVER fit >= 1e-9 * var_samp(h) OVER fit * var_samp(v) OVER fit
"""


def approx_active_machines(spark: SparkSession, data: DataSet) -> DataFrame:
    """Estimate distinct active machines per site, per hour and overall from compact stored sketches."""
    machines_df = read_table(spark, data, "machines")
    sketch_table = write_activity_sketches(
        create_temp_workspace(spark), machines_df, clean=load_silver(spark, data)
    )
    return fleet.aggregate_activity_sketches(sketch_table.read())


def approx_sensor_quantiles(spark: SparkSession, data: DataSet) -> DataFrame:
    """Estimate sensor quantiles per machine model to help choose alert thresholds."""
    return fleet.compute_sensor_quantiles(
        load_silver(spark, data), read_table(spark, data, "machines")
    )
