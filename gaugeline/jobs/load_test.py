"""Load testing: write synthetic readings to the landing zone to exercise the pipeline at any scale."""

from dataclasses import dataclass

from pyspark.sql import Observation
from pyspark.sql import functions as F

from gaugeline.operators.synthetic import BurstConfig, generate_burst
from gaugeline.sources.workspace import Workspace


@dataclass(frozen=True)
class BurstReport:
    readings_written: int
    corrupt_readings: int
    files_added: int
    files_total: int


def land_burst(workspace: Workspace, config: BurstConfig) -> BurstReport:
    """Generate a burst of readings and write it to the landing zone in a single Spark job, without rate limiting."""
    observation = Observation()
    readings_df = generate_burst(workspace.spark, config).observe(
        observation, F.count_if("is_corrupt").alias("corrupt")
    )
    write_result = workspace.landing.land(readings_df)
    return BurstReport(
        write_result.readings_written,
        observation.get["corrupt"],
        write_result.files_added,
        write_result.files_total,
    )
