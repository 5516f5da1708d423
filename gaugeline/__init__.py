"""Machine telemetry pipelines and analytics on Apache Spark.

Readings land as JSON and flow through three tables: bronze (raw), silver (validated and typed) and gold (metrics per
machine and minute). The rest of the package queries or maintains those tables.
"""

from gaugeline.settings import Rules, Settings
from gaugeline.sources.workspace import Workspace

__all__ = ["Rules", "Settings", "Workspace"]
