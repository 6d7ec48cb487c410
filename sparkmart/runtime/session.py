"""Session setup and the thresholds at which operators switch to their large-data strategies."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


class ConfigLimit(NamedTuple):
    """A tuning threshold that the session config can override. It never affects query results."""

    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = ConfigLimit("spark.sparkmart.lookup.broadcastBytes", 64 * 1024 * 1024)
ROWS_PER_SALT = ConfigLimit("spark.sparkmart.lookup.rowsPerSalt", 250_000)
MIN_SLICE_ROWS = ConfigLimit("spark.sparkmart.window.minSliceRows", 1_024)
MEDIAN_ROWS_IN_MEMORY = ConfigLimit("spark.sparkmart.median.rowsInMemory", 65_536)
EDGES_PER_TASK = ConfigLimit("spark.sparkmart.graph.edgesPerTask", 1_000_000)
GROUPS_PER_TASK = ConfigLimit("spark.sparkmart.grouping.groupsPerTask", 500_000)
SKIP_PROBE_BYTES = ConfigLimit(
    "spark.sparkmart.grouping.unprobedBytes", 8 * 1024 * 1024
)


def build_session(
    app_name: str = "sparkmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to ``spark-submit``."""
    merged = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
