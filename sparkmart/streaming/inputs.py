"""Streaming sources for files that land in a folder or its subfolders.

Spark lists a batch's files and the subfolders with one task per path, and each task result is several times the
size of the listing itself. Opening a stream therefore sets the session's listing parallelism, unless already set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sparkmart.runtime.session import get_shuffle_partitions
from sparkmart.sources.layouts import PRICE_FEED_SCHEMA
from sparkmart.sources.staged_lines import with_file_positions

DEFAULT_BATCH_BYTES = 64 * 1024**3
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_feed_stream(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream price deliveries from Parquet files. A backlog is processed in batches of about ``batch_bytes``."""
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(PRICE_FEED_SCHEMA)
        .parquet(folder)
    )


def read_file_stream(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the lines of CSV files as raw bytes. All lines of a file arrive in the same batch."""
    return with_file_positions(
        _create_stream_reader(spark, batch_bytes)
        .schema("value string")
        .text(folder, lineSep="\n")
    )


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, get_shuffle_partitions(spark))
    # The default maxFileAge skips files modified over a week before the newest one, even if they just landed.
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
