"""Base class for streaming jobs.

Bars can arrive weeks late and must still be processed, so no watermark could ever evict state. The jobs keep
their state in partitioned tables instead of a state store, and each batch reads only the partitions it can affect.
Every write records its batch ID, which makes replaying a batch idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkmart.sources.versioned import VersionedTable
from sparkmart.streaming.append_table import AppendTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``.

    While running, it deletes the files it has replaced after a retention of ``retained_batches`` batches.
    """

    retained_batches = 10

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables: dict[str, VersionedTable] = {}

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without a ``trigger_interval`` (e.g. ``1 minute``), stop once caught up."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def appended_table(self, name: str) -> AppendTable:
        return AppendTable(self.merged_table(name))

    def merged_table(self, name: str) -> VersionedTable:
        return self._tables.setdefault(
            name,
            VersionedTable(self.spark, f"{self.path}/{name}", self.retained_batches),
        )

    def merge(
        self,
        name: str,
        partitions: Collection[str],
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_col: Column,
        batch_id: int,
    ) -> None:
        """Replace a table's ``partitions`` with ``merge_fn`` applied to the union of their rows and ``updates_df``."""
        table = self.merged_table(name)
        df = (
            table.read(partitions).select(*updates_df.columns).union(updates_df)
            if table.exists()
            else updates_df
        )
        table.replace(partitions, merge_fn(df), partition_col, batch_id)

    @staticmethod
    def labels(batch_df: DataFrame, partition_col: Column) -> list[str]:
        """Return the distinct partition labels in a batch."""
        return [
            str(label)
            for (label,) in batch_df.select(partition_col).distinct().collect()
        ]
