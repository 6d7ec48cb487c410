"""An append-only streaming table with exactly-once writes and automatic compaction."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.sources.versioned import VersionedTable


@dataclass(frozen=True)
class AppendTable:
    """Stores rows in folders labelled ``<partition>.<batch>``. A batch that is already committed is skipped.

    Compaction is tiered: every ``fan_in``-th batch compacts the folders of the last ``fan_in`` batches, every
    ``fan_in ** 2``-th batch those of the last ``fan_in ** 2``, and so on. Both the folder count per partition
    and write amplification therefore grow only logarithmically with the number of batches.
    """

    stored: VersionedTable
    fan_in: int = 16

    def append(self, df: DataFrame, partition_col: Column, batch_id: int) -> None:
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        to_compact = [
            label
            for label in self.stored.partitions()
            if int(label.rpartition(".")[2]) > batch_id - span
        ]
        output_df = df.withColumns(
            {"_partition": partition_col, "_batch": F.lit(batch_id).cast("bigint")}
        )
        if to_compact:
            output_df = output_df.unionByName(self.stored.read(to_compact))
        self.stored.replace(
            to_compact,
            output_df,
            F.concat_ws(".", "_partition", F.lit(str(batch_id))),
            batch_id,
        )

    def read(
        self, partitions: Collection[str] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to ``partitions`` and filtered to batches before ``before_batch``."""
        labels = self.stored.partitions()
        if partitions is not None:
            labels = [
                label for label in labels if label.rpartition(".")[0] in partitions
            ]
        df = self.stored.read(labels)
        if before_batch is not None:
            df = df.filter(F.col("_batch") < before_batch)
        return df.drop("_partition", "_batch")
