"""Streaming ingestion of CSV files into a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.runtime.scratch import Scratch
from sparkmart.sources.layouts import PRICES, Layout
from sparkmart.sources.staged_lines import (
    REJECT_COLUMNS,
    STAGED_ENCODING,
    number_batch_lines,
    parse_lines,
)
from sparkmart.streaming.job import StreamJob


class StagedFileLoad(StreamJob):
    """Appends each file exactly once. Loaded and rejected lines go to separate partitions in a single write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = PRICES,
        encoding: str = STAGED_ENCODING,
    ):
        super().__init__(spark, path)
        self.layout = layout
        self.encoding = encoding

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        load_status = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
        with Scratch() as scratch:
            parsed_df = parse_lines(
                number_batch_lines(batch_df, scratch), self.layout, self.encoding
            )
            self.appended_table(self.layout.table).append(
                parsed_df, load_status, batch_id
            )

    def result(self) -> DataFrame:
        return (
            self.appended_table(self.layout.table)
            .read(["loaded"])
            .select(*self.layout.columns)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their file name, line number and reason."""
        return (
            self.appended_table(self.layout.table)
            .read(["rejected"])
            .select(*REJECT_COLUMNS)
        )


def summarize_prices(stocks_df: DataFrame) -> DataFrame:
    """Summarize load progress as the row count and latest bar time for each symbol."""
    return stocks_df.groupBy("symbol").agg(
        F.count("*").alias("row_count"), F.max("bar_time").alias("latest_bar_time")
    )
