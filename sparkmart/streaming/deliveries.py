"""Deduplication of deliveries across micro-batches.

A redelivery is an exact duplicate, including its arrival time. Deliveries are therefore partitioned by
arrival period, and each batch checks for duplicates only within its own periods and ``feed_id`` range.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.columns import not_null
from sparkmart.functions.times import period_label
from sparkmart.operators.unions import concat_frames
from sparkmart.runtime.actions import run_concurrently
from sparkmart.runtime.scratch import Scratch
from sparkmart.streaming.job import StreamJob


class DeliveryJob(StreamJob):
    """Base class for jobs that process each delivery exactly once.

    ``period`` is the partition granularity of its tables, ``day`` or ``month``; it must not change between runs.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        super().__init__(spark, path)
        self.period = period

    @contextmanager
    def first_deliveries(
        self, batch_df: DataFrame, batch_id: int, tables: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the deduplicated batch, excluding deliveries that an earlier batch recorded in any of ``tables``.

        The batch is read and deduplicated once, and the result stays materialized until the context exits.
        """
        with Scratch() as scratch:
            deduped_df = scratch.spill(batch_df.distinct())
            if batch_id > 0:
                periods_agg = F.collect_set(period_label("fetched_at", self.period))
                [(periods, min_id, max_id)] = deduped_df.agg(
                    periods_agg, F.min("feed_id"), F.max("feed_id")
                ).collect()
                prior_dfs = [
                    self.appended_table(name).read(periods, batch_id).select("feed_id")
                    for name in tables
                ]
                seen_ids_df = concat_frames(prior_dfs).filter(
                    F.col("feed_id").between(min_id, max_id)
                )
                deduped_df = scratch.replace(
                    deduped_df, deduped_df.join(seen_ids_df, "feed_id", "left_anti")
                )
            yield deduped_df

    def record(self, table_name: str, deliveries_df: DataFrame, batch_id: int) -> None:
        """Append deliveries to a table that ``first_deliveries`` can deduplicate against."""
        self.appended_table(table_name).append(
            deliveries_df, period_label("fetched_at", self.period), batch_id
        )


class IntradayJob(DeliveryJob):
    """Base class for jobs that merge each intraday bar into their table exactly once."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("bar_interval") == "live").filter(
            not_null("symbol", "bar_time")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.first_deliveries(batch_df, batch_id, ["seen"]) as bars_df:
            record_seen_ids = partial(
                self.record, "seen", bars_df.select("feed_id", "fetched_at"), batch_id
            )
            run_concurrently(
                self.spark, [partial(self.fold, bars_df, batch_id), record_seen_ids]
            )

    @abstractmethod
    def fold(self, bars_df: DataFrame, batch_id: int) -> None:
        """Merge new, deduplicated bars into the job's table."""
