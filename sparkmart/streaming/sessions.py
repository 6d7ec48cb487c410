"""Sessionization of intraday bars. Gaps between sessions reveal feed outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_constant
from sparkmart.functions.times import period_label, period_number
from sparkmart.streaming.deliveries import IntradayJob


class FeedSessions(IntradayJob):
    """Maintains one row per symbol and session, where consecutive bars are at most ``gap_minutes`` apart.

    Sessions are partitioned by expiry time, the last moment at which a bar could still extend them. A batch
    rewrites only the partitions of its own bars and of nearby sessions, however late the bars arrive.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: str = "day", gap_minutes: int = 30
    ):
        super().__init__(spark, path, period)
        self.gap_minutes = gap_minutes

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(stream_df)
            .select("feed_id", "fetched_at", "symbol", "bar_time")
        )

    def fold(self, bars_df: DataFrame, batch_id: int) -> None:
        # Bars in the same gap-sized time bucket always share a session, so pre-aggregate them. However often a
        # symbol is polled, only a few of its rows per hour reach the window that merges sessions.
        bucket = F.floor(period_number("bar_time", "minute") / self.gap_minutes)
        bucketed_df = bars_df.select("symbol", bucket, "bar_time", "bar_time", F.lit(1))
        updates_df = _merge_sessions(
            bucketed_df.toDF(
                "symbol", "spell", "first_bar_time", "last_bar_time", "bar_count"
            )
        )
        self.merge(
            "sessions",
            self._reopened(updates_df),
            updates_df,
            self._link,
            self._period(),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.merged_table("sessions").read()

    def _reopened(self, updates_df: DataFrame) -> list[str]:
        """Return the partitions of the new sessions and of stored same-symbol sessions within the gap of one."""
        table = self.merged_table("sessions")
        periods = self.labels(updates_df, self._period())
        candidates = [
            label
            for label in table.partitions()
            if periods and label > min(periods) and label not in periods
        ]
        if not candidates:
            return periods
        bounds_df = updates_df.groupBy(
            F.col("symbol").alias("reached"), self._period()
        ).agg(
            F.min("first_bar_time").alias("earliest"),
            F.max(self._open_until()).alias("latest"),
        )
        # Only sessions that start by the latest expiry time can match. Pushing this filter down lets Parquet
        # statistics skip all later files without reading their rows.
        [(max_expiry,)] = bounds_df.agg(F.max("latest")).collect()
        sessions_df = table.read(candidates).filter(
            F.col("first_bar_time") <= as_constant(max_expiry)
        )
        within_gap = (F.col("first_bar_time") <= F.col("latest")) & (
            self._open_until() >= F.col("earliest")
        )
        affected_df = sessions_df.join(
            bounds_df, (F.col("symbol") == F.col("reached")) & within_gap, "left_semi"
        )
        return periods + self.labels(affected_df, self._period())

    def _period(self) -> Column:
        return period_label(self._open_until(), self.period)

    def _link(self, sessions_df: DataFrame) -> DataFrame:
        """Merge each symbol's sessions that overlap or are at most ``gap_minutes`` apart."""
        window = Window.partitionBy("symbol").orderBy("first_bar_time")
        prior_expiry = F.max(self._open_until()).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = sessions_df.withColumn(
            "after_break", F.col("first_bar_time") > prior_expiry
        )
        return _merge_sessions(
            flagged_df.withColumn("spell", F.count_if("after_break").over(window))
        )

    def _open_until(self) -> Column:
        return F.timestamp_add("minute", F.lit(self.gap_minutes), "last_bar_time")


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    merged_df = sessions_df.groupBy("symbol", "spell").agg(
        F.min("first_bar_time").alias("first_bar_time"),
        F.max("last_bar_time").alias("last_bar_time"),
        F.sum("bar_count").alias("bar_count"),
    )
    return merged_df.drop("spell")
