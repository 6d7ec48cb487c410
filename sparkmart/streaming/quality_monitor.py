"""Hourly data quality and freshness checks on incoming deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.times import period_label, period_start
from sparkmart.streaming.job import StreamJob


class QualityMonitor(StreamJob):
    """Assigns a status per arrival hour: null keys or negative prices fail; null prices or late rows warn."""

    def __init__(self, spark: SparkSession, path: str, late_after_minutes: int = 15):
        super().__init__(spark, path)
        self.late_after_minutes = late_after_minutes

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deadline = F.timestamp_add("minute", F.lit(self.late_after_minutes), "bar_time")
        metrics = {
            "row_count": F.lit(True),
            "missing_key_count": F.col("symbol").isNull() | F.col("bar_time").isNull(),
            "missing_price_count": F.col("close_price").isNull(),
            "negative_price_count": F.col("close_price") < 0,
            "late_count": (F.col("bar_interval") == "live")
            & (F.col("fetched_at") > deadline),
        }
        status = (
            F.when(F.greatest("missing_key_count", "negative_price_count") > 0, "fail")
            .when(F.greatest("missing_price_count", "late_count") > 0, "warn")
            .otherwise("pass")
        )

        def merge_counts(hourly_df: DataFrame) -> DataFrame:
            totals_df = hourly_df.groupBy("hour_start").agg(
                *[F.sum(name).alias(name) for name in metrics]
            )
            return totals_df.withColumn("status", status)

        counts_df = batch_df.groupBy(
            period_start("fetched_at", "hour").alias("hour_start")
        ).agg(
            *[F.count_if(condition).alias(name) for name, condition in metrics.items()]
        )
        months = self.labels(batch_df, period_label("fetched_at", "month"))
        self.merge(
            "verdicts",
            months,
            counts_df,
            merge_counts,
            period_label("hour_start", "month"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.merged_table("verdicts").read()
