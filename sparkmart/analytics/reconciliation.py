"""Reconcile fetch requests with delivered data to find what needs to be refetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions import safe_divide, url_host
from sparkmart.functions.columns import not_null
from sparkmart.functions.times import utc_date
from sparkmart.operators.sliced_window import RunningAggregate, SlicedWindow
from sparkmart.runtime.scratch import spill

HTTP_OK = 200


def reconcile_fetches(fetch_log: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Summarize requests, failures and the fraction of sent bars that landed, per day and host.

    Deliveries are pre-aggregated per request, so each side of the join has one row per join key.
    """
    deliveries = price_feed.filter(F.col("request_id").isNotNull())
    landed_counts = deliveries.groupBy("request_id").agg(
        F.count_distinct("feed_id").alias("bars_landed")
    )
    return (
        fetch_log.join(landed_counts, "request_id", "left")
        .fillna(0, ["bars_sent", "bars_landed"])
        .groupBy(
            utc_date("started_at").alias("request_date"), url_host("url").alias("host")
        )
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~F.col("http_status").eqNullSafe(HTTP_OK)).alias("failed_count"),
            F.sum("bars_sent").alias("bars_sent"),
            F.sum("bars_landed").alias("bars_landed"),
        )
        .withColumn("landed_share", safe_divide("bars_landed", "bars_sent"))
    )


def find_unfetched_intervals(fetch_log: DataFrame) -> DataFrame:
    """Subtract each symbol's successful request intervals from its failed request intervals.

    Adjacent gaps are merged, so each row is one request to make. Gaps are found with a sweep line over the
    symbol's window boundaries that counts the open requests at each boundary.
    """
    success_flag = F.col("http_status").eqNullSafe(HTTP_OK).cast("int")
    requests = fetch_log.filter(
        not_null("symbol") & (F.col("window_start") < F.col("window_end"))
    )
    bounds = requests.unpivot(
        ["symbol", "http_status"], ["window_start", "window_end"], "bound", "time"
    )
    delta = F.when(F.col("bound") == "window_start", 1).otherwise(-1)
    delta_sums = F.sum(delta * success_flag).alias("successes"), F.sum(
        delta * (1 - success_flag)
    ).alias("failures")
    events = spill(bounds.groupBy("symbol", "time").agg(*delta_sums))

    sweep = SlicedWindow(events, ["symbol"], ["time"])
    preceding_sums = {
        f"open_{name}": RunningAggregate("sum", F.col(name), "earlier")
        for name in ("successes", "failures")
    }
    open_successes, open_failures = map(F.zeroifnull, preceding_sums)
    was_in_gap = (open_failures > 0) & (open_successes == 0)
    is_in_gap = (open_failures + F.col("failures") > 0) & (
        open_successes + F.col("successes") == 0
    )
    transitions = sweep.accumulate(sweep.assign(events), **preceding_sums).filter(
        is_in_gap != was_in_gap
    )
    gaps = sweep.accumulate(
        spill(transitions), window_end=RunningAggregate("min", F.col("time"), "later")
    ).filter(is_in_gap)
    return gaps.select("symbol", F.col("time").alias("window_start"), "window_end")
