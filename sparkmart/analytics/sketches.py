"""Single-pass approximate aggregations. Only fixed-size sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import not_null
from sparkmart.functions.times import month_start, utc_date

# A frequent-items sketch with m counters overestimates by at most this factor times n / m.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_MERGE_BRANCHES = 64


def estimate_monthly_price_quantiles(
    raw_stocks: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate monthly close quantiles. Each is an observed close with relative rank error at most ``rank_error``."""
    estimate = F.percentile_approx(
        "close_price",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    monthly = (
        raw_stocks.filter(not_null("bar_time", "close_price"))
        .groupBy(month_start("bar_time").alias("month_start"))
        .agg(F.count("*").alias("price_count"), estimate.alias("quantiles"))
    )
    quantiles = [
        F.col("quantiles")[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
    return monthly.select("month_start", "price_count", *quantiles)


def estimate_symbol_coverage(raw_stocks: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact row counts and approximate distinct symbol counts per day and per month.

    Monthly HyperLogLog sketches are unions of the daily sketches. The standard error is about
    ``2 ** (-precision / 2)``, 0.8 percent by default.
    """
    # Hash the symbol first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), precision)
    daily = (
        raw_stocks.filter(not_null("symbol", "bar_time"))
        .groupBy(utc_date("bar_time").alias("day"))
        .agg(F.count("*").alias("row_count"), sketch.alias("symbols"))
    )

    def period_struct(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("period_start"))

    return (
        daily.select(
            "*",
            F.inline(
                F.array(
                    period_struct("day", F.col("day")),
                    period_struct("month", month_start("day")),
                )
            ),
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_estimate"),
        )
    )


def find_frequent_symbols(
    price_feed: DataFrame, min_support: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return symbols whose fraction of all rows is about ``min_support`` or more, with a ``row_estimate``.

    There are no false negatives, and each estimate is off by at most ``max_error`` times the total row count.
    """
    # Split the error budget evenly between the sketches and each branch's top-k truncation.
    k_per_branch = math.ceil(2 / max_error)
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR * k_per_branch)
    top_k = F.call_function(
        "approx_top_k", F.col("symbol"), F.lit(k_per_branch), F.lit(num_counters)
    )
    return (
        price_feed.filter(F.col("symbol").isNotNull())
        # Merge with a tree aggregation so that no single task receives a sketch from every input task.
        .groupBy((F.spark_partition_id() % _MERGE_BRANCHES).alias("branch"))
        .agg(F.count("*").alias("rows"), top_k.alias("leaders"))
        .agg(
            F.sum("rows").alias("all_rows"),
            F.flatten(F.collect_list("leaders")).alias("leaders"),
        )
        .select("all_rows", F.inline("leaders").alias("symbol", "rows"))
        .groupBy("all_rows", "symbol")
        .agg(F.sum("rows").alias("row_estimate"))
        .filter(F.col("row_estimate") >= (min_support - max_error) * F.col("all_rows"))
        .drop("all_rows")
    )
