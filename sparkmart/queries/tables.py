"""Common table operations on the market data: unions, cleaning, reshaping and date spines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart import operators
from sparkmart.functions.times import in_time_range, period_start
from sparkmart.operators.reshape import pivot_columns
from sparkmart.sources.catalog import stored_column_values
from sparkmart.sources.folder import has_table, read_table, read_tables
from sparkmart.sources.providers import latest_deliveries

DELIVERY_DETAILS = ("FEED_ID", "Request_Id", "fetched_at")

CALENDAR_START = datetime(2024, 10, 31)
CALENDAR_END = datetime(2025, 7, 1)

BEFORE_ANY_LOAD = datetime(2020, 1, 1)
HTTP_FORBIDDEN = 403


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded and feed bars that have a positive close price, tagging each with its source table."""
    return operators.union_relations(
        read_tables(spark, data_dir, "raw_stocks", "price_feed"),
        column_override={"volume": "string"},
        exclude=DELIVERY_DETAILS,
        where="close_price > 0",
    )


def concat_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``raw_stocks`` and ``price_feed`` by column name."""
    return operators.concat_frames(
        read_tables(spark, data_dir, "raw_stocks", "price_feed").values()
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed record for each bar."""
    return latest_deliveries(
        read_table(spark, data_dir, "price_feed"),
        ["symbol", "bar_interval", "bar_time"],
    )


def select_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the price feed's ingestion metadata and add a source prefix and suffix to the remaining columns."""
    price_feed = read_table(spark, data_dir, "price_feed")
    return operators.select_except(
        price_feed, [*DELIVERY_DETAILS, "adj_close"], prefix="src_", suffix="_v1"
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in the company profiles."""
    return operators.blank_to_null(read_table(spark, data_dir, "raw_companies"))


def with_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed records newer than the load high-water mark and add the time of the latest HTTP 403."""
    feed, stocks, requests = read_tables(
        spark, data_dir, "price_feed", "raw_stocks", "fetch_log"
    ).values()
    forbidden = requests.filter(F.col("http_status") == HTTP_FORBIDDEN).select(
        "started_at"
    )
    return (
        feed.select("feed_id", "bar_time")
        .transform(
            operators.with_scalar,
            "loaded_until",
            stocks.agg(F.max("bar_time")),
            BEFORE_ANY_LOAD,
        )
        .transform(
            operators.with_scalar,
            "last_refused_at",
            forbidden.sort(F.desc("started_at")),
            BEFORE_ANY_LOAD,
        )
        .withColumn("is_new", F.col("bar_time") > F.col("loaded_until"))
    )


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate consecutive integers from 1 to the number of loaded bars."""
    return operators.generate_series(
        spark, read_table(spark, data_dir, "raw_stocks").count()
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars per hour, day and month of the calendar range, including empty periods."""
    dateparts = ("hour", "day", "month")
    hourly_counts = (
        read_table(spark, data_dir, "raw_stocks")
        .filter(in_time_range("bar_time", CALENDAR_START, CALENDAR_END))
        .groupBy(period_start("bar_time", "hour", CALENDAR_START).alias("hour_start"))
        .agg(F.count("*").alias("bar_count"))
    )
    periods = [
        period_start("hour_start", datepart, CALENDAR_START).alias(datepart)
        for datepart in dateparts
    ]
    period_counts = hourly_counts.select("bar_count", *periods).unpivot(
        "bar_count", None, "datepart", "period_start"
    )
    spines = [
        operators.date_spine(spark, datepart, CALENDAR_START, CALENDAR_END)
        .select(F.lit(0), F.lit(datepart), "*")
        .toDF(*period_counts.columns)
        for datepart in dateparts
    ]
    calendar = operators.concat_frames([period_counts, *spines])
    return calendar.groupBy("datepart", "period_start").agg(
        F.sum("bar_count").alias("bar_count")
    )


def pivot_request_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each symbol's request counts and maximum read latencies by HTTP status."""
    counts = pivot_columns("http_status", [200, 404, 429, 500, 503], prefix="status_")
    max_latencies = pivot_columns(
        "http_status",
        [200, 429],
        agg="max",
        prefix="slowest_",
        then_value="read_ms",
        else_value=None,
    )
    return (
        read_table(spark, data_dir, "fetch_log")
        .groupBy("symbol")
        .agg(*counts, *max_latencies)
    )


def unpivot_bar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the price feed to long format, with one row per feed record and measure."""
    return operators.unpivot(
        read_table(spark, data_dir, "price_feed"),
        cast_to="double",
        exclude=["feed_id", "symbol", "bar_time"],
        remove=["request_id", "bar_interval", "fetched_at"],
    )


def column_values(
    spark: SparkSession, data_dir: str, default: Sequence[str] | None = None
) -> DataFrame:
    """Return the top 50 symbols by count of non-null close prices, or ``default`` if ``raw_stocks`` is missing."""
    stocks = (
        read_table(spark, data_dir, "raw_stocks")
        if has_table(spark, data_dir, "raw_stocks")
        else None
    )
    top = stored_column_values(
        spark,
        stocks,
        "symbol",
        default,
        max_records=50,
        where="close_price IS NOT NULL",
    )
    # An unpartitioned window is safe here because at most 50 rows remain.
    position = F.row_number().over(Window.orderBy(F.desc("row_count"), "value"))
    return top.select(position.alias("position"), "value", "row_count")


def group_by_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price feed by symbol and bar interval."""
    columns = [
        "symbol",
        "bar_interval",
        "bar_time",
        "low_price",
        "high_price",
        "volume",
    ]
    return operators.group_by_first(
        read_table(spark, data_dir, "price_feed").select(*columns),
        2,
        F.count("*").alias("row_count"),
        F.count_distinct("bar_time").alias("time_count"),
        F.min("low_price").alias("lowest_price"),
        F.max("high_price").alias("highest_price"),
        F.sum("volume").alias("total_volume"),
    )
