"""Queries that apply row-level column expressions to request, price and company data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart import functions
from sparkmart.sources.folder import read_table

PHASES = ("queue_ms", "connect_ms", "read_ms")
MAP_CENTRE = (40.0, -100.0)


def safe_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the phase durations of each request, treating null (skipped) phases as 0."""
    elapsed_ms = functions.safe_add(PHASES)
    return read_table(spark, data_dir, "fetch_log").select(
        "request_id", elapsed_ms.alias("spent_ms")
    )


def safe_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining time budget of each request."""
    remaining_ms = functions.safe_subtract(["budget_ms", *PHASES])
    return read_table(spark, data_dir, "fetch_log").select(
        "request_id", remaining_ms.alias("left_ms")
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the close-to-open ratio to each bar, or null when the open price is zero."""
    ratio = functions.safe_divide("close_price", "open_price")
    return read_table(spark, data_dir, "raw_stocks").withColumn("close_to_open", ratio)


def width_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a close price histogram with 20 buckets from 10 to 210, plus underflow, overflow and null buckets."""
    bucket = functions.width_bucket("close_price", 10, 210, 20).alias("bucket")
    return (
        read_table(spark, data_dir, "raw_stocks")
        .groupBy(bucket)
        .agg(
            F.count("*").alias("bar_count"),
            F.min("close_price").alias("lowest_price"),
            F.max("close_price").alias("highest_price"),
        )
    )


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each office's great-circle distance from ``MAP_CENTRE``, in miles and kilometres."""
    distance_columns = {
        f"distance_{unit}": functions.haversine_distance(
            "lat", "lon", *MAP_CENTRE, unit
        )
        for unit in ("mi", "km")
    }
    return read_table(spark, data_dir, "raw_locals").withColumns(distance_columns)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each bar's symbol and timestamp into a surrogate key, in both the current and legacy formats."""
    key_columns = ["symbol", functions.instant_key("bar_time")]
    return read_table(spark, data_dir, "raw_stocks").select(
        "symbol",
        "bar_time",
        functions.surrogate_key(key_columns).alias("bar_key"),
        functions.surrogate_key(key_columns, nulls_as_empty=True).alias("legacy_key"),
    )


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each company's name and industry to slugs usable as identifiers."""
    return read_table(spark, data_dir, "raw_companies").select(
        "symbol",
        "short_name",
        "industry",
        functions.slugify("short_name").alias("name_slug"),
        functions.slugify("industry").alias("industry_slug"),
    )


def url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each request URL."""
    return read_table(spark, data_dir, "fetch_log").select(
        "request_id", functions.url_host("url").alias("host")
    )


def url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the path from each request URL."""
    return read_table(spark, data_dir, "fetch_log").select(
        "request_id", functions.url_path("url").alias("path")
    )


def url_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``period`` and ``interval`` query parameters from each request URL."""
    param_columns = [
        functions.url_parameter("url", name).alias(f"{name}_value")
        for name in ("period", "interval")
    ]
    return read_table(spark, data_dir, "fetch_log").select("request_id", *param_columns)
