"""Data quality checks on the raw tables, price feed and request log. Most return the failing rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart import quality
from sparkmart.functions.times import month_start, utc_date
from sparkmart.plans import models
from sparkmart.quality.comparisons import (
    EQUAL_ROWCOUNT_FAILURES,
    EQUALITY_FAILURES,
    FEWER_ROWS_FAILURES,
)
from sparkmart.quality.measures import (
    Table,
    duplicate_count,
    invalid_count,
    minimum,
    missing_count,
    violations,
)
from sparkmart.quality.profile import profile_columns
from sparkmart.quality.suite import (
    Check,
    above,
    at_most,
    run_checks,
    store_check_failures,
)
from sparkmart.sources.folder import read_table, read_tables
from sparkmart.sources.layouts import PRICES

CHECKED_AT = datetime(2025, 7, 5, 12)

PLACEHOLDER_COUNTRIES = ("Unknown", "N/A", "None", "")

EXPECTED_FEED_COLUMNS = {
    "FEED_ID": "bigint",
    "Symbol": "string",
    "bar_time": "timestamp",
    "open_price": "double",
    "close_price": "double",
    "adj_close": "double",
    "volume": "int",
    "fetched_at": "date",
}

_TOLERANT = {"warn_if": above(0), "fail_if": above(100)}
_ORPHANS = violations(
    quality.check_relationships_where,
    column="symbol",
    to=Table("raw_companies"),
    field="symbol",
)

HEALTH_SUITE = (
    Check(
        "raw_stocks",
        missing_count("close_price"),
        "close_missing",
        "symbol IS NOT NULL",
        **_TOLERANT,
    ),
    Check("raw_stocks", _ORPHANS, "symbol_unknown", **_TOLERANT),
    Check("raw_companies", duplicate_count("symbol"), "symbol_duplicate", **_TOLERANT),
    Check("raw_locals", invalid_count("lat", -90, 90), "lat_invalid", **_TOLERANT),
    Check(
        "price_feed",
        duplicate_count("feed_id"),
        "delivery_duplicate",
        "bar_interval = 'live'",
        **_TOLERANT,
    ),
    Check(
        "price_feed",
        invalid_count("volume", valid_min=0),
        "volume_negative",
        **_TOLERANT,
    ),
)


def check_suite_thresholds(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Run the health suite: checks warn on 1-100 failures and fail above 100. With ``enforce``, failed checks raise."""
    results_df = _run_suite(spark, data_dir, HEALTH_SUITE, enforce)
    return results_df.select(
        "table_name", "check_name", F.col("measured").alias("failures"), "status"
    )


def check_missing_count(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Count nulls in each column of ``raw_stocks`` in a single scan. Any null fails the check."""
    suite = [Check("raw_stocks", missing_count(column)) for column in PRICES.columns]
    return _run_suite(spark, data_dir, suite, enforce)


def check_duplicate_count(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Count duplicate keys in each table that should have a unique key."""
    keys = {
        "raw_companies": "symbol",
        "raw_locals": "symbol",
        "tickers": "symbol",
        "price_feed": "feed_id",
    }
    return _run_suite(
        spark,
        data_dir,
        [Check(name, duplicate_count(key)) for name, key in keys.items()],
        enforce,
    )


def check_invalid_count(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Count out-of-range coordinates and negative close prices."""
    suite = [
        Check("raw_locals", invalid_count("lat", -90, 90)),
        Check("raw_locals", invalid_count("lon", -180, 180)),
        Check("raw_stocks", invalid_count("close_price", valid_min=0)),
    ]
    return _run_suite(spark, data_dir, suite, enforce)


def check_min(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Check that the minimum enterprise value and the minimum feed volume are positive."""
    suite = [
        Check("raw_companies", minimum("enterprise_value"), fail_if=at_most(0)),
        Check("price_feed", minimum("volume"), fail_if=at_most(0)),
    ]
    return _run_suite(spark, data_dir, suite, enforce)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the price feed schema, reporting each column as missing, mistyped, unexpected or correct."""
    return quality.check_schema(
        read_table(spark, data_dir, "price_feed"), EXPECTED_FEED_COLUMNS, exact=True
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records whose close price is outside their low-high range."""
    feed_df = read_table(spark, data_dir, "price_feed")
    return quality.check_accepted_range(
        feed_df, "close_price", F.col("low_price"), F.col("high_price")
    )


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose close price differs from the open price by more than 25%."""
    expression = "abs(close_price - open_price) <= 0.25 * open_price"
    return quality.check_expression_is_true(
        read_table(spark, data_dir, "raw_stocks"), expression
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar intervals other than ``1d`` and ``live``."""
    return quality.check_accepted_values(
        read_table(spark, data_dir, "price_feed"), "bar_interval", ["1d", "live"]
    )


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholder values found in the ``country`` column."""
    companies_df = read_table(spark, data_dir, "raw_companies")
    return quality.check_not_accepted_values(
        companies_df, "country", PLACEHOLDER_COUNTRIES
    )


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles whose city is empty or only spaces, flagging those that are empty before trimming."""
    blank_city_df = quality.check_not_empty_string(
        read_table(spark, data_dir, "raw_companies"), "city"
    )
    return blank_city_df.select(
        "symbol", "city", (F.col("city") == "").alias("fails_untrimmed")
    )


def check_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a negative price."""
    stocks_df, companies_df = read_tables(
        spark, data_dir, "raw_stocks", "raw_companies"
    ).values()
    facts_df = models.fct_stock(stocks_df, models.dim_company(companies_df))
    return quality.check_failed_rows(
        facts_df, "SELECT company_id, price FROM {table} WHERE price < 0"
    )


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols whose volume is null in every feed record."""
    return quality.check_at_least_one(
        read_table(spark, data_dir, "price_feed"), "volume", "symbol"
    )


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols with a constant close price."""
    constant_df = quality.check_not_constant(
        read_table(spark, data_dir, "raw_stocks"), "close_price", "symbol"
    )
    return constant_df.withColumnRenamed("constant_value", "constant_price")


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols with a non-null close price on fewer than 95% of their bars."""
    stocks_df = read_table(spark, data_dir, "raw_stocks")
    return quality.check_not_null_proportion(
        stocks_df, "close_price", at_least=0.95, group_by="symbol"
    )


def check_recency(
    spark: SparkSession, data_dir: str, now: datetime = CHECKED_AT
) -> DataFrame:
    """Return symbols whose latest bar is over 8 days old, flagging those also stale at date granularity."""
    feed_df = read_table(spark, data_dir, "price_feed")
    stale_df = quality.check_recency(
        feed_df, "bar_time", "day", 8, group_by="symbol", now=now
    )
    return stale_df.withColumn(
        "stale_by_date", utc_date("most_recent") < utc_date("threshold")
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ``(symbol, bar_time)`` keys in ``raw_stocks``."""
    return quality.check_unique_combination(
        read_table(spark, data_dir, "raw_stocks"), ["symbol", "bar_time"]
    )


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that are not exactly one day after the previous bar for the same symbol."""
    stocks_df = read_table(spark, data_dir, "raw_stocks")
    return quality.check_sequential_values(
        stocks_df, "bar_time", datepart="day", group_by="symbol"
    )


def check_sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicates in the ``feed_id`` sequence."""
    return quality.check_sequential_values(
        read_table(spark, data_dir, "price_feed"), "feed_id"
    )


def check_mutually_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful requests with an overlap or gap between their window and the symbol's next window."""
    successful_df = read_table(spark, data_dir, "fetch_log").filter(
        F.col("http_status") == 200
    )
    return quality.check_mutually_exclusive_ranges(
        successful_df,
        "window_start",
        "window_end",
        partition_by="symbol",
        gaps="not_allowed",
    )


def check_request_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that were still running when the next request started, across all symbols."""
    return quality.check_mutually_exclusive_ranges(
        read_table(spark, data_dir, "fetch_log"),
        "started_at",
        "finished_at",
        zero_length_range_allowed=True,
    )


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol of each bar that has a close price but no company with a positive enterprise value."""
    stocks_df, companies_df = read_tables(
        spark, data_dir, "raw_stocks", "raw_companies"
    ).values()
    return quality.check_relationships_where(
        stocks_df,
        "symbol",
        companies_df,
        "symbol",
        "close_price IS NOT NULL",
        "enterprise_value > 0",
    )


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars found in only one of ``raw_stocks`` and ``price_feed``, and log the failure count."""
    stocks_df, feed_df = read_tables(
        spark, data_dir, "raw_stocks", "price_feed"
    ).values()
    return store_check_failures(
        "equality", quality.check_equality(stocks_df, feed_df), EQUALITY_FAILURES
    ).rows


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols whose profile and location row counts differ."""
    companies_df, locations_df = read_tables(
        spark, data_dir, "raw_companies", "raw_locals"
    ).values()
    return quality.check_cardinality_equality(
        companies_df, "symbol", locations_df, "symbol"
    )


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``raw_stocks`` and ``price_feed`` row counts per symbol and month, and log the failure count."""
    stocks_df, feed_df = read_tables(
        spark, data_dir, "raw_stocks", "price_feed"
    ).values()
    counts = quality.check_equal_rowcount(
        stocks_df, feed_df, ["symbol", month_start("bar_time").alias("month_start")]
    )
    return store_check_failures("equal_rowcount", counts, EQUAL_ROWCOUNT_FAILURES).rows


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol has fewer rows in ``price_feed`` than in ``raw_stocks``, and log the failure count."""
    feed_df, stocks_df = read_tables(
        spark, data_dir, "price_feed", "raw_stocks"
    ).values()
    counts = quality.check_fewer_rows_than(feed_df, stocks_df, "symbol")
    return store_check_failures("fewer_rows_than", counts, FEWER_ROWS_FAILURES).rows


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables, counting null, empty, distinct and duplicate values."""
    return profile_columns(
        read_tables(spark, data_dir, "raw_stocks", "raw_companies", "raw_locals")
    )


def _run_suite(
    spark: SparkSession, data_dir: str, suite: Sequence[Check], enforce: bool
) -> DataFrame:
    result = run_checks(
        read_tables(spark, data_dir, *{check.table for check in suite}), suite
    )
    if enforce:
        result.enforce()
    return result.to_frame(spark)
