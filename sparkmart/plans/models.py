"""DataFrame transformations that define the star schema and its reports.

Dimensions drop exact duplicates only. Conflicting rows for a company are kept and fan out its fact rows, so
the transform gate detects the conflict instead of it being resolved silently.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.times import instant_key, utc_date
from sparkmart.operators.lookups import join_lookup
from sparkmart.operators.projections import with_utc_times
from sparkmart.operators.reshape import pivot

# Default symbols for the price report, mapped to their column labels.
DEFAULT_WATCH_LIST = {
    "AAPL": "APPLE",
    "GOOGL": "GOOGLE",
    "AMZN": "AMAZON",
    "META": "META",
    "MSFT": "MICROSOFT",
    "NVDA": "NVIDIA",
    "DELL": "DELL",
    "SAP": "SAP",
    "CRM": "SALESFORCE",
    "ORCL": "ORACLE",
    "IBM": "IBM",
}

_KEY_LAYOUT = "YYYY-MM-DD hh:mm:ss"
_KEY_PARTS = {"day": "DD", "month": "MM", "year": "YYYY", "hour": "hh", "minute": "mm"}


def dim_company(raw_companies: DataFrame) -> DataFrame:
    """Return distinct company profiles with a non-null symbol, omitting city and state."""
    return (
        raw_companies.filter(F.col("symbol").isNotNull())
        .select(
            F.col("symbol").alias("company_id"),
            F.col("short_name").alias("company_name"),
            "zip",
            "country",
            "industry",
            F.col("enterprise_value").alias("valuation"),
        )
        .distinct()
    )


def dim_locals(raw_locals: DataFrame) -> DataFrame:
    """Return distinct headquarters locations with a non-null symbol."""
    return (
        raw_locals.filter(F.col("symbol").isNotNull())
        .select(
            F.col("symbol").alias("company_id"),
            F.col("lat").cast("double"),
            F.col("lon").cast("double").alias("long"),
        )
        .distinct()
    )


def dim_datetime(raw_stocks: DataFrame) -> DataFrame:
    """Return each distinct bar timestamp with its key and zero-padded UTC parts. ``weekday`` is 1 for Sunday."""
    timestamps = with_utc_times(raw_stocks.select("bar_time")).dropna().distinct()
    return timestamps.withColumn("datetime_id", instant_key("bar_time")).select(
        "datetime_id",
        F.left("datetime_id", F.lit(len(_KEY_LAYOUT)))
        .cast("timestamp_ntz")
        .alias("datetime"),
        *[
            F.substring(
                "datetime_id", _KEY_LAYOUT.index(pattern) + 1, len(pattern)
            ).alias(name)
            for name, pattern in _KEY_PARTS.items()
        ],
        F.dayofweek(utc_date("bar_time")).cast("bigint").alias("weekday"),
    )


def fct_stock(raw_stocks: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Return the closing price of each bar with a non-null timestamp, once per matching ``dim_company`` row.

    The time dimension covers every timestamp in the same bars, so its key is computed without a join.
    """
    return _join_bars_to_companies(raw_stocks, dim_company, "inner").withColumn(
        "datetime_id", instant_key("datetime_id")
    )


def report_top_companies(dim_company: DataFrame) -> DataFrame:
    """Return each company's valuation. Stored tables are unordered, so apply ``sort_by_value_desc`` on read."""
    return dim_company.select("company_id", "company_name", "valuation").toDF(
        "symbol", "name", "value"
    )


def sort_by_value_desc(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc_nulls_last("value"), "symbol")


def report_companies_localization(
    dim_company: DataFrame, dim_locals: DataFrame
) -> DataFrame:
    """Return valuations with coordinates for plotting on a map, excluding companies without a location."""
    locations = dim_locals.select("company_id", "lat", "long").toDF(
        "symbol", "latitud", "longitud"
    )
    return join_lookup(report_top_companies(dim_company), locations, "symbol")


def report_prices_by_date(
    fct_stock: DataFrame, watch_list: Mapping[str, str] = DEFAULT_WATCH_LIST
) -> DataFrame:
    """Pivot to one row per fact timestamp, with each watch list symbol's maximum price in its labelled column."""
    pivoted = pivot(
        fct_stock,
        "datetime_id",
        "company_id",
        watch_list,
        agg="max",
        then_value="price",
        else_value=None,
    )
    return pivoted.toDF("date", *watch_list.values())


def report_prices_from_bars(
    raw_stocks: DataFrame, dim_company: DataFrame, watch_list: Mapping[str, str]
) -> DataFrame:
    """Build the price report without a stored fact table. Keys are formatted per timestamp rather than per bar."""
    report = report_prices_by_date(
        _join_bars_to_companies(raw_stocks, dim_company, "left_semi"), watch_list
    )
    return report.withColumn("date", instant_key("date"))


def _join_bars_to_companies(
    raw_stocks: DataFrame, dim_company: DataFrame, how: str
) -> DataFrame:
    """Join bars to companies and return the fact table columns, with ``datetime_id`` still a timestamp."""
    timestamped = with_utc_times(raw_stocks).filter(F.col("bar_time").isNotNull())
    bars = timestamped.select("symbol", "bar_time", "close_price").toDF(
        "company_id", "datetime_id", "price"
    )
    return join_lookup(bars, dim_company.select("company_id"), "company_id", how)
