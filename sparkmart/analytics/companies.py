"""Company valuations, office coordinates and symbol renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.asof import asof_join
from sparkmart.operators.graphs import follow_chains
from sparkmart.operators.ranking import deduplicate
from sparkmart.runtime.actions import create_literal_df
from sparkmart.runtime.scratch import spill
from sparkmart.sources.profiles import parse_responses


def compute_valuation_rollup(raw_companies: DataFrame) -> DataFrame:
    """Roll up company count, total valuation and largest company by country and industry, by country, and overall.

    Symbols are deduplicated first, keeping the row with the highest valuation.
    """
    dedup_order = [
        F.desc_nulls_last("enterprise_value"),
        F.asc_nulls_last("country"),
        F.asc_nulls_last("industry"),
    ]
    companies = deduplicate(
        raw_companies.filter(F.col("symbol").isNotNull()), "symbol", dedup_order
    )
    # A null placeholder row guarantees a grand total for empty input without affecting the aggregates.
    placeholder = create_literal_df(companies.sparkSession, [(None,)], "symbol string")
    valuation = F.col("enterprise_value").cast("decimal(38,0)")
    level = F.when(F.grouping("country") == 1, "total").when(
        F.grouping("industry") == 1, "country"
    )
    top_company = F.min(
        F.when(valuation.isNotNull(), F.struct((-valuation).alias("rank"), "symbol"))
    )
    return (
        companies.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", "industry")
        .agg(
            level.otherwise("industry").alias("level"),
            F.count("symbol").alias("company_count"),
            F.sum(valuation).alias("total_valuation"),
            top_company["symbol"].alias("top_symbol"),
        )
        .filter((F.col("company_count") > 0) | (F.col("level") == "total"))
        .select(
            "level",
            "country",
            "industry",
            "company_count",
            "total_valuation",
            "top_symbol",
        )
    )


def with_asof_valuation(bars: DataFrame, profile_feed: DataFrame) -> DataFrame:
    """Add the latest ``valuation`` as of each bar's time, along with its fetch time (``valued_at``)."""
    responses = parse_responses(profile_feed, ["enterprise_value"]).filter(
        F.col("enterprise_value").isNotNull()
    )
    valuations = responses.select(
        "symbol",
        F.col("fetched_at").alias("valued_at"),
        "profile_id",
        F.col("enterprise_value").alias("valuation"),
    )
    joined = asof_join(bars, spill(valuations), "symbol", "bar_time", "valued_at")
    return joined.select(*bars.columns, "valuation", "valued_at")


def get_office_coordinates(raw_locals: DataFrame) -> DataFrame:
    """Return one valid location per symbol as ``id``, ``lat`` and ``lon``, keeping the southernmost."""
    is_valid = (
        F.col("symbol").isNotNull()
        & F.col("lat").between(-90, 90)
        & F.col("lon").between(-180, 180)
    )
    coordinates = raw_locals.filter(is_valid).select(
        F.col("symbol").alias("id"), "lat", "lon"
    )
    return deduplicate(coordinates, "id", ["lat", "lon"])


def resolve_renames(tickers: DataFrame) -> DataFrame:
    """Resolve each listed symbol's ``current_symbol`` and ``rename_count``; both are null on a cycle (``is_looping``)."""
    successors = tickers.groupBy(F.col("symbol").alias("node")).agg(
        F.min("renamed_to").alias("successor")
    )
    renamed = follow_chains(successors.filter(F.col("successor").isNotNull()))
    never_renamed = successors.filter(F.col("successor").isNull()).select(
        "node", "node", F.lit(0)
    )
    resolved = renamed.union(never_renamed).toDF(
        "symbol", "current_symbol", "rename_count"
    )
    return resolved.withColumn("is_looping", F.col("current_symbol").isNull())
