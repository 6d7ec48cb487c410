"""Quarantine raw rows that would fail a quality gate or be silently dropped from the mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.times import utc_date
from sparkmart.operators.lookups import fits_broadcast, join_lookup
from sparkmart.operators.projections import with_utc_times
from sparkmart.operators.unions import concat_frames
from sparkmart.plans.mart import MartBuild, build_mart
from sparkmart.plans.models import DEFAULT_WATCH_LIST
from sparkmart.quality.measures import Tables
from sparkmart.runtime.actions import run_concurrently
from sparkmart.runtime.scratch import spill
from sparkmart.sources.warehouse import Warehouse

KEPT = "kept"

_SATURDAY = 7
_PROFILE_COLUMNS = ("short_name", "zip", "country", "industry", "enterprise_value")


class PublishResult(NamedTuple):
    """The mart built from the valid rows, and the ``row_count`` per ``table_name`` and ``outcome``."""

    build: MartBuild
    outcomes: DataFrame


def classify_companies(raw_companies: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``no_symbol``, ``conflict`` (the symbol's profiles differ) or ``kept``."""
    outcome = F.when(F.col("symbol").isNull(), "no_symbol").when(
        F.col("conflicting"), "conflict"
    )
    flagged = join_lookup(
        raw_companies,
        _find_conflicting_symbols(raw_companies, _PROFILE_COLUMNS),
        "symbol",
        "left",
    )
    return flagged.select(
        *raw_companies.columns, outcome.otherwise(KEPT).alias("outcome")
    )


def classify_locals(raw_locals: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``no_symbol``, ``no_position``, ``conflict`` (multiple locations) or ``kept``."""
    missing_coords = F.col("lat").isNull() | F.col("lon").isNull()
    outcome = (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(missing_coords, "no_position")
        .when(F.col("conflicting"), "conflict")
    )
    flagged = join_lookup(
        raw_locals,
        _find_conflicting_symbols(raw_locals.filter(~missing_coords), ["lat", "lon"]),
        "symbol",
        "left",
    )
    return flagged.select(*raw_locals.columns, outcome.otherwise(KEPT).alias("outcome"))


def classify_stocks(raw_stocks: DataFrame, valid_companies: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: the first failed rule, otherwise ``kept``. Null and zero prices are valid."""
    outcome = (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("bar_time").isNull(), "no_time")
        .when(F.dayofweek(utc_date("bar_time")) == _SATURDAY, "saturday")
        .when(F.col("close_price") < 0, "negative_price")
        .when(F.col("known").isNull(), "no_company")
    )
    known_symbols = valid_companies.select(
        "symbol", F.lit(True).alias("known")
    ).distinct()
    use_broadcast = fits_broadcast(known_symbols)
    flagged = join_lookup(
        with_utc_times(raw_stocks), known_symbols, "symbol", "left", use_broadcast
    )
    classified = flagged.select(
        *raw_stocks.columns, outcome.otherwise(KEPT).alias("outcome")
    )
    # These rows feed several tables. A broadcast join is cheap to recompute, but a shuffle join is worth materializing.
    return classified if use_broadcast else spill(classified)


def quarantine_and_publish(
    raw_tables: Tables,
    warehouse: Warehouse,
    watch_list: Mapping[str, str] = DEFAULT_WATCH_LIST,
) -> PublishResult:
    """Write invalid rows, with all columns, to ``<raw table>_quarantine`` and build the mart from the valid rows."""
    companies, locations = run_concurrently(
        warehouse.spark,
        [
            lambda: spill(classify_companies(raw_tables["raw_companies"])),
            lambda: spill(classify_locals(raw_tables["raw_locals"])),
        ],
    )
    stocks = classify_stocks(raw_tables["raw_stocks"], _filter_valid_rows(companies))
    classified = {
        "raw_stocks": stocks,
        "raw_companies": companies,
        "raw_locals": locations,
    }
    invalid = {
        f"{name}_quarantine": df.filter(F.col("outcome") != KEPT)
        for name, df in classified.items()
    }
    quarantined = warehouse.replace_all(invalid)
    build = build_mart(
        {name: _filter_valid_rows(df) for name, df in classified.items()},
        warehouse,
        watch_list,
    )
    counts = [
        _count_outcomes(name, raw_tables[name], df)
        for name, df in zip(classified, quarantined.values())
    ]
    return PublishResult(build, concat_frames(counts))


def _count_outcomes(
    table_name: str, raw_table: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count rows per outcome. The valid count is total minus quarantined, which avoids reclassifying the raw rows."""
    invalid_counts = quarantined.groupBy("outcome").count()
    valid_count = (
        raw_table.groupBy()
        .count()
        .select(F.lit(KEPT), F.col("count") - quarantined.groupBy().count().scalar())
    )
    return (
        invalid_counts.union(valid_count)
        .select(F.lit(table_name), "*")
        .toDF("table_name", "outcome", "row_count")
        .filter("row_count > 0")
    )


def _filter_valid_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == KEPT).drop("outcome")


def _find_conflicting_symbols(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return symbols with conflicting values in ``columns``. Struct comparison treats null as a distinct value."""
    values = F.struct(*columns)
    return (
        df.groupBy("symbol")
        .agg((F.min(values) != F.max(values)).alias("conflicting"))
        .filter("conflicting")
    )
