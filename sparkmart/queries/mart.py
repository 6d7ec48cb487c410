"""Individual mart models, quality gates, and the jobs that build the mart from the raw tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import concat_frames
from sparkmart.plans import gates, models, quarantine
from sparkmart.plans.declared import build_model
from sparkmart.plans.mart import RAW_TABLES, STAR_TABLES, build_mart
from sparkmart.quality.suite import SuiteResult, run_checks
from sparkmart.queries.settings import DAILY_RANGES, WATCH_LIST
from sparkmart.runtime.actions import create_literal_df, run_concurrently
from sparkmart.runtime.scratch import spill
from sparkmart.sources.folder import read_table, read_tables
from sparkmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def dim_company(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and overwrite the company dimension."""
    return _write_model("dim_company", _companies(spark, data_dir), warehouse)


def dim_locals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and overwrite the location dimension."""
    return _write_model("dim_locals", _build_dim_locals(spark, data_dir), warehouse)


def dim_datetime(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and overwrite the time dimension."""
    return _write_model(
        "dim_datetime",
        models.dim_datetime(read_table(spark, data_dir, "raw_stocks")),
        warehouse,
    )


def fct_stock(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and overwrite the price fact table."""
    facts_df = models.fct_stock(
        read_table(spark, data_dir, "raw_stocks"), _companies(spark, data_dir)
    )
    return _write_model("fct_stock", facts_df, warehouse)


def report_top_companies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all companies' valuations and return them in descending order."""
    report_df = models.report_top_companies(_companies(spark, data_dir))
    return models.sort_by_value_desc(
        _write_model("report_top_companies", report_df, warehouse)
    )


def report_companies_localization(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each company's valuation with its coordinates."""
    report_df = models.report_companies_localization(
        _companies(spark, data_dir), _build_dim_locals(spark, data_dir)
    )
    return _write_model("report_companies_localization", report_df, warehouse)


def report_prices_by_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the watch list's close prices pivoted by symbol, with one row per timestamp."""
    return _write_model(
        "report_prices_by_date", _build_price_report(spark, data_dir), warehouse
    )


def source_gate(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Validate that each required raw column exists with the expected type. Raise on failure if ``enforce`` is set."""
    tables = read_tables(spark, data_dir, *[check.table for check in gates.SOURCE_GATE])
    _handle_gate_result("source_gate", run_checks(tables, gates.SOURCE_GATE), enforce)
    rows = [
        (
            check.table,
            column,
            expected_type,
            actual_type,
            "pass" if status == "ok" else "fail",
        )
        for check in gates.SOURCE_GATE
        for column, expected_type, actual_type, status in check.measure.findings(
            tables[check.table]
        )
    ]
    schema = "table_name string, column_name string, expected_type string, actual_type string, status string"
    return create_literal_df(spark, rows, schema)


def transform_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Validate the star schema derived from the raw tables. Raise on failure if ``enforce`` is set."""
    result = run_checks(_build_star_schema(spark, data_dir), gates.TRANSFORM_GATE)
    return _handle_gate_result("transform_gate", result, enforce).to_frame(spark)


def gate_failure_audit(
    spark: SparkSession,
    data_dir: str,
    audit: Warehouse | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run the transform checks, write failing rows to audit tables, and return one record per check and failing row."""
    audit = audit or Warehouse.scratch(spark, "audit")
    result = _handle_gate_result(
        "transform_gate",
        run_checks(_build_star_schema(spark, data_dir), gates.TRANSFORM_GATE, audit),
        enforce,
    )
    metadata_columns = ("table_name", "check_name", "column_name")
    failure_dfs = [
        audit.table(table).withColumns(
            {name: F.lit(getattr(check_result, name)) for name in metadata_columns}
        )
        for check_result, table in result.audit_tables
    ]
    data_columns = [
        *gates.DIM_COMPANY_COLUMNS,
        "lat",
        "long",
        "datetime_id",
        "weekday",
        "price",
    ]
    return concat_frames(failure_dfs).select(*metadata_columns, *data_columns)


def model_from_sql_rules(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the table of latest feed records per symbol and day, with price range and a close-in-range flag."""
    return build_model(
        read_table(spark, data_dir, "price_feed"),
        DAILY_RANGES,
        warehouse or Warehouse.scratch(spark),
    )


def report_gate(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Validate the reports derived from the raw tables. Raise on failure if ``enforce`` is set."""
    companies_df = _companies(spark, data_dir)
    locations_df = _build_dim_locals(spark, data_dir)
    reports = {
        "report_top_companies": models.report_top_companies(companies_df),
        "report_companies_localization": models.report_companies_localization(
            companies_df, locations_df
        ),
        "report_prices_by_date": _build_price_report(spark, data_dir),
    }
    return _handle_gate_result(
        "report_gate", run_checks(reports, gates.REPORT_GATE), enforce
    ).to_frame(spark)


def gated_mart_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Build the mart from the uncleaned raw tables and return a summary of written and blocked models.

    Failed checks are logged, and also raise an exception if ``enforce`` is set.
    """
    result = build_mart(
        read_tables(spark, data_dir, *RAW_TABLES),
        warehouse or Warehouse.scratch(spark),
        WATCH_LIST,
    )
    if enforce:
        result.enforce()
    return result.summary()


def quarantine_and_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid raw rows, publish the mart from the valid rows, and return counts per table and outcome."""
    raw_tables = read_tables(spark, data_dir, *RAW_TABLES)
    return quarantine.quarantine_and_publish(
        raw_tables, warehouse or Warehouse.scratch(spark), WATCH_LIST
    ).outcomes


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.dim_company(read_table(spark, data_dir, "raw_companies"))


def _build_dim_locals(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.dim_locals(read_table(spark, data_dir, "raw_locals"))


def _build_star_schema(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the star schema for validation. Dimensions are materialised, so only the fact table rescans the bars."""
    stocks_df = read_table(spark, data_dir, "raw_stocks")
    dimensions = (
        _companies(spark, data_dir),
        _build_dim_locals(spark, data_dir),
        models.dim_datetime(stocks_df),
    )
    companies_df, locations_df, datetimes_df = run_concurrently(
        spark, [partial(spill, df) for df in dimensions]
    )
    return dict(
        zip(
            STAR_TABLES,
            [
                companies_df,
                locations_df,
                datetimes_df,
                models.fct_stock(stocks_df, companies_df),
            ],
        )
    )


def _build_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    stocks_df = read_table(spark, data_dir, "raw_stocks")
    return models.report_prices_from_bars(
        stocks_df, _companies(spark, data_dir), WATCH_LIST
    )


def _write_model(name: str, df: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    return (warehouse or Warehouse.scratch(df.sparkSession)).replace(name, df)


def _handle_gate_result(
    gate_name: str, verdict: SuiteResult, enforce: bool
) -> SuiteResult:
    log.log(
        logging.INFO if verdict.passed else logging.ERROR, "%s: %s", gate_name, verdict
    )
    if enforce:
        verdict.enforce()
    return verdict
