import pytest
from pyspark.sql import functions as F

from sparkmart.plans import models
from sparkmart.plans.mart import REPORT_TABLES, build_mart, rebuild_mart, stored_sizes
from sparkmart.plans.quarantine import quarantine_and_publish
from sparkmart.quality.suite import ChecksFailed
from sparkmart.queries import mart
from sparkmart.sources.warehouse import TableWriteError
from tests.builders import (
    COMPANIES_SCHEMA,
    LOCALS_SCHEMA,
    STOCKS_SCHEMA,
    parse_ts,
    make_bar,
    make_company,
)
from tests.compare import assert_rows, rows

MONDAY = "2025-03-03 05:00:00"
SATURDAY = "2025-03-08 05:00:00"


@pytest.fixture
def raw(frame):
    def make_raw_tables(stocks=(), companies=(), locations=()):
        """Build the raw tables, each with one valid row plus the given rows."""
        return {
            "raw_stocks": frame(STOCKS_SCHEMA, [make_bar("A", MONDAY, 2.0), *stocks]),
            "raw_companies": frame(COMPANIES_SCHEMA, [make_company("A"), *companies]),
            "raw_locals": frame(LOCALS_SCHEMA, [("A", 1.0, 2.0), *locations]),
        }

    return make_raw_tables


def test_datetime_dimension(frame):
    timestamps = ["2025-03-09 02:05:07.12", "2025-03-09 02:05:07.12", SATURDAY, None]
    assert_rows(
        models.dim_datetime(
            frame(STOCKS_SCHEMA, [make_bar(None, time, None) for time in timestamps])
        ),
        [
            (
                "2025-03-09 02:05:07.12+00",
                parse_ts("2025-03-09 02:05:07"),
                "09",
                "03",
                "2025",
                "02",
                "05",
                1,
            ),
            (f"{SATURDAY}+00", parse_ts(SATURDAY), "08", "03", "2025", "05", "00", 7),
        ],
    )


def test_datetime_key_normalizes_timezone_aware_timestamps_to_utc(frame):
    stocks_df = frame("bar_time timestamp", [parse_ts("2025-03-03 00:00:00-05:00")])
    assert rows(models.dim_datetime(stocks_df).select("datetime_id")) == [
        (f"{MONDAY}+00",)
    ]


def test_conflicting_profiles_fan_out_fact_rows(raw):
    tables = raw(
        stocks=[
            make_bar("B", MONDAY, None),
            make_bar("a", MONDAY, 1.0),
            make_bar("A", None, 1.0),
            make_bar(None, MONDAY, 1.0),
        ],
        companies=[
            make_company("A", city="Elsewhere"),
            make_company("B", 1),
            make_company("B", 2),
            make_company(None),
        ],
    )
    facts_df = models.fct_stock(
        tables["raw_stocks"], models.dim_company(tables["raw_companies"])
    )
    assert_rows(
        facts_df, [("A", f"{MONDAY}+00", 2.0), *[("B", f"{MONDAY}+00", None)] * 2]
    )


def test_price_report_keeps_timestamps_without_watch_list_symbols(frame):
    facts = [
        ("AAPL", "t1", -2.0),
        ("AAPL", "t1", -1.0),
        ("AAPL", "t1", None),
        ("OTHER", "t2", 9.0),
    ]
    report_df = models.report_prices_by_date(
        frame("company_id string, datetime_id string, price double", facts)
    )
    assert report_df.columns[:3] == ["date", "APPLE", "GOOGLE"]
    assert_rows(report_df, [("t1", -1.0, *[None] * 10), ("t2", *[None] * 11)])


def test_ranking_sorts_nulls_last(frame):
    companies_df = models.dim_company(
        frame(
            COMPANIES_SCHEMA,
            [make_company("A", None), make_company("B", -1), make_company("C", 5)],
        )
    )
    ranked_df = models.sort_by_value_desc(models.report_top_companies(companies_df))
    assert [row.symbol for row in ranked_df.collect()] == ["C", "B", "A"]


def test_valid_data_is_published_and_failed_gate_leaves_reports_unchanged(
    raw, warehouse
):
    valid_build = build_mart(raw(), warehouse, {"A": "a"})
    assert valid_build.published and all(
        gate_result.passed for gate_result in valid_build.verdicts.values()
    )
    expected_reports = [
        [("A", "Name", 100)],
        [("A", "Name", 100, 1.0, 2.0)],
        [(f"{MONDAY}+00", 2.0)],
    ]
    assert [rows(warehouse.table(name)) for name in REPORT_TABLES] == expected_reports

    failed_build = build_mart(
        raw(stocks=[make_bar("A", SATURDAY, -1.0)]), warehouse, {"A": "a"}
    )
    assert [
        failure.check_name
        for failure in failed_build.verdicts["transform_gate"].failures
    ] == [
        "invalid_count",
        "failed_rows",
    ]
    totals_df = (
        failed_build.summary().groupBy("status").agg(F.count("*"), F.sum("row_count"))
    )
    assert_rows(totals_df, [("written", 4, 6), ("blocked", 3, None)])
    assert [rows(warehouse.table(name)) for name in REPORT_TABLES] == expected_reports
    with pytest.raises(ChecksFailed, match="weekday"):
        failed_build.enforce()


def test_failed_source_gate_blocks_all_writes(spark, raw, warehouse):
    tables = raw()
    tables["raw_companies"] = tables["raw_companies"].withColumn("zip", F.lit(1234))
    build = build_mart(tables, warehouse)
    assert rows(build.summary().select("status")) == [("blocked",)] * 7
    assert not spark.catalog.databaseExists(warehouse.namespace)


def test_failed_report_checks_do_not_block_publishing(raw, warehouse):
    build = build_mart(raw(companies=[make_company("B", 0)]), warehouse)
    assert build.published and not build.verdicts["report_gate"].passed
    build.enforce()


def test_quarantine_records_first_rejection_reason_per_row(raw, warehouse):
    invalid_stocks = {
        make_bar(None, None, 1.0): "no_symbol",
        make_bar("A", None, -1.0): "no_time",
        make_bar("X", SATURDAY, -1.0): "saturday",
        make_bar("X", MONDAY, -1.0): "negative_price",
        make_bar("B", MONDAY, 1.0): "no_company",
    }
    invalid_companies = {
        make_company(None): "no_symbol",
        make_company("B", None): "conflict",
        make_company("B", 1): "conflict",
    }
    invalid_locations = {
        (None, None, 1.0): "no_symbol",
        ("A", None, 5.0): "no_position",
        ("B", 1.0, 1.0): "conflict",
        ("B", 1.0, 2.0): "conflict",
    }
    tables = raw(
        [*invalid_stocks, make_bar("A", MONDAY, None)],
        [*invalid_companies, make_company("A", city="Other")],
        [*invalid_locations, ("A", 1.0, 2.0)],
    )
    build, outcomes_df = quarantine_and_publish(tables, warehouse, {"A": "a"})
    assert build.published
    for name, reason_by_row in {
        "raw_stocks": invalid_stocks,
        "raw_companies": invalid_companies,
        "raw_locals": invalid_locations,
    }.items():
        assert_rows(
            warehouse.table(f"{name}_quarantine"),
            [(*row, reason) for row, reason in reason_by_row.items()],
        )
    assert_rows(
        outcomes_df.filter("outcome = 'kept'"), [(name, "kept", 2) for name in tables]
    )


def test_location_report_has_one_row_per_profile_and_location_pair(raw):
    tables = raw(
        companies=[make_company("A", 7)], locations=[("A", 3.0, 4.0), ("B", 0.0, 0.0)]
    )
    dimensions = models.dim_company(tables["raw_companies"]), models.dim_locals(
        tables["raw_locals"]
    )
    expected = [
        ("A", "Name", value, *lat_lon)
        for value in (100, 7)
        for lat_lon in ((1.0, 2.0), (3.0, 4.0))
    ]
    assert_rows(models.report_companies_localization(*dimensions), expected)


def test_failed_fact_write_during_rebuild_leaves_facts_and_reports_unchanged(
    raw, warehouse
):
    rebuild_mart(raw(), warehouse)
    updated_tables = raw(
        [make_bar("B", SATURDAY, 3.0)], [make_company("B")], [("B", 0.0, 0.0)]
    )
    divide_by_zero_df = (
        updated_tables["raw_stocks"]
        .repartition(2)
        .withColumn("close_price", 1 / (F.col("close_price") - 3))
    )
    with pytest.raises(TableWriteError) as exc_info:
        rebuild_mart({**updated_tables, "raw_stocks": divide_by_zero_df}, warehouse)
    assert exc_info.value.tables == ["fct_stock"]
    assert all(
        count == (2 if name.startswith("dim") else 1)
        for name, count, _ in rows(stored_sizes(warehouse))
    )


def test_transform_gate_scans_raw_stocks_twice(spark, raw, monkeypatch):
    scan_count = spark.sparkContext.accumulator(0)
    tables = raw()

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    tables["raw_stocks"] = (
        tables["raw_stocks"].coalesce(1).mapInArrow(count_scans, STOCKS_SCHEMA)
    )
    monkeypatch.setattr(mart, "read_table", lambda spark, folder, name: tables[name])
    assert mart.transform_gate(spark, "unused").count() == 15 and scan_count.value == 2
