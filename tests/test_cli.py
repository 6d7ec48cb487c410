import pytest

from sparkmart.cli import main
from sparkmart.plans.profile_history import read_history
from sparkmart.queries import maintenance_sql
from sparkmart.sources.folder import read_table
from sparkmart.sources.versioned import VersionedTable
from sparkmart.streaming import QualityMonitor, StagedFileLoad
from sparkmart.streaming.staged_files import summarize_prices
from tests.builders import parse_ts
from tests.compare import assert_matches_sql, assert_rows, rows


@pytest.fixture
def target(warehouse) -> list[str]:
    return ["--namespace", warehouse.namespace, "--location", warehouse.location]


def test_full_load_with_custom_client(warehouse, target, tmp_path):
    locations_path = tmp_path / "locations.csv"
    locations_path.write_text("symbol,lat,long\nA,1,2\n")
    options = [
        "--client",
        "tests.clients:FlakyClient",
        "--locations",
        str(locations_path),
        "--watch",
        "A:ours",
    ]
    assert main(["full-load", *target, *options]) == 0
    report_df = warehouse.table("report_prices_by_date").select("date", "ours")
    assert_rows(
        report_df, [("2025-06-23 04:00:00+00", 1.5), ("2025-06-24 04:00:00+00", None)]
    )

    locations_path.write_text("symbol,lat,long\nA,1,2\nA,3,4\n")
    assert main(["load-files", "locals", str(locations_path), *target]) == 0
    assert main(["build", *target]) == 1
    assert main(["build", "--quarantine", *target]) == 0
    assert warehouse.table("raw_locals_quarantine").count() == 2


def test_merge_and_backfill_update_versioned_tables(spark, small_data_dir, tmp_path):
    prices_path = str(tmp_path / "prices")
    profiles_path = str(tmp_path / "profiles")
    assert main(["merge-prices", "--data", small_data_dir, "--table", prices_path]) == 0
    assert_matches_sql(
        VersionedTable(spark, prices_path).read(),
        maintenance_sql.UPSERT_PRICE_BARS_SQL,
        small_data_dir,
    )
    assert (
        main(["backfill", "2024-12", "--data", small_data_dir, "--table", prices_path])
        == 0
    )
    assert "2024-12" not in VersionedTable(spark, prices_path).partitions()
    assert (
        main(["merge-profiles", "--data", small_data_dir, "--table", profiles_path])
        == 0
    )
    history_df = read_history(VersionedTable(spark, profiles_path))
    assert_matches_sql(
        history_df, maintenance_sql.COMPANY_PROFILE_HISTORY_SQL, small_data_dir
    )


def test_quality_stream_consumes_query_output(spark, small_data_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    table_path = str(tmp_path / "verdicts")
    assert (
        main(
            ["query", "deduplicate", "--data", small_data_dir, "--output", landing_dir]
        )
        == 0
    )
    assert (
        main(["stream", "quality", "--landing", landing_dir, "--table", table_path])
        == 0
    )
    [(monitored_count,)] = (
        QualityMonitor(spark, table_path).result().groupBy().sum("row_count").collect()
    )
    assert monitored_count == spark.read.parquet(landing_dir).count()
    assert 0 < monitored_count < read_table(spark, small_data_dir, "price_feed").count()


def test_stream_loads_staged_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = str(tmp_path / "prices")
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        "Date,Open,Close,symbol\n2025-06-16 00:00:00-04:00,1,2,A\n,1,2,A\n"
    )
    assert (
        main(
            [
                "stream",
                "staged-prices",
                "--landing",
                str(landing_dir),
                "--table",
                table_path,
            ]
        )
        == 0
    )
    assert rows(summarize_prices(StagedFileLoad(spark, table_path).result())) == [
        ("A", 2, parse_ts("2025-06-16 04:00"))
    ]


def test_refresh_repair_and_audit(spark, small_data_dir, warehouse, tmp_path):
    data_args = ["--data", small_data_dir]
    target_args = ["--namespace", warehouse.namespace, "--location", warehouse.location]
    assert (
        main(
            [
                "refresh",
                *data_args,
                "--table",
                str(tmp_path / "mart"),
                "--period",
                "8d",
                "--as-of",
                "2025-07-01",
            ]
        )
        == 0
    )
    assert (
        VersionedTable(spark, str(tmp_path / "mart" / "fct_stock")).partitions()[0]
        == "2025-06-23"
    )
    assert (
        main(["repair", *data_args, *target_args, "--table", str(tmp_path / "prices")])
        == 0
    )
    assert warehouse.table("unavailable_days").count() > 0
    assert main(["audit", *data_args, *target_args]) == 1
    assert warehouse.table("fct_stock__missing_count__company_id").isEmpty()
