"""Run the jobs from the command line or a scheduler. The exit status is 1 if a quality gate fails."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sparkmart import streaming
from sparkmart.plans import price_table, profile_history
from sparkmart.plans.full_load import MarketSources, run_full_load
from sparkmart.plans.futures import DEFAULT_FUTURES, load_futures
from sparkmart.plans.ingest import Symbols, listed_symbols, load_lines
from sparkmart.plans.mart import RAW_TABLES, STOPPING_POINTS, build_mart
from sparkmart.plans.models import DEFAULT_WATCH_LIST
from sparkmart.plans.progress import Progress
from sparkmart.plans.quarantine import quarantine_and_publish
from sparkmart.plans.refresh import RollingMart
from sparkmart.plans.repair import repair_gaps
from sparkmart.quality.suite import ChecksFailed
from sparkmart.queries import (
    analyses,
    checks,
    expressions,
    loads,
    maintenance,
    mart,
    tables,
)
from sparkmart.runtime.session import build_session
from sparkmart.sources.folder import read_table, read_tables
from sparkmart.sources.jdbc import Database
from sparkmart.sources.layouts import LAYOUTS
from sparkmart.sources.providers import (
    ClientProvider,
    PriceFeedProvider,
    ProfileFeedProvider,
)
from sparkmart.sources.staged_lines import STAGED_ENCODING, read_lines
from sparkmart.sources.versioned import VersionedTable
from sparkmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEED_JOBS = {
    "latest-prices": streaming.LatestPrices,
    "candles": streaming.HourlyCandles,
    "sessions": streaming.FeedSessions,
    "quality": streaming.QualityMonitor,
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sparkmart").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except ChecksFailed as failure:
        log.error("checks failed: %s", failure)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``sparkmart.queries``, by name."""
    return {
        name: function
        for module in (loads, mart, tables, expressions, checks, maintenance, analyses)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def full_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch, stage, load, check, build the star schema and publish the reports."""
    profiles = _build_client_provider(options) or ProfileFeedProvider(
        read_table(spark, options.data, "profile_feed")
    )
    sources = MarketSources(
        _build_price_provider(spark, options),
        profiles,
        read_lines(spark, options.locations),
    )
    symbols = _resolve_symbols(
        spark, options, "equity", list(_parse_watch_list(options))
    )
    warehouse = Warehouse(spark, options.namespace, options.location)
    run_full_load(
        sources,
        symbols,
        options.period,
        options.as_of,
        warehouse,
        _parse_watch_list(options),
        options.resume,
        options.stop_after,
    ).enforce()


def load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a raw table from CSV files, setting broken lines aside."""
    warehouse = Warehouse(spark, options.namespace, options.location)
    load_lines(
        read_lines(spark, options.files),
        LAYOUTS[options.dataset],
        warehouse,
        options.encoding,
    )


def build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the star schema and the reports from loaded raw tables."""
    warehouse = Warehouse(spark, options.namespace, options.location)
    raw = (
        read_tables(spark, options.data, *RAW_TABLES)
        if options.data
        else warehouse.tables(*RAW_TABLES)
    )
    if options.quarantine:
        quarantine_and_publish(
            raw, warehouse, _parse_watch_list(options)
        ).build.enforce()
    else:
        build_mart(raw, warehouse, _parse_watch_list(options)).enforce()


def futures(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the commodities table in the database that SPARKMART_DB_URL names."""
    symbols = _resolve_symbols(spark, options, "future", DEFAULT_FUTURES)
    database = Database.from_environment()
    load_futures(
        _build_price_provider(spark, options),
        database,
        _resolve_as_of(options),
        symbols,
        options.period,
    )


def merge_prices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge deliveries into the stored price table, which starts from raw_stocks."""
    price_table.upsert_deliveries(
        _open_price_table(spark, options), read_table(spark, options.data, "price_feed")
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload whole months of the stored price table from the deliveries."""
    table = _open_price_table(spark, options)
    progress = Progress(spark, options.table, "backfill", options.resume)
    price_table.backfill_months(
        table, read_table(spark, options.data, "price_feed"), options.months, progress
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply new deliveries to a mart that holds a rolling period, and let old bars expire."""
    tickers, feed = read_tables(spark, options.data, "tickers", "price_feed").values()
    rolling = RollingMart(
        spark, options.table, options.period, _parse_watch_list(options)
    )
    rolling.refresh(feed, listed_symbols(tickers, "equity"), _resolve_as_of(options))


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the trading days that the stored price table lacks, and list those that stay missing."""
    tickers, calendar, feed = read_tables(
        spark, options.data, "tickers", "exchange_calendar", "price_feed"
    ).values()
    side_output = Warehouse(spark, options.namespace, options.location)
    repair_gaps(
        _open_price_table(spark, options),
        PriceFeedProvider(feed),
        tickers,
        calendar,
        side_output,
    )


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the transform checks and store the rows behind every failure."""
    mart.gate_failure_audit(
        spark,
        options.data,
        Warehouse(spark, options.namespace, options.location),
        enforce=True,
    )


def merge_profiles(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge profile answers into the versioned company dimension."""
    profile_history.merge_profile_snapshots(
        VersionedTable(spark, options.table),
        read_table(spark, options.data, "profile_feed"),
    )


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the files that land in a folder."""
    read = streaming.read_feed_stream
    if options.job == "staged-prices":
        job = streaming.StagedFileLoad(spark, options.table)
        read = streaming.read_file_stream
    elif options.job == "facts":
        if options.data is None:
            raise SystemExit(
                "the facts job needs --data, the folder that holds raw_companies"
            )
        job = streaming.FactLoad(
            spark, options.table, read_table(spark, options.data, "raw_companies")
        )
    else:
        job = FEED_JOBS[options.job](spark, options.table)
    job.start(read(spark, options.landing), options.every).awaitTermination()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query and show or store its result."""
    result = get_builtin_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_client_provider(options: argparse.Namespace) -> ClientProvider | None:
    if not options.client:
        return None
    return ClientProvider(
        pkgutil.resolve_name(options.client), time_limit_seconds=60 * options.time_limit
    )


def _resolve_as_of(options: argparse.Namespace) -> datetime:
    return options.as_of or datetime.now(timezone.utc)


def _build_price_provider(
    spark: SparkSession, options: argparse.Namespace
) -> ClientProvider | PriceFeedProvider:
    return _build_client_provider(options) or PriceFeedProvider(
        read_table(spark, options.data, "price_feed")
    )


def _resolve_symbols(
    spark: SparkSession,
    options: argparse.Namespace,
    asset_class: str,
    default: Sequence[str],
) -> Symbols:
    if options.symbols or not options.data:
        return options.symbols or default
    return listed_symbols(read_table(spark, options.data, "tickers"), asset_class)


def _parse_watch_list(options: argparse.Namespace) -> dict[str, str]:
    pairs = (entry.partition(":") for entry in options.watch)
    return {
        symbol: label or symbol.lower() for symbol, _, label in pairs
    } or DEFAULT_WATCH_LIST


def _open_price_table(
    spark: SparkSession, options: argparse.Namespace
) -> VersionedTable:
    table = VersionedTable(spark, options.table)
    if not table.exists():
        price_table.overwrite_prices(
            table,
            price_table.deduplicate_bars(read_table(spark, options.data, "raw_stocks")),
        )
    return table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkmart", description=__doc__)
    commands = parser.add_subparsers(required=True)
    data_help = "folder of input tables, each <name>.parquet"

    def add(command: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    data, table, warehouse, watch, fetch, resume = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help=data_help)
    table.add_argument("--table", required=True, help="folder of the stored table")
    warehouse.add_argument(
        "--namespace", required=True, help="catalog namespace of the tables"
    )
    warehouse.add_argument(
        "--location", required=True, help="shared folder for the namespace's files"
    )
    watch.add_argument(
        "--watch",
        nargs="+",
        default=[],
        metavar="SYMBOL[:LABEL]",
        help="columns of the price report",
    )
    resume.add_argument(
        "--resume",
        action="store_true",
        help="continue the latest run if it stopped early",
    )
    provider = fetch.add_mutually_exclusive_group(required=True)
    provider.add_argument(
        "--data", help=f"{data_help}; its feeds serve as the provider"
    )
    provider.add_argument(
        "--client",
        metavar="MODULE:FACTORY",
        help="makes a client of a market-data service",
    )
    fetch.add_argument(
        "--symbols", nargs="+", help="with --data, all listed ones by default"
    )
    fetch.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="in UTC; by default now, or that of a resumed run",
    )
    fetch.add_argument(
        "--time-limit",
        type=float,
        default=30,
        metavar="MINUTES",
        help="per symbol, with --client",
    )

    option = add(full_load, fetch, warehouse, watch, resume)
    option(
        "--locations", required=True, help="CSV files with the header symbol,lat,long"
    )
    option("--period", default="3mo")
    option("--stop-after", choices=STOPPING_POINTS)

    option = add(load_files, warehouse)
    option("dataset", choices=LAYOUTS)
    option("files", help="a CSV file or a folder of them")
    option("--encoding", default=STAGED_ENCODING)

    option = add(build, warehouse, watch)
    option("--data", help=f"{data_help}; by default the namespace's own raw tables")
    option(
        "--quarantine",
        action="store_true",
        help="set faulty rows aside instead of failing the gate",
    )

    add(futures, fetch)("--period", default="5d")
    add(merge_prices, data, table)
    add(backfill, data, table, resume)("months", nargs="+", metavar="YYYY-MM")
    add(merge_profiles, data, table)
    add(repair, data, table, warehouse)
    add(audit, data, warehouse)

    option = add(refresh, data, table, watch)
    option("--period", default="3mo")
    option("--as-of", type=datetime.fromisoformat, help="in UTC; by default now")

    option = add(stream, table)
    option("job", choices=["staged-prices", "facts", *FEED_JOBS])
    option("--landing", required=True, help="folder that the files land in")
    option("--data", help=f"{data_help}; for the facts job")
    option("--every", help="keep running, with a batch per interval such as '1 minute'")

    option = add(query, data)
    option(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    option("--output", help="new folder to store the result in, as Parquet")
    return parser
