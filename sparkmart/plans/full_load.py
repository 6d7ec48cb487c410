"""The whole load, from the provider to the published reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.times import to_naive_utc
from sparkmart.plans.ingest import (
    Symbols,
    distinct_symbols,
    fetch_prices,
    fetch_profiles,
)
from sparkmart.plans.mart import RAW_TABLES, MartBuild, build_mart
from sparkmart.plans.models import DEFAULT_WATCH_LIST
from sparkmart.plans.progress import Progress
from sparkmart.runtime.scratch import Scratch
from sparkmart.sources.csv_files import read_staged, write_staged
from sparkmart.sources.layouts import COMPANIES, LAYOUTS, LOCALS, PRICES, Layout
from sparkmart.sources.providers import PriceProvider, ProfileProvider
from sparkmart.sources.staged_lines import REJECT_COLUMNS, parse_lines
from sparkmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MarketSources:
    """The inputs of a load. ``location_lines`` are the numbered lines of the hand-kept location files."""

    prices: PriceProvider
    profiles: ProfileProvider
    location_lines: DataFrame


def run_full_load(
    sources: MarketSources,
    symbols: Symbols,
    period: str,
    as_of: datetime | None,
    warehouse: Warehouse,
    watch_list: Mapping[str, str] = DEFAULT_WATCH_LIST,
    resume: bool = False,
    stop_after: str | None = None,
) -> MartBuild:
    """Fetch, stage as CSV, load the raw tables and build the mart.

    Every step replaces its output and is recorded when it is done. After a stop, call again with
    ``resume``: finished steps are skipped, the fetch included, and a half-done one is done again. Staged
    files are kept under ``_staging`` in the warehouse's location.

    A run is resumed only with the time, period, symbols and watch list that it began with. Without
    ``as_of``, a resumed run keeps its time and a new one takes the present.
    """
    spark = warehouse.spark
    staging = f"{warehouse.location}/_staging"
    progress = Progress(spark, warehouse.location, "full_load", resume)
    as_of = as_of or datetime.fromisoformat(
        progress.arguments().get("as_of", datetime.now(timezone.utc).isoformat())
    )
    symbols = distinct_symbols(symbols)
    [(count, digest)] = symbols.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("symbol")))
    ).collect()
    progress.bind(
        as_of=to_naive_utc(as_of).isoformat(),
        period=period,
        symbols=f"{count} with digest {digest}",
        watch_list=str(dict(watch_list)),
    )

    def stage_prices() -> None:
        write_staged(
            fetch_prices(sources.prices, symbols, as_of, period), PRICES, staging
        )

    def stage_profiles() -> None:
        write_staged(fetch_profiles(sources.profiles, symbols), COMPANIES, staging)

    def stage_locations() -> None:
        with Scratch() as scratch:
            parsed = scratch.spill(parse_lines(sources.location_lines, LOCALS))
            write_staged(parsed.filter("reason IS NULL"), LOCALS, staging)
            warehouse.replace(
                LOCALS.rejects_table,
                parsed.filter("reason IS NOT NULL").select(*REJECT_COLUMNS),
            )

    def load(layout: Layout) -> None:
        warehouse.replace(
            layout.table, read_staged(spark, layout, staging, keep_empty_strings=True)
        )

    progress.run(
        {
            step.__name__: step
            for step in (stage_prices, stage_profiles, stage_locations)
        }
    )
    progress.run({layout.table: partial(load, layout) for layout in LAYOUTS.values()})
    return build_mart(
        warehouse.tables(*RAW_TABLES), warehouse, watch_list, progress, stop_after
    )
