"""Build the star schema and publish the reports, with a quality gate before each stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.unions import concat_frames
from sparkmart.plans import models
from sparkmart.plans.gates import REPORT_GATE, SOURCE_GATE, TRANSFORM_GATE
from sparkmart.plans.progress import Progress
from sparkmart.quality.measures import Tables
from sparkmart.quality.suite import Check, SuiteResult, run_checks
from sparkmart.runtime.actions import create_literal_df
from sparkmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLES = ("raw_stocks", "raw_companies", "raw_locals")
STAR_TABLES = ("dim_company", "dim_locals", "dim_datetime", "fct_stock")
REPORT_TABLES = (
    "report_top_companies",
    "report_companies_localization",
    "report_prices_by_date",
)

STOPPING_POINTS = ("dimensions", "fact")


@dataclass
class MartBuild:
    """State of one build run: ``tables`` holds the written tables and ``verdicts`` the quality gate results."""

    warehouse: Warehouse
    progress: Progress
    tables: dict[str, DataFrame] = field(default_factory=dict)
    verdicts: dict[str, SuiteResult] = field(default_factory=dict)

    @property
    def published(self) -> bool:
        return all(name in self.tables for name in REPORT_TABLES)

    def enforce(self) -> None:
        """Raise ``ChecksFailed`` listing the failed checks if a gate blocked report publishing."""
        if not self.published:
            for result in self.verdicts.values():
                result.enforce()

    def summary(self) -> DataFrame:
        """Return one row per model with its stage, status (``written`` or ``blocked``) and row count."""
        stages = [("transform", name) for name in STAR_TABLES] + [
            ("report", name) for name in REPORT_TABLES
        ]
        blocked = create_literal_df(
            self.warehouse.spark,
            [
                (stage, name, "blocked", None)
                for stage, name in stages
                if name not in self.tables
            ],
            "stage string, table_name string, status string, row_count bigint",
        )
        written = [
            self.tables[name]
            .select(F.lit(stage), F.lit(name), F.lit("written"), F.count("*"))
            .toDF(*blocked.columns)
            for stage, name in stages
            if name in self.tables
        ]
        return concat_frames([*written, blocked])

    def store(self, **builders: Callable[[], DataFrame]) -> None:
        """Overwrite independent tables, skipping those already written by an earlier attempt of this run."""

        def overwrite_table(name: str) -> None:
            self.warehouse.replace(name, builders[name]())

        self.progress.run({name: partial(overwrite_table, name) for name in builders})
        self.tables.update(self.warehouse.tables(*builders))

    def passes(self, gate: str, tables: Tables, suite: Sequence[Check]) -> bool:
        """Run a gate and return whether it passed. Skip the checks if they passed in an earlier attempt of this run."""
        if not self.progress.is_finished(gate):
            result = self.verdicts[gate] = run_checks(tables, suite)
            if not result.passed:
                log.error("%s: %s", gate, result)
                return False
            self.progress.finish(gate)
        return True


def build_mart(
    raw_tables: Tables,
    warehouse: Warehouse,
    watch_list: Mapping[str, str] = models.DEFAULT_WATCH_LIST,
    progress: Progress | None = None,
    stop_after: str | None = None,
) -> MartBuild:
    """Validate the raw tables, write and validate the star schema, and publish the reports.

    If the source gate fails, no tables are written. If the transform gate fails, existing reports are left
    unchanged. Report checks run last and are non-blocking. ``stop_after`` stops the run after the
    ``dimensions`` or ``fact`` stage; pass a resumed ``progress`` tracker to continue it.
    """
    if stop_after not in (None, *STOPPING_POINTS):
        raise ValueError(
            f"stop_after must be one of {STOPPING_POINTS}, not {stop_after!r}"
        )
    build = MartBuild(
        warehouse, progress or Progress(warehouse.spark, warehouse.location, "build")
    )
    mart_tables = build.tables
    if not build.passes("source_gate", raw_tables, SOURCE_GATE):
        return build

    build.store(
        dim_company=lambda: models.dim_company(raw_tables["raw_companies"]),
        dim_locals=lambda: models.dim_locals(raw_tables["raw_locals"]),
    )
    # Both models scan all bars and are independent, so they can be built concurrently.
    bar_model_builders = {
        "dim_datetime": lambda: models.dim_datetime(raw_tables["raw_stocks"]),
        "fct_stock": lambda: models.fct_stock(
            raw_tables["raw_stocks"], mart_tables["dim_company"]
        ),
    }
    if stop_after == "dimensions":
        build.store(dim_datetime=bar_model_builders["dim_datetime"])
        return build
    build.store(**bar_model_builders)
    if stop_after == "fact" or not build.passes(
        "transform_gate", mart_tables, TRANSFORM_GATE
    ):
        return build

    _write_reports(build, watch_list)
    build.passes("report_gate", mart_tables, REPORT_GATE)
    build.progress.complete()
    return build


def rebuild_mart(
    raw_tables: Tables,
    warehouse: Warehouse,
    watch_list: Mapping[str, str] = models.DEFAULT_WATCH_LIST,
) -> MartBuild:
    """Overwrite the dimensions, fact table and reports in that order, without running quality gates.

    A failed write raises ``TableWriteError`` with the table name. That table and those in later stages
    keep their existing data; rerun the rebuild to recover.
    """
    build = MartBuild(
        warehouse, Progress(warehouse.spark, warehouse.location, "rebuild")
    )
    build.store(
        dim_company=lambda: models.dim_company(raw_tables["raw_companies"]),
        dim_locals=lambda: models.dim_locals(raw_tables["raw_locals"]),
        dim_datetime=lambda: models.dim_datetime(raw_tables["raw_stocks"]),
    )
    build.store(
        fct_stock=lambda: models.fct_stock(
            raw_tables["raw_stocks"], build.tables["dim_company"]
        )
    )
    _write_reports(build, watch_list)
    build.progress.complete()
    return build


def stored_sizes(warehouse: Warehouse) -> DataFrame:
    """Return each stored model's current row count and the distinct count of its first column."""
    sizes = [
        table.select(F.lit(name), F.count("*"), F.count_distinct(table[0])).toDF(
            "table_name", "row_count", "key_count"
        )
        for name, table in warehouse.tables(*STAR_TABLES, *REPORT_TABLES).items()
    ]
    return concat_frames(sizes)


def _write_reports(build: MartBuild, watch_list: Mapping[str, str]) -> None:
    companies, locations, facts = (
        build.tables[name] for name in ("dim_company", "dim_locals", "fct_stock")
    )
    build.store(
        report_top_companies=lambda: models.report_top_companies(companies),
        report_companies_localization=lambda: models.report_companies_localization(
            companies, locations
        ),
        report_prices_by_date=lambda: models.report_prices_by_date(facts, watch_list),
    )
