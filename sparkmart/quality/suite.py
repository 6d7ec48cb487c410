"""Run a declarative suite of data quality checks across tables and report the results."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_condition
from sparkmart.functions.text import slugify_name
from sparkmart.quality.measures import (
    ColumnMeasure,
    Metric,
    QueryMeasure,
    SchemaMeasure,
    Tables,
)
from sparkmart.runtime.actions import create_literal_df, run_concurrently
from sparkmart.runtime.scratch import spill
from sparkmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Threshold = Callable[[float], bool]


def above(limit: float) -> Threshold:
    return lambda value: value > limit


def at_most(limit: float) -> Threshold:
    return lambda value: value <= limit


@dataclass(frozen=True)
class Check:
    """A metric on ``table``, filtered by the SQL condition ``where``, with failure and warning thresholds."""

    table: str
    measure: Metric
    name: str | None = None
    where: str | None = None
    fail_if: Threshold = above(0)
    warn_if: Threshold | None = None

    def status(self, metric_value: float | None) -> str:
        if metric_value is not None and self.fail_if(metric_value):
            return "fail"
        return (
            "warn"
            if metric_value is not None and self.warn_if and self.warn_if(metric_value)
            else "pass"
        )


class CheckResult(NamedTuple):
    table_name: str
    check_name: str
    column_name: str
    measured: float | None
    status: str

    def __str__(self) -> str:
        return f"{self.table_name}: {self.check_name}({self.column_name}) = {self.measured}"


class ChecksFailed(Exception):
    """Raised when one or more checks in a suite fail."""

    def __init__(self, failures: Sequence[CheckResult]):
        super().__init__("; ".join(map(str, failures)))
        self.failures = list(failures)


@dataclass(frozen=True)
class SuiteResult:
    """The results of a suite, in check order. Warnings do not fail the suite.

    ``audit_tables`` pairs results with the names of the tables that store their failing rows, if auditing is enabled.
    """

    outcomes: tuple[CheckResult, ...]
    audit_tables: tuple[tuple[CheckResult, str], ...] = ()

    def __str__(self) -> str:
        return (
            "passed" if self.passed else "failed: " + "; ".join(map(str, self.failures))
        )

    @property
    def failures(self) -> list[CheckResult]:
        return [result for result in self.outcomes if result.status == "fail"]

    @property
    def passed(self) -> bool:
        return not self.failures

    def enforce(self) -> None:
        """Raise ``ChecksFailed`` unless the suite passed."""
        if self.failures:
            raise ChecksFailed(self.failures)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check. ``measured`` is a ``bigint`` unless any metric value is a non-integer."""
        all_integers = all(
            isinstance(result.measured, int | None) for result in self.outcomes
        )
        rows = [
            (
                result
                if all_integers or result.measured is None
                else result._replace(measured=float(result.measured))
            )
            for result in self.outcomes
        ]
        value_type = "bigint" if all_integers else "double"
        schema = f"table_name string, check_name string, column_name string, measured {value_type}, status string"
        return create_literal_df(spark, rows, schema)


def run_checks(
    tables: Tables, suite: Sequence[Check], audit: Warehouse | None = None
) -> SuiteResult:
    """Evaluate every check without stopping on failures.

    The column metrics of a table share one scan, and all queries run concurrently. A check that
    cannot be evaluated, e.g. because its column is missing, fails without a metric value.

    With ``audit``, every non-schema check overwrites an audit table with all rows that caused its failure
    or warning. The table of a check that passes, or cannot be evaluated, is emptied.
    """
    metric_values: dict[str, float | None] = {}
    aggregates_by_table: dict[str, list[Column]] = defaultdict(list)
    queries: list[DataFrame] = []
    checks_by_alias = {f"check_{index}": check for index, check in enumerate(suite)}
    for alias, check in checks_by_alias.items():
        df, metric, row_filter = (
            tables[check.table],
            check.measure,
            as_condition(check.where),
        )
        try:
            if isinstance(metric, ColumnMeasure):
                aggregate = metric.over(row_filter).alias(alias)
                df.agg(
                    aggregate
                )  # Resolve separately, so that one invalid check cannot fail the shared scan.
                aggregates_by_table[check.table].append(aggregate)
            elif isinstance(metric, QueryMeasure):
                violations_df = metric.query(df.filter(row_filter), tables)
                queries.append(violations_df.agg(F.expr(metric.failures).alias(alias)))
            else:
                metric_values[alias] = sum(
                    comparison.status != "ok" for comparison in metric.findings(df)
                )
        except AnalysisException as error:
            log.error(
                "%s: %s cannot be evaluated: %s",
                check.table,
                metric.name,
                error.getMessage(),
            )
    queries += [
        tables[name].agg(*aggregates)
        for name, aggregates in aggregates_by_table.items()
    ]
    if queries:
        for [row] in run_concurrently(
            queries[0].sparkSession, [query.collect for query in queries]
        ):
            metric_values.update(row.asDict())
    results = tuple(
        _build_check_result(check, alias, metric_values)
        for alias, check in checks_by_alias.items()
    )
    return SuiteResult(
        results, _write_audit_tables(tables, suite, results, audit) if audit else ()
    )


def _write_audit_tables(
    tables: Tables,
    suite: Sequence[Check],
    results: Sequence[CheckResult],
    audit: Warehouse,
) -> tuple[tuple[CheckResult, str], ...]:
    audit_dfs = {}
    audit_tables = []
    name_counts = Counter()
    for check, result in zip(suite, results):
        if isinstance(check.measure, SchemaMeasure):
            continue
        name = slugify_name(
            f"{result.table_name}__{result.check_name}__{result.column_name}"
        ).rstrip("_")
        name_counts[name] += 1
        name += f"__{name_counts[name]}" if name_counts[name] > 1 else ""
        df = tables[check.table]
        if result.status == "pass" or result.measured is None:
            audit_dfs[name] = df.limit(0)
        else:
            audit_dfs[name] = check.measure.rows_behind(
                df.filter(as_condition(check.where)), tables, result.measured
            )
        audit_tables.append((result, name))
    audit.replace_all(audit_dfs)
    return tuple(audit_tables)


def _build_check_result(
    check: Check, alias: str, metric_values: dict[str, float | None]
) -> CheckResult:
    status = check.status(metric_values[alias]) if alias in metric_values else "fail"
    name = check.name or check.measure.name
    result = CheckResult(
        check.table, name, check.measure.column, metric_values.get(alias), status
    )
    log.log(
        logging.INFO if status == "pass" else logging.WARNING, "%s [%s]", result, status
    )
    return result


class StoredFailures(NamedTuple):
    rows: DataFrame
    failure_count: int


def store_check_failures(
    name: str,
    violations_df: DataFrame,
    failures: str = "count(*)",
    store: Callable[[DataFrame], DataFrame] = spill,
) -> StoredFailures:
    """Store a check's violations for inspection and report its failure count in a single pass."""
    observation = Observation()
    stored_df = store(
        violations_df.observe(observation, F.expr(failures).alias("failure_count"))
    )
    failure_count = observation.get["failure_count"]
    log.log(
        logging.WARNING if failure_count else logging.INFO,
        "%s: %d failures",
        name,
        failure_count,
    )
    return StoredFailures(stored_df, failure_count)
