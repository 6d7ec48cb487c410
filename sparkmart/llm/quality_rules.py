"""Document quality rules, evaluated as a cascade that short-circuits on the first failed rule.

Only built-in SQL expressions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import quoted
from sparkmart.llm.text_measures import MEASURES
from sparkmart.runtime.scratch import Scratch

_MIN_SECONDS = 1e-3


class QualityRule(NamedTuple):
    """A named rule. ``rejects`` builds a condition from the ``MEASURES`` and ``text`` columns; a null result passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class CascadeStep(NamedTuple):
    """A planned rule with its runtime on the sample and its rejection rate among the rows that reach it."""

    rule: QualityRule
    seconds: float
    selectivity: float


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 10)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule(
        "repeated_lines",
        lambda m: (m["n_dup_lines"] > 0) & (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    ),
    QualityRule(
        "odd_word_lengths",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
    QualityRule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    QualityRule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    text_column: str = "text",
    sample_rows: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Plan a cascade on a sample and run it on all rows; see ``plan_cascade`` and ``run_cascade``.

    The sample only determines rule order. Because the order depends on timings, ``rejected_by`` may vary
    between runs for documents that fail multiple rules, but ``kept`` is deterministic.
    """
    steps = plan_cascade(
        docs,
        rules,
        report=report,
        text_column=text_column,
        sample_rows=sample_rows,
        seed=seed,
    )
    return run_cascade(
        docs, [step.rule for step in steps], report=report, text_column=text_column
    )


def run_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    *,
    report: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Add the measures listed in ``report``, ``rejected_by`` (the first failed rule, or null) and ``kept``.

    Other measures are computed only for rows that reach a rule that needs them. Texts are not truncated,
    and nulls are treated as empty strings. Duplicate rows get identical results, empty input produces
    empty output, and no shuffle is required.
    """
    docs_with_measures = _with_measures(docs, text_column, report)
    measures = _build_measure_columns(text_column, report)
    # Use a single CASE: Spark eagerly evaluates subexpressions shared across columns, but later branches stay lazy.
    first_failed_rule = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        first_failed_rule = first_failed_rule.when(rule.rejects(measures), rule.name)
    return docs_with_measures.withColumn("rejected_by", first_failed_rule).withColumn(
        "kept", F.isnull("rejected_by")
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    *,
    report: Sequence[str] = (),
    text_column: str = "text",
    sample_rows: int = 2_000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Benchmark each rule on about ``sample_rows`` random documents and order the rules by rejections per second.

    Measures in ``report`` are computed for every row regardless, so they are excluded from a rule's cost.
    """
    texts = docs.select(F.col(quoted(text_column)).alias("text"))
    sampled_texts = texts.sample(
        min(sample_rows / max(texts.count(), 1), 1.0), seed=seed
    )
    sampled_texts = sampled_texts.repartition(
        min(docs.sparkSession.sparkContext.defaultParallelism, 1 + sample_rows // 256)
    )
    measures = _build_measure_columns("text", report)
    conditions = [F.coalesce(rule.rejects(measures), F.lit(False)) for rule in rules]
    with Scratch() as scratch:
        sample = scratch.spill(_with_measures(sampled_texts, "text", report))
        failures = [row[0] for row in sample.select(F.array(conditions)).collect()]
        overhead = min(
            _time_condition(sample, measures["text"] == "") for _ in range(2)
        )
        seconds = [
            max(_time_condition(sample, condition) - overhead, _MIN_SECONDS)
            for condition in conditions
        ]
    return order_rules(rules, seconds, failures)


def order_rules(
    rules: Sequence[QualityRule],
    seconds: Sequence[float],
    failures: Sequence[Sequence[bool]],
) -> list[CascadeStep]:
    """Greedily order the rules by rejections per second on the documents not yet rejected.

    ``failures[i][k]`` is true if sampled document ``i`` fails rule ``k``. Ties go to the cheaper rule.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_counts = {k: sum(failed[k] for failed in failures) for k in remaining}
        best = max(
            remaining, key=lambda k: (rejection_counts[k] / seconds[k], -seconds[k])
        )
        steps.append(
            CascadeStep(
                rules[best],
                seconds[best],
                rejection_counts[best] / max(len(failures), 1),
            )
        )
        failures = [failed for failed in failures if not failed[best]]
        remaining.remove(best)
    return steps


def _build_measure_columns(
    text_column: str, precomputed: Iterable[str] = ()
) -> dict[str, Column]:
    text = F.coalesce(quoted(text_column), F.lit(""))
    expressions = {
        name: measure(text).cast("bigint") for name, measure in MEASURES.items()
    }
    return {"text": text, **expressions, **{name: F.col(name) for name in precomputed}}


def _with_measures(
    docs: DataFrame, text_column: str, names: Sequence[str]
) -> DataFrame:
    measures = _build_measure_columns(text_column)
    return docs.withColumns({name: measures[name] for name in names})


def _time_condition(sample: DataFrame, condition: Column) -> float:
    start_time = time.perf_counter()
    sample.select(condition).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time
