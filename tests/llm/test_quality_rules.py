import random
from collections import Counter

from pyspark.sql import functions as F

from sparkmart.llm.quality_rules import (
    TOO_SHORT,
    QualityRule,
    apply_quality_rules,
    order_rules,
    plan_cascade,
    run_cascade,
)
from sparkmart.runtime.scratch import spill
from tests.compare import assert_rows, rows
from tests.llm.corpus import DOCS_SCHEMA, get_executed_plan, random_words

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(frame):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "A\t",
        "😀#\r\n",
        " \n",
        "\xa0",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    long_doc = random_words(rng, 100_000)
    texts += [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        " ".join(long_doc + long_doc[:7]),
        "x " * 50_000,
    ]
    metrics_df = run_cascade(
        spill(frame(DOCS_SCHEMA, list(enumerate(texts)))), [], report=METRIC_COLUMNS
    )
    assert_rows(
        metrics_df.select("doc_id", *METRIC_COLUMNS),
        [(i, *reference_metrics(text)) for i, text in enumerate(texts)],
    )


def test_each_rule_rejects_violations_without_udfs_or_shuffles(frame):
    words = random_words(random.Random(1), 40)
    clean = " ".join(words)
    # Synthetic cases: each rejected text has a single quality defect.
    cases = [
        (clean, None),
        (clean, None),
        (None, "too_short"),
        ("", "too_short"),
        (f"{clean} {clean}", "repetitive"),
        (clean.replace(" ", "# "), "many_symbols"),
        (f"{clean}\nhome\nhome\nhome", "repeated_lines"),
        (" ".join(word * 6 for word in words), "odd_word_lengths"),
        (" ".join(map(str, range(100, 140))), "few_letters"),
        (clean.upper(), "shouting"),
    ]
    docs = spill(frame(DOCS_SCHEMA, [(None, text) for text, _ in cases]))
    result_df = apply_quality_rules(
        docs.withColumns(dict.fromkeys(["n_words", "kept"], F.lit("x")))
    )
    assert_rows(
        result_df.select("text", "rejected_by", "kept", "n_words"),
        [(*c, c[1] is None, "x") for c in cases],
    )
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert rows(apply_quality_rules(frame(DOCS_SCHEMA, []))) == []


def test_cascade_short_circuits_for_rejected_rows(frame):
    unguarded_ratio_rule = QualityRule(
        "ratio", lambda metrics: metrics["word_chars"] / metrics["n_words"] > 100
    )
    result_df = run_cascade(
        spill(frame(DOCS_SCHEMA, [(1, ""), (2, "ab " * 10)])),
        [TOO_SHORT, unguarded_ratio_rule],
    )
    assert_rows(
        result_df.select("rejected_by", "kept"), [("too_short", False), (None, True)]
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        QualityRule(name, None) for name in ("slow", "quick", "covered", "rare", "idle")
    ]
    outcomes = (
        [[1, 1, 1, 0, 0]] * 5 + [[1, 0, 0, 0, 0]] * 3 + [[0, 0, 0, 1, 0], [0] * 5]
    )
    steps = order_rules(rules, [9, 1, 1.1, 2, 0.1], outcomes)
    expected = [
        ("quick", 0.5),
        ("rare", 0.2),
        ("slow", 0.75),
        ("idle", 0),
        ("covered", 0),
    ]
    assert [(step.rule.name, step.selectivity) for step in steps] == expected


def test_rule_costs_are_measured_on_sample(spark):
    def expensive_predicate(metrics):
        numbers = F.sequence(F.lit(0), F.lit(40_000))
        return (
            F.length(
                F.array_max(
                    F.transform(
                        numbers, lambda x: F.md5(F.concat_ws("", metrics["text"], x))
                    )
                )
            )
            > 0
        )

    docs = spark.range(100).select(F.col("id").cast("string").alias("text"))
    assert [
        step.rule
        for step in plan_cascade(
            docs, [QualityRule("costly", expensive_predicate), TOO_SHORT]
        )
    ][0] == TOO_SHORT
