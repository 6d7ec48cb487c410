import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.mixing import MixLevel, mix_sources
from tests.compare import assert_rows, rows

SIZED_DOCS_SCHEMA = "doc_id bigint, domain string, lang string, source string, size int"


@pytest.fixture
def corpus(frame):
    """Return ``corpus({path: n})``, which builds a DataFrame with ``n`` single-token documents per leaf path."""
    return lambda counts: frame(
        SIZED_DOCS_SCHEMA,
        [(i, *path, 1) for i, path in enumerate(Counter(counts).elements())],
    )


def tokens_by_leaf(mix_df):
    return {
        "".join(path): total
        for *path, total in rows(
            mix_df.groupBy("domain", "lang", "source").sum("n_tokens")
        )
    }


def test_shortfall_is_reallocated_to_siblings_before_ancestors(corpus):
    docs = corpus(
        {
            "wea": 10,
            "web": 900,
            "wda": 30,
            "wdb": 20,
            "bea": 900,
            "beb": 900,
            "nea": 100,
            "xea": 900,
        }
    )
    levels = [
        MixLevel("domain", {"w": 2, "x": 0}),
        MixLevel("lang"),
        MixLevel("source", {("b", "e", "a"): 2}),
    ]
    # Domain n is 150 short of its 250-token budget, and 100 of that is reallocated to w.
    # Within w, German is 250 short and English source a is 265 short.
    expected = {
        "wea": 10,
        "web": 540,
        "wda": 30,
        "wdb": 20,
        "bea": 200,
        "beb": 100,
        "nea": 100,
    }
    assert tokens_by_leaf(mix_sources(docs, levels, "size", budget=1_000)) == expected


def test_integer_budgets_sum_to_total_and_respect_max_epochs(corpus):
    docs = corpus({"wea": 2, "web": 10, "wec": 50, "wed": 38})
    mix_df = mix_sources(docs, [MixLevel("source")], "size", share=0.8, max_epochs=3)
    assert sorted(tokens_by_leaf(mix_df).values()) == [6, 24, 25, 25]
    assert rows(
        mix_df.filter("source = 'b'").groupBy("epoch").count().orderBy("epoch")
    )[:2] == [(0, 10), (1, 10)]


@pytest.mark.parametrize("seed", [0, 1])
def test_each_leaf_selects_seeded_order_prefix_closest_to_budget(
    frame, as_if_huge, seed
):
    rng = random.Random(0)
    records = [
        (i, "w", "e", rng.choice("aaaaaaab"), rng.randint(1, 60)) for i in range(600)
    ]
    docs = frame(SIZED_DOCS_SCHEMA, records).repartition(5)
    expected = []
    candidates_df = docs.withColumn(
        "epoch", F.explode(F.lit([0, 1, 2, 3]).cast("array<bigint>"))
    )
    cumulative_tokens = Counter()
    for row in candidates_df.orderBy(
        "epoch", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    ).collect():
        if cumulative_tokens[row.source] + row.size / 2 <= 5_000:
            expected.append((row.doc_id, row.epoch))
        cumulative_tokens[row.source] += row.size
    mix_df = mix_sources(
        docs, [MixLevel("source")], "size", budget=10_000, max_epochs=4, seed=seed
    )
    assert_rows(mix_df.select("doc_id", "epoch"), expected)


def test_handles_edge_case_rows(frame):
    valid_rows = [
        (1, None, None, None, 5),
        (2, "w", "e", "a", 2**31 - 1),
        (2, "w", "e", "a", 2**31 - 1),
        (None, *"wea", 1),
    ]
    docs = frame(
        SIZED_DOCS_SCHEMA,
        [*valid_rows, (3, *"wea", None), (4, *"wea", 0), (5, *"web", -1)],
    )
    docs = docs.withColumns(
        dict.fromkeys(["path", "a.b", "Epoch", "n_tokens"], F.lit("x"))
    )
    mix_df = mix_sources(
        docs,
        [MixLevel("domain", {"w": 1}), MixLevel("lang"), MixLevel("source")],
        "size",
        share=2.0,
    )
    assert_rows(mix_df, [(*row, "x", "x", row[-1], 0) for row in valid_rows])


def test_empty_input_zero_budget_and_negative_weight(frame, corpus):
    assert (
        rows(mix_sources(frame(SIZED_DOCS_SCHEMA, []), [MixLevel("source")], "size"))
        == []
    )
    assert (
        rows(mix_sources(corpus({"wea": 3}), [MixLevel("source")], "size", budget=0))
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(
            frame(SIZED_DOCS_SCHEMA, []), [MixLevel("source", {"a": -1})], "size"
        )
