"""Tests that skew-aware operators match reference implementations on data dominated by one key and one value."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkmart import operators, quality
from sparkmart.operators.lookups import fits_broadcast
from sparkmart.operators.sliced_window import SLICE, RunningAggregate, SlicedWindow
from sparkmart.runtime.session import BROADCAST_BYTES, MEDIAN_ROWS_IN_MEMORY
from tests.compare import assert_rows, rows

KEYS = ["hot"] * 6 + ["a", "b", "", None]


def make_skewed_rows(seed: int, num_rows: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice(KEYS), rng.choice([7, None, *[rng.randrange(-40, 40)] * 2]))
        for _ in range(num_rows)
    ]


def largest_share(df, column) -> float:
    group_sizes = [count for _, count in df.groupBy(column).count().collect()]
    return max(group_sizes) / sum(group_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, as_if_huge, how):
    facts_df = frame("k string, v int", make_skewed_rows(1))
    lookup_df = frame(
        "k string, label string",
        [("hot", "x"), ("hot", "y"), ("a", None), (None, "n"), ("z", "z")],
    )
    assert_rows(
        operators.join_lookup(facts_df, lookup_df, "k", how),
        rows(facts_df.join(lookup_df, "k", how)),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_huge, configure, hot_key
):
    configure("spark.sql.adaptive.enabled", False)
    facts_df = spark.range(4_000).select(
        F.when(F.col("id") < 3_000, hot_key).otherwise(F.col("id")).alias("k"), "id"
    )
    joined_df = operators.join_lookup(
        facts_df, spark.range(4_000).toDF("k"), "k", "left"
    )
    assert largest_share(joined_df, F.spark_partition_id()) < 0.4


def test_aqe_skew_join_distributes_duplicate_rows(spark, as_if_huge, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1_000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1_000)
    duplicates_df = spark.range(100_000, numPartitions=8).select(
        F.floor(F.col("id") / 1e9).alias("k")
    )
    joined_df = operators.join_lookup(
        duplicates_df, spark.range(100).toDF("k").distinct(), "k"
    )
    assert largest_share(joined_df, F.spark_partition_id()) < 0.3


def test_fits_broadcast_respects_size_threshold(frame, configure):
    configure(BROADCAST_BYTES.setting, 1_000)
    assert fits_broadcast(frame("k string", ["short", None]))
    assert not fits_broadcast(frame("k string", ["long" * 300]))


@pytest.mark.parametrize(
    "rows_in_memory, most_listed", [(0, 100), (100, 100), (1_000, 100), (3, 2)]
)
def test_exact_medians(
    frame, as_if_huge, configure, monkeypatch, rows_in_memory, most_listed
):
    configure(MEDIAN_ROWS_IN_MEMORY.setting, rows_in_memory)
    monkeypatch.setattr("sparkmart.operators.medians._MOST_LISTED_GROUPS", most_listed)
    pairs = [
        *make_skewed_rows(rows_in_memory),
        ("single", 1),
        ("pair", 1),
        ("pair", 2),
        ("no values", None),
    ]
    data = [(key, value, index**2) for index, (key, value) in enumerate(pairs)]
    groups = defaultdict(list)
    for key, *values in data:
        groups[key].append(values)

    def median(values):
        non_null_values = [value for value in values if value is not None]
        return statistics.median(non_null_values) if non_null_values else None

    expected = [
        (key, len(group), *map(median, zip(*group))) for key, group in groups.items()
    ]
    assert_rows(
        operators.exact_medians(
            frame("k string, v int, w int", data), "k", v="v", w="w"
        ),
        expected,
    )


def test_exact_medians_without_grouping_keys(spark):
    assert rows(operators.exact_medians(spark.range(150_000), [], middle="id")) == [
        (150_000, 74_999.5)
    ]


def test_exact_medians_on_empty_input(frame):
    assert rows(operators.exact_medians(frame("k string, v int", []), "k", v="v")) == []


@pytest.mark.parametrize("seed", range(3))
def test_asof_join(frame, as_if_huge, seed):
    left_rows = make_skewed_rows(seed)
    right_rows = [
        (key, time, index)
        for index, (key, time) in enumerate(make_skewed_rows(seed + 10, 10 + 30 * seed))
    ]

    def find_latest_match(key, time):
        if key is None or time is None:
            return (None, None)
        return max(
            (
                (t, n)
                for k, t, n in right_rows
                if k == key and t is not None and t <= time
            ),
            default=(None, None),
        )

    input_dfs = frame("k string, t int", left_rows), frame(
        "k string, since int, n int", right_rows
    )
    assert_rows(
        operators.asof_join(*input_dfs, "k", "t", "since"),
        [(*row, *find_latest_match(*row)) for row in left_rows],
    )


def test_asof_join_rejects_conflicting_column_names(frame):
    df = frame("k string, t int", [])
    with pytest.raises(ValueError):
        operators.asof_join(df, df, "k", "t", "t")


def test_running_aggregates_span_slice_boundaries(frame, as_if_huge):
    data = {(key, value) for key, value in make_skewed_rows(5) if value is not None}
    df = frame("k string, v int", data)
    window = SlicedWindow(df, ["k"], ["v"])
    value_col = F.col("v")
    result_df = window.accumulate(
        window.assign(df),
        earlier=RunningAggregate("sum", value_col, "earlier"),
        next_ten=RunningAggregate(
            "min", F.when(value_col % 10 == 0, value_col), "later"
        ),
        highest=RunningAggregate("max", value_col, "earlier"),
    )

    def compute_expected_row(key, value):
        group_values = [v for k, v in data if k == key]
        preceding = [v for v in group_values if v < value]
        next_multiple_of_ten = min(
            (v for v in group_values if v > value and v % 10 == 0), default=None
        )
        return (
            key,
            value,
            sum(preceding) if preceding else None,
            next_multiple_of_ten,
            max(preceding, default=None),
        )

    assert_rows(result_df.drop(SLICE), [compute_expected_row(*row) for row in data])


@pytest.mark.parametrize("partitions", [8, 5_000])
def test_hot_key_is_split_into_multiple_slices(spark, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    df = spark.range(100_000).withColumn("k", F.lit("hot"))
    sliced_df = SlicedWindow(df, ["k"], ["id"]).assign(df).filter(F.col(SLICE) >= 0)
    configure("spark.sql.shuffle.partitions", 8)
    assert largest_share(sliced_df, SLICE) < 0.2


@pytest.mark.parametrize(
    "orphans",
    [
        lambda child_df, parent_df: quality.check_relationships_where(
            child_df, "id", parent_df, "id"
        ),
        lambda child_df, parent_df: operators.join_lookup(
            child_df, parent_df, "id", "left_anti"
        ),
    ],
)
def test_skewed_key_only_rows_are_distributed_without_aqe(
    spark, as_if_huge, configure, orphans
):
    configure("spark.sql.adaptive.enabled", "false")
    child_df = spark.range(200_000, numPartitions=16).select(
        F.least("id", F.lit(10)).alias("id")
    )
    unmatched_df = orphans(child_df, spark.range(10)).withColumn(
        "task", F.spark_partition_id()
    )
    assert unmatched_df.count() == 199_990 and largest_share(unmatched_df, "task") < 0.6


def test_expensive_lookup_is_evaluated_once(spark):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    lookup_df = spark.range(3, numPartitions=1).mapInArrow(count_scans, "id bigint")
    assert (
        operators.join_lookup(spark.range(9), lookup_df, "id").count() == 3
        and scan_count.value == 1
    )
