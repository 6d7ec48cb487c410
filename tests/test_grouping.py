"""Tests that quality checks repartition high-cardinality keys across enough tasks without changing their results."""

import pytest
from pyspark.sql import functions as F

from sparkmart import quality
from tests.compare import assert_rows


@pytest.fixture(autouse=True)
def few_groups_per_task(configure) -> None:
    configure("spark.sparkmart.grouping.groupsPerTask", 100)
    configure("spark.sparkmart.grouping.unprobedBytes", -1)
    configure("spark.sql.adaptive.enabled", False)


def steps(df) -> list[str]:
    """Return the shuffle and aggregation nodes of the physical plan in reverse execution order."""
    tokens = (
        df._jdf.queryExecution().executedPlan().toString().replace("(", " ").split()
    )
    return [token for token in tokens if token in ("Exchange", "HashAggregate")]


def test_high_cardinality_keys_are_repartitioned_before_aggregation(spark):
    df = spark.range(0, 3002, 1, 1).selectExpr(
        "id % 3000 AS v", "if(id % 3000 < 2, NULL, 'a') AS g"
    )
    duplicates_df = quality.check_unique_combination(df, ["g", "v"])
    assert steps(duplicates_df) == ["HashAggregate", "HashAggregate", "Exchange"]
    assert duplicates_df.rdd.getNumPartitions() == 30
    assert_rows(duplicates_df, [(None, 0, 2), (None, 1, 2)])


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    df = spark.range(0, 5000, 1, 4).select(
        F.when(F.col("id") <= 1000, F.col("id") % 1000).alias("v")
    )
    duplicates_df = quality.check_unique_combination(df, (F.col("v") + 1).alias("next"))
    assert steps(duplicates_df) == [
        "HashAggregate",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert duplicates_df.columns == ["next", "row_count"]
    assert_rows(duplicates_df, [(1, 2), (None, 3999)])


def test_keys_repeated_within_partitions_are_partially_aggregated_before_shuffle(spark):
    duplicates_df = quality.check_unique(
        spark.range(0, 3000, 1, 2).selectExpr("id DIV 10 AS v"), "v"
    )
    assert steps(duplicates_df) == ["HashAggregate", "Exchange", "HashAggregate"]
    assert_rows(duplicates_df, [(value, 10) for value in range(300)])


def test_equal_collated_and_map_keys_are_grouped_together(spark):
    df = spark.range(1000).selectExpr(
        "least(id, 500) AS v",
        "collate(if(id = 999, 'A', 'a'), 'UTF8_LCASE') AS text",
        "map('k', 1) AS tags",
    )
    assert_rows(
        quality.check_unique_combination(df, df.columns).select("v", "row_count"),
        [(500, 500)],
    )
    assert_rows(quality.check_unique_combination(df.limit(0), df.columns), [])


def test_check_equality_repartitions_before_aggregation(spark, frame):
    common_df = spark.range(0, 2995, 1, 1).selectExpr(
        "CAST(id AS string) AS g", "id / 2 AS v"
    )
    a_df = frame(
        "g string, v double",
        [(None, None), ("zero", 0.0), ("nan", float("nan")), ("a", 1.0), ("a", 1.0)],
    )
    b_df = frame(
        "g string, v double",
        [(None, None), ("zero", -0.0), ("nan", -float("nan")), ("b", None)],
    )
    diff_df = quality.check_equality(common_df.union(a_df), common_df.union(b_df))
    assert steps(diff_df) == ["HashAggregate", "HashAggregate", "Exchange"]
    assert diff_df.rdd.getNumPartitions() == 30
    assert_rows(diff_df, [("a_minus_b", "a", 1.0), ("b_minus_a", "b", None)])
