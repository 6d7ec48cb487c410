"""Aggregation by high-cardinality keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName
from sparkmart.runtime.session import (
    GROUPS_PER_TASK,
    SKIP_PROBE_BYTES,
    get_shuffle_partitions,
)

_SAMPLES_PER_TASK = 256
_MIN_REDUCTION_FACTOR = 4
# Maps are not hashable, and strings that are equal under a collation can have different hashes.
_UNHASHABLE_TYPE_PATTERN = re.compile("map<| collate ")


class _SkewEstimate(NamedTuple):
    """Hashes of the hot keys, whose row counts exceed the per-task limit, and estimated counts for all other keys.

    ``partial_groups`` counts a group once for each input partition that it occurs in.
    """

    hot_keys: list[int]
    rows: int
    groups: int
    partial_groups: int


def aggregate_by(
    df: DataFrame, keys: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` while limiting per-task memory use.

    Spark partially aggregates each input partition before the shuffle. With unique keys, this holds the whole
    partition in memory without reducing it, so large inputs are eagerly sampled first. If keys rarely repeat,
    rows are repartitioned before aggregation, with the partition count based on the estimated number of groups.
    Hot keys are still partially aggregated before the shuffle.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    spark = df.sparkSession
    hashable_keys = [
        key
        for key, (_, dtype) in zip(keys, df.select(*keys).dtypes)
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    if not hashable_keys or df.isStreaming or _is_small(df):
        return aggregate(df)
    key_hash = F.xxhash64(*hashable_keys)
    groups_per_task = GROUPS_PER_TASK.value(spark)
    estimate = _estimate_skew(df, key_hash, groups_per_task)
    if (
        estimate.groups <= groups_per_task
        or estimate.partial_groups * _MIN_REDUCTION_FACTOR <= estimate.rows
    ):
        return aggregate(df)
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(estimate.groups / groups_per_task)
    )
    if not estimate.hot_keys:
        return aggregate(df.repartition(num_partitions, *keys))
    is_hot = key_hash.isin(estimate.hot_keys)
    return aggregate(df.filter(~is_hot).repartition(num_partitions, *keys)).union(
        aggregate(df.filter(is_hot))
    )


def _is_small(df: DataFrame) -> bool:
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SKIP_PROBE_BYTES.value(df.sparkSession)
    )


def _estimate_skew(
    df: DataFrame, key_hash: Column, groups_per_task: int
) -> _SkewEstimate:
    """Estimate skew in one scan by sampling rows and keys at the same rate. The estimate only affects partitioning."""
    sample_interval = math.ceil(groups_per_task / _SAMPLES_PER_TASK)
    is_key_sampled = F.col("key") % sample_interval == 0
    is_hot = F.col("rows") * sample_interval > groups_per_task

    def estimate_total(condition: Column, value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition & ~is_hot, value))) * sample_interval

    [estimate] = (
        df.select(
            key_hash.alias("key"),
            F.spark_partition_id().alias("part"),
            (F.rand(0) * sample_interval < 1).alias("drawn"),
        )
        .filter(F.col("drawn") | is_key_sampled)
        .groupBy("key")
        .agg(F.count_if("drawn").alias("rows"), F.count_distinct("part").alias("parts"))
        .agg(
            F.collect_list(F.when(is_hot, F.col("key"))),
            estimate_total(F.lit(True), F.col("rows")),
            estimate_total(is_key_sampled, F.lit(1)),
            estimate_total(is_key_sampled, F.col("parts")),
        )
        .collect()
    )
    return _SkewEstimate(*estimate)
