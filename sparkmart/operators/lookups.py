"""Joins between a large, possibly skewed table and a lookup table of unknown size."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from sparkmart.functions.columns import as_list, quoted
from sparkmart.runtime.actions import materialize_as_literal
from sparkmart.runtime.scratch import Scratch
from sparkmart.runtime.session import (
    BROADCAST_BYTES,
    ROWS_PER_SALT,
    get_shuffle_partitions,
)

_SAMPLES_PER_SALT = 256
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = (
    StringType,
    BinaryType,
    VariantType,
    ArrayType,
    MapType,
    StructType,
)
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Join|Window|MapIn)", re.MULTILINE
)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast: bool | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Perform a skew-aware ``inner``, ``left``, ``left_semi`` or ``left_anti`` join to a lookup table.

    The lookup's size is estimated first. A small lookup is broadcast, which avoids shuffling ``df``;
    otherwise the join is salted. An expensive lookup is materialized during the size check, in ``scratch``
    if given, so that it is computed only once. To join the same lookup several times without repeating the
    size check, pass the result of ``fits_broadcast`` as ``broadcast``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    if broadcast is None and _EXPENSIVE_OPERATOR_PATTERN.search(
        lookup_df._jdf.queryExecution().optimizedPlan().toString()
    ):
        observation = Observation()
        lookup_df = (scratch or Scratch()).spill(
            lookup_df.observe(
                observation, _within_broadcast_threshold(lookup_df).alias("small")
            )
        )
        broadcast = observation.get["small"]
    elif broadcast is None:
        broadcast = fits_broadcast(lookup_df)
    if broadcast:
        return df.join(F.broadcast(lookup_df), as_list(on), how)
    return _salted_join(df, lookup_df, as_list(on), how)


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size is within the broadcast threshold."""
    [(is_small,)] = lookup_df.agg(_within_broadcast_threshold(lookup_df)).collect()
    return is_small


def _within_broadcast_threshold(lookup_df: DataFrame) -> Column:
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(lookup_df.columns)).cast(
        "bigint"
    )
    for field in lookup_df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(F.col(quoted(field.name)).cast("string")), F.lit(0)
            )
    return F.zeroifnull(F.sum(row_bytes)) <= BROADCAST_BYTES.value(
        lookup_df.sparkSession
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join by salting each hot key's rows and replicating its lookup rows for every salt value.

    The salt is a hash of the row and its input partition ID. This distributes even rows that contain only
    the join key, and keeps the partitioning deterministic across task retries.
    """
    join_key = F.struct(*map(quoted, on))
    hot_keys_df = F.broadcast(_find_hot_keys(df, join_key))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            hot_keys_df, join_key == F.col("_hot_key"), "left"
        ).fillna(1, "_salts")
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    hashable_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salted_df = with_salt(
        df,
        F.pmod(
            F.xxhash64(F.spark_partition_id(), join_key, *hashable_columns),
            F.col("_salts"),
        ),
    )
    replicated_lookup_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, join_key: Column) -> DataFrame:
    """Return the hot keys and the number of salts for each.

    The result is capped at one key per shuffle partition, since no further key can exceed the average
    partition size. Row counts are estimated from a random sample, which only affects partitioning.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    rows_per_salt = ROWS_PER_SALT.value(spark)
    samples_per_salt = min(_SAMPLES_PER_SALT, rows_per_salt)
    sample_df = df.select(join_key.alias("_hot_key")).sample(
        samples_per_salt / rows_per_salt, seed=0
    )
    counts_df = (
        sample_df.groupBy("_hot_key").count().filter(F.col("count") > samples_per_salt)
    )
    num_salts = F.least(
        F.ceil(F.col("count") / samples_per_salt), F.lit(num_partitions)
    )
    return materialize_as_literal(
        counts_df.orderBy(F.desc("count"))
        .limit(num_partitions)
        .select("_hot_key", num_salts.alias("_salts"))
    )
