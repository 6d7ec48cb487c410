"""Top-N rows per group and deduplication.

Spark applies a limit on ``row_number`` in every input task before the shuffle, so each task emits at most
``limit`` rows per group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrSql, as_columns, as_sort_keys

Columns = ColumnOrSql | Iterable[ColumnOrSql]


def top_per_group(
    df: DataFrame,
    partition_by: Columns,
    order_by: Columns,
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``."""
    window = Window.partitionBy(*as_columns(partition_by)).orderBy(
        *as_sort_keys(order_by)
    )
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= limit
    )


def deduplicate(df: DataFrame, partition_by: Columns, order_by: Columns) -> DataFrame:
    """Keep the first row for each key. Null is treated as a regular key value; ties are broken arbitrarily.

    ``partition_by`` and ``order_by`` accept SQL expressions, such as ``"user_id, cast(seen_at as date)"``
    and ``"version desc"``.
    """
    return top_per_group(df, partition_by, order_by, 1, "_position").drop("_position")
