"""Point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_list, names_except, not_null, quoted
from sparkmart.operators.sliced_window import RunningAggregate, SlicedWindow


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same join key and ``right_time <= left_time``.

    The right columns are null if there is no match, or if the left key or time is null. Ties on time go to
    the greatest right row, comparing the remaining columns from left to right.

    Both sides are unioned and sorted, and the latest right row is forward-filled. No row pairs are
    materialised, so the cost stays linear even if both sides are skewed on the same key.
    """
    key_names = as_list(on)
    join_keys = [quoted(name) for name in key_names]
    right_columns = [right_time, *names_except(right.columns, [*key_names, right_time])]
    if names_except(right_columns, left.columns) != right_columns:
        raise ValueError(
            "apart from the keys, the two sides must not share column names"
        )

    # Right rows sort first at equal times. Left rows use their partition ID as a tiebreaker, so that
    # even duplicate rows can be split across slices.
    right_rows = right.filter(not_null(*join_keys, quoted(right_time))).select(
        *join_keys,
        F.col(quoted(right_time)).alias("_time"),
        F.lit(-1).alias("_turn"),
        F.struct(*map(quoted, right_columns)).alias("_update"),
    )
    left_rows = left.withColumns(
        {"_time": F.col(quoted(left_time)), "_turn": F.spark_partition_id()}
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)

    window = SlicedWindow(combined, key_names, ["_time", "_turn"])
    matched = window.accumulate(
        window.assign(combined),
        _latest=RunningAggregate("max", F.col("_update"), "earlier"),
    )
    return matched.filter(F.col("_turn") >= 0).select(
        *map(quoted, left.columns),
        *[F.col("_latest")[name].alias(name) for name in right_columns],
    )
