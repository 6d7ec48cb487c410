"""Window functions over groups that are too large for one task.

``Window.partitionBy(keys).orderBy(order_by)`` sends a whole group to one task, or the whole table if there
are no keys. This module range-partitions large groups into slices of roughly equal size, using sampled rows
as boundaries. Windows run within each slice and need little data from other slices: the lag or lead at a
slice's edge is the boundary row, and a running aggregate needs one value from each other slice of the group.

The choice of boundaries only affects partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.columns import quoted
from sparkmart.operators.projections import with_computed_once
from sparkmart.runtime.actions import materialize_as_literal
from sparkmart.runtime.session import MIN_SLICE_ROWS, get_shuffle_partitions

SLICE = "_slice"

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class RunningAggregate:
    """The ``sum``, ``min`` or ``max`` of a value over the group's ``earlier`` or ``later`` rows."""

    function: Literal["sum", "min", "max"]
    value: Column
    rows: Literal["earlier", "later"]

    def of(self, column: str) -> Column:
        return F.call_function(self.function, column)

    def over(
        self, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Reverse the sort order to aggregate following rows; Spark would rescan a shrinking frame for every row.
        window = Window.partitionBy(*partition_by).orderBy(
            *map(F.desc if self.rows == "later" else F.asc, order_by)
        )
        return self.of(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the aggregate within the row's slice with the aggregate across the group's other slices."""
        if self.function == "sum":
            return F.coalesce(within_slice + across_slices, within_slice, across_slices)
        return (
            F.least(within_slice, across_slices)
            if self.function == "min"
            else F.greatest(within_slice, across_slices)
        )


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order_by`` ascending with nulls first.

    The constructor counts ``df`` and scans these columns to pick slice boundaries, a few per shuffle partition.
    Rows that tie on all these columns cannot be split; ``has_large_ties`` indicates whether such rows fill a slice.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        look_ahead: bool = False,
    ):
        self._keys = list(keys)
        self._partition = [*map(quoted, keys), SLICE]
        self._order = [quoted(name) for name in order_by]
        self._look_ahead = look_ahead
        self._point = F.struct(*map(quoted, keys), *self._order)
        self._cuts = self._pick_cuts(df.select(*map(quoted, keys), *self._order))
        boundary_counts_df = self._cuts.select(
            F.size("cuts"), F.size(F.array_distinct("cuts"))
        )
        [(self._cut_count, num_distinct_boundaries)] = boundary_counts_df.collect()
        self.has_large_ties = num_distinct_boundaries < self._cut_count

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column required by ``neighbour`` and ``accumulate``, by binary search on the boundaries."""
        df = df.withColumns({"_point": self._point, SLICE: F.lit(0)})
        sort_key, slice_id = F.col("_point"), F.col(SLICE)
        for power in reversed(range(self._cut_count.bit_length())):
            boundary = self._cut(2**power - 1)
            is_past_boundary = (
                boundary <= sort_key if self._look_ahead else boundary < sort_key
            )
            df = df.withColumn(
                SLICE, F.when(is_past_boundary, slice_id + 2**power).otherwise(slice_id)
            )
        return with_computed_once(df.drop("_point"), SLICE, slice_id)

    def neighbour(self) -> Column:
        """Return the key and order columns of the group's previous row, or its next row with ``look_ahead``.

        The struct is null if there is no such row. Every sort key in the DataFrame passed to the constructor
        must still be present.
        """
        adjacent_key = F.lead(self._point) if self._look_ahead else F.lag(self._point)
        boundary = self._cut(0 if self._look_ahead else -1)
        window = Window.partitionBy(*self._partition).orderBy(*self._order)
        return F.coalesce(
            adjacent_key.over(window),
            F.when(self._same_group(boundary, self._point), boundary),
        )

    def accumulate(
        self, sliced_df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate; it is null where there is nothing to aggregate."""
        values_df = sliced_df.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        within_slice_df = values_df.withColumns(
            {
                name: agg.over(name, self._partition, self._order)
                for name, agg in aggregates.items()
            }
        )
        if not self._cut_count:
            return within_slice_df
        # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
        across_slices_df = F.broadcast(self._across_slices(values_df, aggregates))
        joined_df = within_slice_df.withColumn("_group", self._group(self._point)).join(
            across_slices_df, [SLICE, "_group"], "left"
        )
        combined_columns = [
            agg.combine(F.col(name), F.col(f"_across_{name}")).alias(name)
            for name, agg in aggregates.items()
        ]
        return joined_df.select(*map(quoted, sliced_df.columns), *combined_columns)

    def _across_slices(
        self, values_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute running aggregates over whole slices for each group that contains a boundary."""
        boundary_slices_df = self._cuts.select(
            F.posexplode("cuts").alias("number", "cut")
        ).select(
            F.explode(F.array("number", F.col("number") + 1)).alias(SLICE),
            self._group(F.col("cut")).alias("_group"),
        )
        partial_aggregates_df = (
            values_df.select(
                SLICE, self._group(self._point).alias("_group"), *aggregates
            )
            .filter(
                F.greatest(
                    F.lit(False), *[F.col(name).isNotNull() for name in aggregates]
                )
            )
            .join(F.broadcast(boundary_slices_df), [SLICE, "_group"], "left_semi")
            .unionByName(boundary_slices_df, allowMissingColumns=True)
            .groupBy(SLICE, "_group")
            .agg(*[agg.of(name).alias(name) for name, agg in aggregates.items()])
        )
        running_columns = [
            agg.over(name, ["_group"], [SLICE]).alias(f"_across_{name}")
            for name, agg in aggregates.items()
        ]
        return partial_aggregates_df.select(SLICE, "_group", *running_columns)

    def _pick_cuts(self, sort_keys_df: DataFrame) -> DataFrame:
        """Pick boundaries at regular intervals of a sorted random sample, where one group spans the whole interval."""
        spark = sort_keys_df.sparkSession
        target_slice_rows = sort_keys_df.count() / (
            _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        )
        rows_per_slice = max(
            target_slice_rows, MIN_SLICE_ROWS.value(spark), _SAMPLES_PER_SLICE
        )
        sample_df = sort_keys_df.sample(_SAMPLES_PER_SLICE / rows_per_slice, seed=0)

        def is_boundary(sample: Column, index: Column) -> Column:
            interval_start = F.get("probes", index - _SAMPLES_PER_SLICE + 1)
            return ((index + 1) % _SAMPLES_PER_SLICE == 0) & self._same_group(
                sample, interval_start
            )

        sorted_sample_df = sample_df.agg(
            F.sort_array(F.collect_list(self._point)).alias("probes")
        )
        return materialize_as_literal(
            sorted_sample_df.select(F.filter("probes", is_boundary).alias("cuts"))
        )

    def _cut(self, offset: int) -> Column:
        """Return the boundary ``offset`` positions from the current slice's upper boundary, or null if out of range."""
        return F.get(self._cuts.scalar(), F.col(SLICE) + offset)

    def _group(self, sort_key: Column) -> Column:
        """Extract the group keys from ``sort_key`` as a struct, for null-safe comparison."""
        return F.struct(
            F.lit(0).alias("_any"), *[sort_key[name].alias(name) for name in self._keys]
        )

    def _same_group(self, a: Column, b: Column) -> Column:
        return self._group(a) == self._group(b) if self._keys else F.lit(True)
