"""A slowly changing dimension (SCD Type 2) that tracks the validity period of each company profile.

Unchanged snapshots are also stored, because a late-arriving snapshot can turn one of them into the start
of a version. Rows are partitioned by the month in which their version ended, so a merge rewrites only
the versions that the incoming snapshots can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.times import period_label
from sparkmart.operators.ranking import deduplicate
from sparkmart.operators.sliced_window import RunningAggregate, SlicedWindow
from sparkmart.runtime.scratch import spill
from sparkmart.sources.profiles import parse_responses
from sparkmart.sources.versioned import VersionedTable

TRACKED_COLUMNS = ("short_name", "zip", "industry", "enterprise_value")

_CURRENT_PARTITION = "current"


def with_arrival_times(
    profile_feed: DataFrame, profile_arrivals: DataFrame
) -> DataFrame:
    """Return one row per snapshot and ``arrived_at``, defaulting to ``fetched_at`` if no arrival was recorded."""
    joined = profile_feed.join(
        profile_arrivals.select("profile_id", "arrived_at").distinct(),
        "profile_id",
        "left",
    )
    return joined.withColumn("arrived_at", F.coalesce("arrived_at", "fetched_at"))


def merge_profile_snapshots(table: VersionedTable, profile_feed: DataFrame) -> None:
    """Merge snapshots, including late arrivals, into the history. The result is independent of batching."""
    snapshots = parse_responses(profile_feed, TRACKED_COLUMNS).select(
        "symbol",
        "fetched_at",
        "profile_id",
        *TRACKED_COLUMNS,
        F.lit(None).cast("int").alias("version_no"),
    )
    affected_partitions = _find_affected_partitions(table, profile_feed)
    if affected_partitions:
        snapshots = snapshots.unionByName(
            table.read(affected_partitions).select(*snapshots.columns)
        )
    newest_first = [F.desc("profile_id"), F.desc_nulls_last("version_no")]
    versioned = _assign_versions(
        spill(deduplicate(snapshots, ["symbol", "fetched_at"], newest_first))
    )
    table.replace(
        affected_partitions,
        versioned,
        F.coalesce(period_label("valid_to", "month"), F.lit(_CURRENT_PARTITION)),
    )


def read_history(table: VersionedTable) -> DataFrame:
    """Return one row per version. ``valid_to`` is the next version's ``valid_from``, or null for the current one."""
    versions = table.read().filter("opens_version")
    return versions.select(
        "symbol",
        "version_no",
        *TRACKED_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def _find_affected_partitions(
    table: VersionedTable, profile_feed: DataFrame
) -> list[str]:
    """Return the partitions whose versions had not ended before the month of the earliest incoming snapshot."""
    partitions = table.partitions()
    if not partitions:
        return []
    [(earliest_month,)] = profile_feed.agg(
        period_label(F.min("fetched_at"), "month")
    ).collect()
    return [
        label
        for label in partitions
        if earliest_month is not None
        and (label == _CURRENT_PARTITION or label >= earliest_month)
    ]


def _assign_versions(snapshots: DataFrame) -> DataFrame:
    """Flag snapshots that differ from the previous one, and assign ``version_no`` and ``valid_to`` to every row.

    A symbol's first snapshot keeps its stored version number, which accounts for the older versions.
    """
    window = SlicedWindow(snapshots, ["symbol"], ["fetched_at", *TRACKED_COLUMNS])
    previous = F.col("previous")
    has_changed = F.struct(
        *[previous[name].alias(name) for name in TRACKED_COLUMNS]
    ) != F.struct(*TRACKED_COLUMNS)
    increment = F.when(previous.isNull(), F.coalesce("version_no", F.lit(1))).otherwise(
        has_changed.cast("int")
    )
    with_increments = (
        window.assign(snapshots)
        .withColumn("previous", window.neighbour())
        .withColumn("step", increment)
    )
    opens_version = F.col("step") > 0
    accumulated = window.accumulate(
        with_increments,
        earlier_steps=RunningAggregate("sum", F.col("step"), "earlier"),
        valid_to=RunningAggregate(
            "min", F.when(opens_version, F.col("fetched_at")), "later"
        ),
    )
    version_no = F.coalesce("earlier_steps", F.lit(0)) + F.col("step")
    return accumulated.select(
        "symbol",
        "fetched_at",
        "profile_id",
        *TRACKED_COLUMNS,
        version_no.cast("int").alias("version_no"),
        opens_version.alias("opens_version"),
        "valid_to",
    )
