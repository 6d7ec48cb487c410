import os

import pytest
from pyspark.sql import functions as F

from sparkmart.plans.progress import Progress
from sparkmart.runtime.actions import run_concurrently
from sparkmart.runtime.files import HadoopPath
from sparkmart.runtime.scratch import Scratch, spill
from sparkmart.sources import catalog
from sparkmart.sources.versioned import VersionedTable
from sparkmart.sources.warehouse import TableWriteError, Warehouse
from tests.compare import assert_rows, rows

PARTITIONED_SCHEMA = "p string, n int"


def test_spill_writes_to_checkpoint_dir(spark, frame):
    spilled_df = spill(frame("n int", [1]))
    assert rows(spilled_df) == [(1,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in spilled_df.inputFiles()
    )


def test_scratch_space_deletes_spills_unless_retained(spark, frame):
    def spill_exists(spilled_df):
        return HadoopPath(spark, spilled_df.inputFiles()[0]).exists()

    with Scratch() as scratch:
        first_df = scratch.spill(frame("n int", [1]))
        retained_df = scratch.keep(scratch.spill(frame("n int", [2])))
        second_df = scratch.replace(first_df, first_df.union(retained_df))
        assert not spill_exists(first_df) and spill_exists(second_df)
    assert not spill_exists(second_df) and rows(retained_df) == [(2,)]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_replace_overwrites_data_and_schema(frame, warehouse):
    warehouse.replace("t", frame("a int", [1, 2]))
    assert rows(warehouse.replace("t", frame("b string", ["x"]))) == [("x",)]
    with pytest.raises(ValueError):
        warehouse.replace("../t", frame("a int", []))


def test_failed_write_preserves_data_and_leaves_no_orphan_files(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    failing_df = spark.range(1_000, numPartitions=4).selectExpr(
        "1 div (id - 999) AS id"
    )
    with pytest.raises(TableWriteError, match="DIVIDE_BY_ZERO") as exc_info:
        warehouse.replace("t", failing_df)
    with pytest.raises(TableWriteError):
        warehouse.replace_routed(failing_df, F.lit("t"), {"t": ["id"]})
    new_warehouse = Warehouse(spark, f"{warehouse.namespace}_new", warehouse.location)
    assert (
        rows(spark.table(f"{warehouse.namespace}.t"))
        == rows(new_warehouse.table("t"))
        == [(0,)]
    )
    assert exc_info.value.tables == ["t"] and warehouse.unused_folders() == []


def test_readers_keep_snapshot_and_catalog_tracks_latest_version(
    spark, frame, warehouse
):
    snapshot_df = warehouse.replace("t", frame("n int", [1]))
    other = Warehouse(spark, "other", warehouse.location)
    assert (
        rows(other.table("t"))
        == rows(spark.table(f"{warehouse.namespace}.t"))
        == [(1,)]
    )
    warehouse.replace("t", snapshot_df.withColumn("n", F.col("n") + 1))
    assert rows(snapshot_df) == [(1,)] and len(warehouse.unused_folders()) == 1
    assert (
        rows(other.table("t"))
        == rows(spark.table(f"{warehouse.namespace}.t"))
        == [(2,)]
    )


def test_table_resolves_without_catalog_entry(frame, warehouse, tmp_path):
    warehouse.replace("t", frame("a int", [1]))
    combined_df = frame("name string, a int, b int", [("x", 1, 2), ("y", 3, 4)])
    warehouse.replace_routed(combined_df, F.col("name"), {"x": ["a"], "y": ["b"]})
    new_warehouse = Warehouse(
        warehouse.spark,
        f"{warehouse.namespace}_new",
        os.path.relpath(tmp_path / "warehouse"),
    )
    assert [rows(table) for table in new_warehouse.tables("t", "x", "y").values()] == [
        [(1,)],
        [(1,)],
        [(4,)],
    ]


def test_scans_find_tables_by_pattern_and_prefix(spark, frame, warehouse):
    shards_df = frame(
        "shard string", ["day_01", "day_02", "day_03", "dayx04", "day_100", "night_01"]
    )
    catalog.write_shards(warehouse, shards_df, F.col("shard"))
    warehouse.replace("day_05", frame("extra int", [5]))
    shards_df.createOrReplaceTempView("day_99")

    matched_df = catalog.scan_by_pattern(
        spark, warehouse.namespace.upper()[:-1] + "%", "Day___", exclude="%02"
    )
    expected = [(name, name, None) for name in ("day_01", "day_03", "dayx04")] + [
        ("day_05", None, 5)
    ]
    assert_rows(
        matched_df,
        [(f"{warehouse.namespace}.{name}", *values) for name, *values in expected],
    )
    assert rows(catalog.scan_by_prefix(spark, warehouse.namespace, "NI")) == [
        ("night_01", "night_01")
    ]
    with pytest.raises(LookupError):
        catalog.scan_by_prefix(spark, warehouse.namespace, "dawn")
    with pytest.raises(LookupError):
        catalog.scan_by_pattern(spark, "no such namespace", "%")


def test_stored_column_values_uses_default_only_for_missing_table(
    spark, frame, warehouse
):
    table_name = f"{warehouse.namespace}.t"
    assert rows(catalog.stored_column_values(spark, table_name, "v", ["a", "b"])) == [
        ("a", None),
        ("b", None),
    ]
    with pytest.raises(LookupError):
        catalog.stored_column_values(spark, table_name, "v")
    warehouse.replace("t", frame("v string", ["x"]))
    assert rows(catalog.stored_column_values(spark, table_name, "v", ["a"])) == [
        ("x", 1)
    ]


@pytest.fixture
def table(spark, frame, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(
        [], frame(PARTITIONED_SCHEMA, [("a", 1), ("b", 2), ("c", 3)]), F.col("p")
    )
    return versioned_table


def test_replace_overwrites_drops_and_adds_partitions(frame, table):
    snapshot_df = table.read()
    table.replace(
        ["a", "b"], frame(PARTITIONED_SCHEMA, [("a", 4), ("d", 5)]), F.col("p")
    )
    assert_rows(table.read(), [("a", 4), ("c", 3), ("d", 5)])
    assert table.partitions() == ["a", "c", "d"]
    assert rows(table.read(["b"])) == []
    assert_rows(snapshot_df, [("a", 1), ("b", 2), ("c", 3)])
    assert [folder.rpartition("=")[2] for folder in table.unused_folders()] == [
        "a",
        "b",
    ]


def test_failed_replace_leaves_table_unchanged(frame, table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            table.partitions(),
            table.read().withColumn("n", 1 / (F.col("n") - 3)),
            F.col("p"),
        )
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(["a"], frame(PARTITIONED_SCHEMA, [("b", 9)]), F.col("p"))
    assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_writer_deletes_only_its_own_expired_versions(spark, table, tmp_path):
    [existing_file], writer = table.read(["a"]).inputFiles(), VersionedTable(
        spark, str(tmp_path), retained_versions=1
    )
    for _ in range(4):
        previous_df = writer.read(["a"])
        writer.replace(["a"], previous_df.withColumn("n", F.col("n") + 1), F.col("p"))
    assert (rows(previous_df), rows(writer.read(["a"]))) == ([("a", 4)], [("a", 5)])
    assert (
        len(writer.unused_folders()) == 2 and HadoopPath(spark, existing_file).exists()
    )


def test_replace_skips_already_committed_batches(table):
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.replace(
            ["a"],
            table.read(["a"]).withColumn("n", F.col("n") * 2),
            F.col("p"),
            batch_id,
        )
    assert rows(table.read(["a"])) == [("a", 16)]


def test_read_raises_for_uninitialized_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_resume_reruns_only_unfinished_steps(spark, tmp_path):
    executed = []
    steps = {
        "first": lambda: executed.append("first"),
        "second": lambda: executed.append("second"),
    }
    Progress(spark, str(tmp_path), "job", resume=True).run(steps)
    with pytest.raises(ZeroDivisionError):
        Progress(spark, str(tmp_path), "job").run({**steps, "second": lambda: 1 / 0})
    Progress(spark, str(tmp_path), "job", resume=True).run(steps)
    assert sorted(executed[:2]) == executed[2:] == ["first", "second"]


def test_completed_run_is_not_resumed(spark, tmp_path):
    tracker = Progress(spark, str(tmp_path), "job")
    tracker.finish("step")
    tracker.complete()
    assert not Progress(spark, str(tmp_path), "job", resume=True).is_finished("step")


def test_progress_resets_when_job_changes(spark, tmp_path):
    for job_name in ("load", "build", "load"):
        tracker = Progress(spark, str(tmp_path), job_name, resume=True)
        assert not tracker.is_finished("step")
        tracker.finish("step")
