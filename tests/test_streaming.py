"""Test streaming jobs on incrementally arriving files, stopping after each arrival and replaying each micro-batch."""

import itertools
import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sparkmart import streaming
from sparkmart.sources.layouts import PRICE_FEED_SCHEMA
from sparkmart.sources.versioned import VersionedTable
from sparkmart.streaming.append_table import AppendTable
from tests.builders import COMPANIES_SCHEMA, parse_ts, make_company, make_delivery
from tests.compare import assert_rows, rows


def live(feed_id, time, close=1.0, symbol="A", fetched="2025-07-01", volume=1):
    return make_delivery(feed_id, symbol, time, close, fetched, "live", volume)


def simulate_crash_and_replay(job, stream_df) -> None:
    """Crash after a batch is written but before Spark commits it, then restart so the batch is replayed."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream_df)
    del job.apply
    job.catch_up(stream_df)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def run(spark, frame, tmp_path):
    def run_batches(job, *batches):
        landing_dir = str(tmp_path / "landing")
        for batch in batches:
            frame(PRICE_FEED_SCHEMA, batch).coalesce(1).write.parquet(
                landing_dir, mode="append"
            )
            simulate_crash_and_replay(
                job, streaming.read_feed_stream(spark, landing_dir)
            )
        return job.result()

    return run_batches


def test_fact_load_deduplicates_and_quarantines_invalid_rows(spark, frame, path, run):
    valid = make_delivery(1, "A", "2025-06-02", None)
    negative = make_delivery(2, "A", "2025-06-02", -1.0)
    late = make_delivery(0, "A", "1970-01-01 00:00:00.5", 0.0, fetched="2025-01-01")
    job = streaming.FactLoad(
        spark,
        path,
        frame(COMPANIES_SCHEMA, [make_company("A", 1), make_company("A", 2)]),
    )
    facts_df = run(
        job,
        [valid, valid, negative, make_delivery(3, "A", None, 1.0)],
        [valid, negative, late, make_delivery(4, None, "2025-06-02", 1.0)],
    )
    assert_rows(
        facts_df,
        [
            (1, "A", "2025-06-02 00:00:00+00", None),
            (0, "A", "1970-01-01 00:00:00.5+00", 0.0),
        ],
    )
    reasons_df = job.quarantined().select("feed_id", "reason")
    assert_rows(reasons_df, [(2, "negative_price"), (3, "no_time"), (4, "no_company")])


@pytest.mark.parametrize(
    "lost_write", [(AppendTable, "append"), (streaming.HourlyCandles, "merge")]
)
def test_replay_recovers_partially_written_batch(
    spark, frame, path, monkeypatch, lost_write
):
    job = streaming.HourlyCandles(spark, path)
    batch_df = job.prepare(frame(PRICE_FEED_SCHEMA, [live(1, "2025-06-02 10:00")]))
    with monkeypatch.context() as patch:
        patch.setattr(*lost_write, lambda *args: None)
        job.apply(batch_df, 0)
    job.apply(batch_df, 0)
    job.apply(batch_df, 1)
    assert rows(job.result().select("bar_count")) == [(1,)]


def test_latest_prices(spark, path, run):
    latest_df = run(
        streaming.LatestPrices(spark, path),
        [
            live(1, "2025-06-02"),
            live(2, "2025-06-02", symbol="B"),
            live(3, "2025-06-09", None),
        ],
        [
            live(4, "2025-06-02", -4.0),
            live(5, "2025-06-01", 5.0, "B", fetched="2025-07-02"),
        ],
    )
    assert_rows(
        latest_df.select("symbol", "close_price", "feed_id"),
        [("A", -4.0, 4), ("B", 1.0, 2)],
    )


def test_latest_prices_appends_batches_until_compaction(spark, frame, path):
    job = streaming.LatestPrices(spark, path, compact_every=2)
    row_counts = []
    job.retained_batches = 0
    for batch_id, symbols in enumerate(["ABC", "A", "A", "B"]):
        batch = [
            live(batch_id, f"2025-06-0{batch_id + 1}", symbol=symbol)
            for symbol in symbols
        ]
        job.apply(job.prepare(frame(PRICE_FEED_SCHEMA, batch)), batch_id)
        row_counts.append(job.merged_table("prices").read().count())
    assert (
        row_counts == [3, 4, 3, 4] and job.merged_table("prices").unused_folders() == []
    )
    assert_rows(
        job.result().select("symbol", "feed_id"), [("A", 2), ("B", 3), ("C", 0)]
    )


def test_append_table_compaction_preserves_rows(spark, frame, path):
    table = AppendTable(VersionedTable(spark, path, retained_versions=0), fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.append(
            frame(
                "day string, n int", [("x", batch_id), (f"only{batch_id}", batch_id)]
            ),
            F.col("day"),
            batch_id,
        )
    assert [
        partition for partition in table.stored.partitions() if partition[0] == "x"
    ] == ["x.3", "x.4"]
    assert table.read().count() == 10 and table.stored.unused_folders() == []
    assert_rows(
        table.read(["x", "only1"], before_batch=2), [("x", 0), ("x", 1), ("only1", 1)]
    )


def test_each_batch_is_read_once(spark, frame, path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(record_batches):
        read_count.add(1)
        yield from record_batches

    jobs = [
        streaming.HourlyCandles(spark, path),
        streaming.FactLoad(spark, path, frame(COMPANIES_SCHEMA, [make_company("A")])),
    ]
    for job, batch_id in itertools.product(jobs, range(2)):
        batch_df = job.prepare(
            frame(PRICE_FEED_SCHEMA, [live(batch_id, "2025-06-02 10:00")])
        ).coalesce(1)
        job.apply(batch_df.mapInArrow(count_reads, batch_df.schema), batch_id)
    assert read_count.value == 4


def test_late_bars_update_existing_candle(spark, path, run):
    first_bar = live(1, "2025-03-09 02:30", 5.0, volume=None)
    candles_df = run(
        streaming.HourlyCandles(spark, path),
        [
            first_bar,
            live(2, "2025-03-09 03:00", 7.0),
            live(3, "2025-03-10 03:00", 8.0),
            live(9, "2025-03-09 02:01", 0.0),
        ],
        [
            first_bar,
            live(4, "2025-03-09 02:00", 6.0),
            live(5, "2025-03-09 02:30", 4.0, volume=10),
        ],
    )
    assert_rows(
        candles_df,
        [
            ("A", parse_ts("2025-03-09 02:00"), 6.0, 6.0, 4.0, 4.0, 11, 3),
            ("A", parse_ts("2025-03-09 03:00"), 7.0, 7.0, 7.0, 7.0, 1, 1),
            ("A", parse_ts("2025-03-10 03:00"), 8.0, 8.0, 8.0, 8.0, 1, 1),
        ],
    )


def test_late_bar_merges_sessions_across_midnight(spark, path, run):
    times = [
        "2025-06-01 12:00",
        "2025-06-02 23:40",
        "2025-06-03 00:40",
        "2025-06-03 01:10:00.000001",
    ]
    initial_bars = [live(feed_id, time) for feed_id, time in enumerate(times)]
    sessions_df = run(
        streaming.FeedSessions(spark, path),
        initial_bars,
        [make_delivery(8, "A", "2025-06-03 01:00", 1.0)],
        [initial_bars[2], live(9, "2025-06-03 00:10", None)],
    )
    expected = [
        (times[0], times[0], 1),
        (times[1], times[2], 3),
        (times[3], times[3], 1),
    ]
    assert_rows(
        sessions_df,
        [
            ("A", parse_ts(start), parse_ts(end), count)
            for start, end, count in expected
        ],
    )


def test_late_bar_does_not_rewrite_unrelated_session_partitions(spark, frame, path):
    job = streaming.FeedSessions(spark, path)

    def apply_and_list_files(batch_id, *bars):
        job.apply(job.prepare(frame(PRICE_FEED_SCHEMA, bars)), batch_id)
        return set(job.result().inputFiles())

    midnight_bars = [live(8, "2025-06-05 23:45"), live(9, "2025-06-06 00:10")]
    files_v0 = apply_and_list_files(
        0, *[live(day, f"2025-06-0{day} 12:00") for day in (1, 2, 3)], *midnight_bars
    )
    files_v1 = apply_and_list_files(
        1, live(10, "1970-01-01 12:00"), live(11, "2025-06-05 23:20", symbol="B")
    )
    files_v2 = apply_and_list_files(2, live(12, "2025-06-05 23:20"))
    assert files_v0 < files_v1 and [
        name.split("/")[-2] for name in files_v0 - files_v2
    ] == ["part=2025-06-06"]
    assert rows(job.result().filter("bar_count > 1")) == [
        ("A", parse_ts("2025-06-05 23:20"), parse_ts("2025-06-06 00:10"), 3)
    ]


def test_quality_monitor(spark, path, run):
    on_time_bar = live(1, "2025-06-02 09:45", fetched="2025-06-02 10:00")
    metrics_df = run(
        streaming.QualityMonitor(spark, path),
        [on_time_bar, live(2, "2025-06-02 09:45", fetched="2025-06-02 11:00")],
        [on_time_bar, live(3, None, -1.0, fetched="2025-06-01 08:59")],
    )
    assert_rows(
        metrics_df,
        [
            (parse_ts("2025-06-02 10:00"), 2, 0, 0, 0, 0, "pass"),
            (parse_ts("2025-06-02 11:00"), 1, 0, 0, 0, 1, "warn"),
            (parse_ts("2025-06-01 08:00"), 1, 1, 0, 1, 0, "fail"),
        ],
    )


def test_staged_files_load_exactly_once(spark, path, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = streaming.StagedFileLoad(spark, path)
    # Synthetic data: the second file has intentionally malformed lines.
    files = {
        "a.csv": "Date,Open,Close,symbol\n,1,2,É\n,1,2,É\n",
        "b.csv": ",0,0,first\n\n,3,4,B\n,N/A,1,B",
    }
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode("latin-1"))
        simulate_crash_and_replay(
            job, streaming.read_file_stream(spark, str(landing_dir))
        )
    assert_rows(
        job.result(),
        [(None, 1.0, 2.0, "É"), (None, 1.0, 2.0, "É"), (None, 3.0, 4.0, "B")],
    )
    assert_rows(
        job.rejected().select("line_no", "reason"),
        [(2, "wrong_field_count"), (4, "invalid_open_price")],
    )


def test_lines_split_only_on_line_feed_and_rejects_include_file_name(
    spark, path, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic data: a carriage return inside a field, and a malformed line later in the file.
    (landing_dir / "f.csv").write_bytes(
        b'Date,Open,Close,symbol\r\n,1,2,"A\rB"\r\n,3,4,C\nbroken\r\n'
    )
    job = streaming.StagedFileLoad(spark, path)
    job.catch_up(streaming.read_file_stream(spark, str(landing_dir)))
    assert_rows(job.result().select("symbol"), [("A\rB",), ("C",)])
    [reject] = job.rejected().collect()
    assert reject.file_name.endswith("/f.csv") and (
        reject.line_no,
        reject.rejected_line,
    ) == (4, "broken")


def test_large_file_with_old_mtime_is_fully_loaded(spark, path, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = streaming.StagedFileLoad(spark, path)
    for name, age_days in (("new", 0), ("old", 400)):
        file = landing_dir / f"{name}.csv"
        file.write_text("".join(f",{i},1,{name}\n" for i in range(101)))
        mtime = (datetime.now() - timedelta(age_days)).timestamp()
        os.utime(file, (mtime, mtime))
        job.catch_up(streaming.read_file_stream(spark, str(landing_dir)))
    assert_rows(
        job.result().select("open_price", "symbol"),
        itertools.product(range(1, 101), ("new", "old")),
    )


def test_file_listing_avoids_one_task_per_file(spark, path, tmp_path):
    landing_dir, num_files = tmp_path / "landing", 300
    landing_dir.mkdir()
    for i in range(num_files):
        (landing_dir / f"{i}.csv").write_text(f"Date,Open,Close,symbol\n,{i},1,A\n")
    job = streaming.StagedFileLoad(spark, path)
    query = job.start(streaming.read_file_stream(spark, str(landing_dir)))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_files / 2
    assert_rows(job.result().select("open_price"), [(i,) for i in range(num_files)])
