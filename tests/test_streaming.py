"""Tests for streaming jobs: crash recovery, restarts and late data. Chat messages are synthetic."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests import helpers
from tests.helpers import assert_matches_reference, crashing, rows_of, run_reference_sql
from ticktrail.queries.live import stream_dedup_statuses, stream_status_counts_hourly
from ticktrail.queries.support import DEFAULT_AS_OF
from ticktrail.schemas import STATUSES
from ticktrail.sources.arrivals import (
    replay,
    replay_downloads,
    stream_export_files,
    stream_parquet,
)
from ticktrail.sources.tables import read_statuses, table_path
from ticktrail.streaming import alerts, tracking
from ticktrail.streaming.ingest import ExportIngest
from ticktrail.streaming.quality import QualityMonitor

FIXED_CLOCK = {"as_of": DEFAULT_AS_OF}


def deliver(job, input_dir, df):
    """Append ``df`` to the job's input, restart the job, and return its result."""
    df.write.parquet(str(input_dir), mode="append")
    job.catch_up(stream_parquet(job.spark, str(input_dir), df.schema))
    return job.read()


def replay_feeds(job, data_dir, batches):
    paths = {feed.name: table_path(data_dir, feed.raw_table) for feed in job.feeds}
    return [
        replay(
            job.spark,
            feed,
            paths[feed.name],
            batches,
            f"{job.folder}/replayed_{feed.name}",
        )
        for feed in job.feeds
    ]


def assert_each_event_once(events, data_dir):
    _, rows = run_reference_sql("dated_statuses", data_dir)
    source_events = {
        (key, status, time, id_, uuid) for id_, status, time, uuid, key, *_ in rows
    }
    actual = rows_of(events)
    assert source_events.issuperset(actual)
    assert sorted(row[:3] for row in actual) == sorted(
        {event[:3] for event in source_events}
    )
    return len(rows)


@pytest.mark.parametrize(
    ("name", "job_type", "options", "log", "stored"),
    [
        ("stream_status_flat", tracking.LiveStatusTable, {}, "table", True),
        ("stream_message_tracking", tracking.MessageTracker, {}, "table", False),
        (
            "stream_status_counts_hourly",
            tracking.HourlyStatusCounts,
            FIXED_CLOCK,
            "table",
            True,
        ),
        (
            "stream_undelivered_alerts",
            alerts.UndeliveredAlerts,
            FIXED_CLOCK,
            "table",
            False,
        ),
        ("stream_duplicate_alerts", alerts.DuplicateAlerts, {}, "alerts", False),
        ("stream_quality_report", QualityMonitor, {}, "reports", True),
    ],
)
def test_job_resumes_after_crash(
    spark, odd_data, tmp_path, name, job_type, options, log, stored
):
    job = job_type(spark, str(tmp_path), **options)
    streams = replay_feeds(job, odd_data, batches=4)
    with crashing(getattr(job, log), "commit", on_call=2, after=stored):
        job.catch_up(*streams)

    restarted = job_type(spark, str(tmp_path), **options)
    restarted.catch_up(*streams)
    assert len(getattr(restarted, log).labels()) == 4
    assert_matches_reference(restarted.read(), name, odd_data)


def test_replay_lists_files_lazily_with_capped_parallelism(spark, tmp_path):
    session = spark.newSession()
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    downloads = session.range(max_tasks + 40).selectExpr(
        "id export_id", "'statuses' tab", "'a' body"
    )
    with helpers.recorded_stages(spark) as setup_stages:
        files = replay_downloads(downloads, 1, f"{tmp_path}/inbox")
    assert not [
        stage
        for stage in setup_stages
        if "Listing leaf files" in str(stage.description())
    ]

    with helpers.recorded_stages(spark) as query_stages:
        writer = files.writeStream.format("noop").trigger(availableNow=True)
        query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
        query.awaitTermination()
    listing_stages = [
        stage
        for stage in query_stages
        if "Listing leaf files" in str(stage.description())
    ]
    assert {stage.numTasks() for stage in listing_stages} == {max_tasks}
    assert sum(batch.numInputRows for batch in query.recentProgress) == max_tasks + 40


@pytest.mark.parametrize("data", ["sample_data", "empty_data"])
def test_deduplication_emits_each_event_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_each_event_once(stream_dedup_statuses(spark, data_dir), data_dir)


@pytest.mark.parametrize("stored", [False, True])
def test_deduplication_resumes_after_crash(spark, odd_data, tmp_path, stored):
    statuses = read_statuses(spark, odd_data)
    job = tracking.StatusDeduplicator(spark, str(tmp_path))
    (stream,) = replay_feeds(job, odd_data, batches=3)
    with crashing(job.events, "commit", on_call=2, after=stored):
        job.catch_up(stream)
    job.catch_up(stream)
    valid_count = assert_each_event_once(job.read(), odd_data)
    assert valid_count + job.quarantine.read().count() == statuses.count()


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_is_idempotent(spark, odd_data, tmp_path, files):
    data_dir = str(tmp_path)
    job_dir = str(tmp_path / "job")
    statuses = read_statuses(spark, odd_data).repartition(files)
    statuses.write.parquet(table_path(data_dir, STATUSES.raw_table))
    for _ in range(2):
        counts = stream_status_counts_hourly(spark, data_dir, job_dir)
        assert_matches_reference(counts, "stream_status_counts_hourly", odd_data)


def test_quality_report_reads_only_previous_report(spark, odd_data, tmp_path):
    job = QualityMonitor(spark, str(tmp_path))
    with mock.patch.object(job.reports, "_scan", wraps=job.reports._scan) as scan:
        job.catch_up(*replay_feeds(job, odd_data, batches=5), state_partitions=3)
    assert [len(call.args[0]) for call in scan.call_args_list] == [1] * 4
    assert len(list(tmp_path.glob("checkpoints/tallies/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_matches_reference(job.read(), "stream_quality_report", odd_data)


def test_future_dated_event_is_counted_once_its_hour_begins(spark, tmp_path):
    job = tracking.HourlyStatusCounts(spark, f"{tmp_path}/job")
    tomorrow = datetime.now() + timedelta(1)
    event = helpers.statuses(
        spark, "status timestamp", [("sent", tomorrow.isoformat())]
    )
    assert deliver(job, tmp_path / "inbox", event).count() == 0
    job.as_of = tomorrow
    assert rows_of(job.read(), "sent") == [(1,)]


def test_on_time_message_is_not_stored_in_alerts_table(spark, tmp_path):
    job = alerts.UndeliveredAlerts(spark, f"{tmp_path}/job")
    events = [("fast", "sent"), ("fast", "read"), ("slow", "sent")]
    rows = [(*event, "2024-12-01") for event in events]
    deliver(
        job,
        tmp_path / "inbox",
        helpers.statuses(spark, "message_uuid status timestamp", rows),
    )
    assert rows_of(job.table.read(), "message_uuid") == [("slow",)]


def test_late_message_merges_two_bursts(spark, tmp_path):
    job = alerts.DuplicateAlerts(spark, str(tmp_path / "job"))

    def send(*send_times):
        rows = [
            (1, "outbound", "user", "hello", f"2024-12-01 {time}")
            for time in send_times
        ]
        messages = helpers.messages(
            spark, "id direction masked_addressees content inserted_at", rows
        )
        bursts = rows_of(deliver(job, tmp_path / "inbox", messages))
        return [
            (f"{start:%M:%S}", f"{end:%M:%S}", count)
            for *_, start, end, count in bursts
        ]

    assert send("10:00:00", "10:02:30") == []
    assert send("10:00:30", "10:02:30") == [
        ("00:00", "00:30", 2),
        ("02:30", "02:30", 2),
    ]
    assert send("10:01:30") == [("00:00", "02:30", 5)]


def test_alert_fires_at_deadline_and_clears_on_late_arriving_delivery_event(
    spark, tmp_path
):
    before_deadline = datetime(2024, 12, 1, 10, 59)
    job = alerts.UndeliveredAlerts(spark, str(tmp_path / "job"), as_of=before_deadline)

    def ingest_status(status, time):
        df = helpers.statuses(
            spark, "message_uuid status timestamp", [("m", status, time)]
        )
        return deliver(job, tmp_path / "inbox", df).count()

    assert ingest_status("sent", "2024-12-01 10:00:00") == 0
    job.as_of = datetime(2024, 12, 1, 11)
    assert job.read().count() == 1
    assert ingest_status("read", "2024-12-01 11:00:01") == 1
    assert ingest_status("delivered", "2024-12-01 11:00:00") == 0


def test_new_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = ExportIngest(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    for export_id, mtime in ((1, 1_700_000_000), (2, 1_000_000_000)):
        file = input_dir / f"statuses_{export_id}.csv"
        file.write_text(",".join(STATUSES.columns) + "\n1,sent,soon,s,m")
        os.utime(file, (mtime, mtime))
        job.catch_up(stream_export_files(spark, str(input_dir)))
    assert rows_of(job.read(), "export_id", "landed") == [(1, 1), (2, 1)]


def test_invalid_files_are_reported_including_empty_files(spark, tmp_path):
    input_dir = tmp_path / "in box"
    job = ExportIngest(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    header = ",".join(STATUSES.columns)
    record = '\n1,"two\nlines",soon,s,m'
    (input_dir / "statuses_1.csv").write_text(header + record)
    (input_dir / "statuses_2.csv").write_text(header + record * 500 + "\n2,sent")
    (input_dir / "messages_3.csv").write_text(header + record * 500)
    for empty_file in ("messages_4.csv", "statuses_5.csv"):
        (input_dir / empty_file).touch()
        job.catch_up(stream_export_files(spark, str(input_dir)))
    assert rows_of(job.read()) == [(1, "statuses", 1, 0), (2, "statuses", 500, 1)]
    assert rows_of(job.unusable.read(), "export_id") == [(3,), (4,), (5,)]


def test_running_job_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    event = helpers.statuses(
        spark, "status timestamp", [("sent", "2024-12-01 10:00:00")]
    )
    job = tracking.HourlyStatusCounts(spark, str(tmp_path / "job"))
    stream = stream_parquet(spark, str(input_dir), STATUSES.schema)
    (query,) = job.start(stream, every=timedelta(milliseconds=200))
    try:
        for sent_count in (1, 2):
            event.write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
            assert rows_of(job.read(), "sent") == [(sent_count,)]
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
