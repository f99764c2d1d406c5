"""Queries that backfill the streaming jobs in several micro-batches.

Given a previous run's ``folder``, a job resumes and processes the rows added since that run.
The number of state partitions is ``spark.sql.shuffle.partitions`` if set, and eight otherwise.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticktrail.queries.support import DEFAULT_AS_OF
from ticktrail.schemas import Feed
from ticktrail.session import run_concurrently
from ticktrail.sources.arrivals import replay, replay_downloads
from ticktrail.sources.tables import read_table, table_path
from ticktrail.streaming import alerts, tracking
from ticktrail.streaming.ingest import ExportIngest
from ticktrail.streaming.job import StreamJob
from ticktrail.streaming.quality import QualityMonitor
from ticktrail.workspace import new_folder_path

_BATCHES = 3
_STATE_PARTITIONS = 8


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    def replay_feed(feed: Feed) -> DataFrame:
        path = table_path(data_dir, feed.raw_table)
        return replay(
            job.spark, feed, path, _BATCHES, f"{job.folder}/replayed_{feed.name}"
        )

    streams = run_concurrently(
        job.spark, [partial(replay_feed, feed) for feed in job.feeds]
    )
    num_partitions = (
        job.spark.conf.get("spark.sql.shuffle.partitions", None) or _STATE_PARTITIONS
    )
    job.catch_up(*streams, state_partitions=int(num_partitions))
    return job.read()


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest incoming exports exactly once and count landed and quarantined records per file."""
    job = ExportIngest(spark, folder or new_folder_path(spark, "ingest"))
    downloads = read_table(spark, data_dir, "sheet_exports")
    job.catch_up(replay_downloads(downloads, _BATCHES, f"{job.folder}/inbox"))
    return job.read()


def stream_status_flat(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the wide status table as status files arrive."""
    folder = folder or new_folder_path(spark, "status-table")
    return _backfill(tracking.LiveStatusTable(spark, folder), data_dir)


def stream_message_tracking(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each message's current status, regardless of arrival order across the two streams."""
    folder = folder or new_folder_path(spark, "tracking")
    return _backfill(tracking.MessageTracker(spark, folder), data_dir)


def stream_dedup_statuses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate status events, no matter how often or how late they are redelivered."""
    folder = folder or new_folder_path(spark, "events")
    return _backfill(tracking.StatusDeduplicator(spark, folder), data_dir)


def stream_status_counts_hourly(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count events by status and event-time hour, updating the counts as late data arrives."""
    folder = folder or new_folder_path(spark, "hourly-counts")
    return _backfill(tracking.HourlyStatusCounts(spark, folder, as_of), data_dir)


def stream_duplicate_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on bursts in which a user received the same text again within a minute."""
    folder = folder or new_folder_path(spark, "duplicate-alerts")
    return _backfill(alerts.DuplicateAlerts(spark, folder), data_dir)


def stream_undelivered_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Alert on messages that were not delivered within an hour of being sent."""
    folder = folder or new_folder_path(spark, "undelivered-alerts")
    return _backfill(alerts.UndeliveredAlerts(spark, folder, as_of=as_of), data_dir)


def stream_quality_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the data quality counters and score from both feeds."""
    return _backfill(
        QualityMonitor(spark, folder or new_folder_path(spark, "quality")), data_dir
    )
