"""Streaming views of the status log."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.functions.times import timestamp_literal, parse_time, time_bucket_start
from ticktrail.operators.clean import (
    all_not_null,
    dated_statuses,
    known_statuses,
    passes_cleaning,
    filter_parseable_times,
)
from ticktrail.operators.joins import union_by_name
from ticktrail.operators.status import count_per_status, flatten_raw
from ticktrail.schemas import KNOWN_STATUSES, MESSAGES, STATUSES
from ticktrail.sinks.commit_log import AppendLog, KeyedLog
from ticktrail.streaming.job import StreamQuerySpec, StreamJob, commit_batch


class LiveStatusTable(StreamJob):
    """Maintain the wide per-message status table, matching a batch run over the same rows."""

    feeds = (STATUSES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedLog(spark, f"{folder}/message_status_flat", ["message_uuid"])

    def flows(self, statuses: DataFrame) -> dict[str, StreamQuerySpec]:
        return {
            "status_table": StreamQuerySpec(
                flatten_raw(statuses), partial(commit_batch, self.table)
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()


class MessageTracker(StreamJob):
    """Track each message's current status, whether the message or its statuses arrive first.

    The two streams are unioned and aggregated by UUID. A stream-stream join would buffer every row
    from both sides and put all statuses of a broadcast message in a single task.
    """

    feeds = (MESSAGES, STATUSES)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedLog(spark, f"{folder}/tracked_messages", ["message_uuid"])

    def flows(
        self, messages: DataFrame, statuses: DataFrame
    ) -> dict[str, StreamQuerySpec]:
        message_ids = messages.filter(
            passes_cleaning() & all_not_null("uuid")
        ).selectExpr("uuid AS message_uuid", "id AS message_id")
        events = dated_statuses(known_statuses(statuses)).select(
            "message_uuid", F.struct("timestamp", "id", "status").alias("event")
        )
        latest_event = F.max("event")
        per_message = union_by_name([message_ids, events]).groupBy("message_uuid")
        tracked = per_message.agg(
            F.max("message_id").alias("message_id"),
            latest_event["status"].alias("current_status"),
            latest_event["timestamp"].alias("status_time"),
            F.count("event").alias("status_events"),
        ).filter(all_not_null("message_id"))
        return {
            "tracked_messages": StreamQuerySpec(
                tracked, partial(commit_batch, self.table)
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()


class StatusDeduplicator(StreamJob):
    """Deduplicate status events, appending each in the micro-batch where it first appears.

    Events are keyed by message, status and timestamp. Rows missing any of them go to ``quarantine``.
    """

    feeds = (STATUSES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = AppendLog(spark, f"{folder}/events")
        self.quarantine = AppendLog(spark, f"{folder}/quarantine")

    def flows(self, statuses: DataFrame) -> dict[str, StreamQuerySpec]:
        # dropDuplicates would shuffle every duplicate of an event to one task, whereas an
        # aggregation combines them map-side. current_timestamp() is fixed per micro-batch, even on
        # replay, so an event is new if and only if its first and last seen times are equal.
        rows = dated_statuses(statuses).withColumn("seen", F.current_timestamp())
        events = rows.groupBy(
            "message_uuid", "status", F.col("timestamp").alias("event_time")
        ).agg(
            F.max(F.struct("id", "uuid")).alias("copy"),
            (F.min("seen") == F.max("seen")).alias("new"),
        )
        new_events = events.filter("new").select(
            "message_uuid", "status", "event_time", "copy.*"
        )
        has_valid_key = (
            all_not_null("message_uuid", "status") & parse_time("timestamp").isNotNull()
        )
        return {
            "events": StreamQuerySpec(new_events, partial(commit_batch, self.events)),
            "quarantine": StreamQuerySpec(
                statuses.filter(~has_valid_key), self.quarantine.commit
            ),
        }

    def read(self) -> DataFrame:
        return self.events.read()


class HourlyStatusCounts(StreamJob):
    """Count statuses per UTC hour of event time, updating past hours as late rows arrive.

    Rows dated after ``as_of`` are excluded. If it is unset, all rows are counted and future hours
    are hidden until they begin, so clock skew does not cause data loss.
    """

    feeds = (STATUSES,)

    def __init__(
        self, spark: SparkSession, folder: str, as_of: datetime | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.as_of = as_of
        self.table = KeyedLog(spark, f"{folder}/hourly_counts", ["hour_start"])

    def flows(self, statuses: DataFrame) -> dict[str, StreamQuerySpec]:
        rows = filter_parseable_times(
            statuses.filter(all_not_null("status")), "timestamp"
        )
        hour = F.timestamp_micros(
            time_bucket_start("timestamp", timedelta(hours=1))
        ).alias("hour_start")
        unknown_count = F.count_if(~F.col("status").isin(*KNOWN_STATUSES)).alias(
            "unknown"
        )
        if self.as_of:
            rows = rows.filter(F.col("timestamp") <= timestamp_literal(self.as_of))
        counts = rows.groupBy(hour).agg(*count_per_status(), unknown_count)
        return {
            "hourly_counts": StreamQuerySpec(counts, partial(commit_batch, self.table))
        }

    def read(self) -> DataFrame:
        now = timestamp_literal(self.as_of) if self.as_of else F.current_timestamp()
        return self.table.read().filter(F.col("hour_start") <= now)
