"""Reconcile messages with the status log and check the log's internal consistency."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.operators.clean import (
    all_not_null,
    clean_statuses,
    dated_statuses,
    known_statuses,
    passes_cleaning,
)
from ticktrail.operators.joins import skew_join, union_by_name
from ticktrail.operators.normalize import parse_times
from ticktrail.operators.status import earliest_times

DELIVERY_STAGES = ("sent", "delivered", "read")


def messages_without_status(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return messages with no status, known or unknown. Null uuids are always included."""
    tracked_uuids = statuses.selectExpr("message_uuid AS uuid").distinct()
    return skew_join(messages, tracked_uuids, ["uuid"], "left_anti")


def orphan_statuses(raw_messages: DataFrame, raw_statuses: DataFrame) -> DataFrame:
    """Return the count and time range, per uuid, of cleaned statuses with no cleaned message.

    ``dropped_by_cleaning`` distinguishes messages removed by cleaning from those never received.
    """
    events = clean_statuses(raw_statuses).selectExpr(
        "message_uuid", "timestamp", "1 AS event"
    )
    message_keys = raw_messages.filter(all_not_null("uuid")).select(
        F.col("uuid").alias("message_uuid"), passes_cleaning().alias("kept")
    )
    by_uuid = union_by_name([events, message_keys]).groupBy("message_uuid")
    summary = by_uuid.agg(
        F.count("event").alias("status_rows"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        (F.count("kept") > 0).alias("dropped_by_cleaning"),
        F.count_if("kept").alias("owners"),
    )
    return summary.filter("status_rows > 0 AND owners = 0").drop("owners")


def last_status_agreement(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count cleaned messages by their ``last_status`` and the latest known status in the log."""
    latest_event = F.max(F.struct("timestamp", "id", "status"))
    latest_statuses = (
        known_statuses(statuses)
        .groupBy(F.col("message_uuid").alias("uuid"))
        .agg(latest_event["status"].alias("logged_status"))
    )
    return (
        skew_join(messages.select("uuid", "last_status"), latest_statuses, ["uuid"])
        .groupBy("last_status", "logged_status")
        .agg(F.count("*").alias("messages"))
        .withColumn("agrees", F.equal_null("last_status", "logged_status"))
    )


def message_id_mismatches(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return statuses whose ``message_id`` matches none of the messages with the same uuid."""
    join_keys = ["message_uuid", "message_id"]
    message_keys = messages.selectExpr("uuid AS message_uuid", "id AS message_id")
    message_keys = message_keys.filter(all_not_null(*join_keys)).distinct()
    status_keys = statuses.filter(all_not_null(*join_keys)).select("id", *join_keys)
    unmatched = skew_join(status_keys, message_keys, join_keys, "left_anti")
    expected_ids = message_keys.groupBy("message_uuid").agg(
        F.min("message_id").alias("expected_message_id")
    )
    return skew_join(unmatched, expected_ids, ["message_uuid"], "inner")


def order_violations(raw_statuses: DataFrame) -> DataFrame:
    """Find messages that reach a delivery stage before, or without, the preceding stage."""
    stage_checks = []
    for prior, stage in pairwise(DELIVERY_STAGES):
        event_time = F.col(f"{stage}_at")
        prior_time = F.col(f"{prior}_at")
        violation = F.when(event_time < prior_time, f"{stage}_before_{prior}").when(
            event_time.isNotNull() & prior_time.isNull(), f"{stage}_without_{prior}"
        )
        stage_checks.append(
            F.struct(
                violation.alias("violation"),
                event_time.alias("event_time"),
                prior_time.alias("prior_time"),
            )
        )
    stage_times = earliest_times(raw_statuses, DELIVERY_STAGES)
    results = stage_times.select("message_uuid", F.inline(F.array(*stage_checks)))
    return results.filter(all_not_null("violation"))


def find_duplicate_events(raw_statuses: DataFrame) -> DataFrame:
    """Find duplicate events by message, status and timestamp, regardless of id."""
    events = parse_times(dated_statuses(raw_statuses), ["inserted_at"])
    by_event = events.groupBy(
        "message_uuid", "status", F.col("timestamp").alias("event_time")
    )
    return by_event.agg(
        F.count("*").alias("copies"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("inserted_at").alias("first_arrival"),
        F.max("inserted_at").alias("last_arrival"),
    ).filter("copies > 1")
