"""Reconciliation queries that find inconsistencies within and between the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktrail.operators import reconcile
from ticktrail.queries.cleaning import clean_messages, clean_statuses
from ticktrail.sources.tables import read_feeds, read_statuses


def messages_without_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned messages that have no status events."""
    messages = clean_messages(spark, data_dir).select(
        "id", "uuid", "direction", "inserted_at"
    )
    return reconcile.messages_without_status(messages, clean_statuses(spark, data_dir))


def orphan_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses excluded from the cleaned unified table due to a missing or dropped message."""
    return reconcile.orphan_statuses(*read_feeds(spark, data_dir))


def last_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between a message's own status and its latest status event."""
    messages = clean_messages(spark, data_dir)
    statuses = clean_statuses(spark, data_dir)
    return reconcile.last_status_agreement(messages, statuses)


def status_message_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses whose message id differs from the id of the message matched by uuid."""
    return reconcile.message_id_mismatches(*read_feeds(spark, data_dir))


def status_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose statuses skip a stage or have out-of-order timestamps."""
    return reconcile.order_violations(read_statuses(spark, data_dir))


def repeated_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate status events, which inflate the per-message counts."""
    return reconcile.find_duplicate_events(read_statuses(spark, data_dir))
