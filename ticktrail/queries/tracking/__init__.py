"""Queries that track each message's delivery statuses and their timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktrail.operators import status, unify
from ticktrail.plans import deliver
from ticktrail.plans.transform import transform_all
from ticktrail.queries.cleaning import (
    clean_messages,
    clean_statuses,
    filter_known_statuses,
)
from ticktrail.queries.support import open_database
from ticktrail.schemas import STATUSES
from ticktrail.sources.feeds import extract_feed
from ticktrail.sources.tables import read_messages, read_statuses
from ticktrail.workspace import new_folder_path


def status_flat_raw(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Rebuild the wide status table with each status's count and latest attributes per message."""
    flat_statuses = status.flatten_raw(read_statuses(spark, data_dir))
    return open_database(spark, database).write(deliver.STATUS_FLAT, flat_statuses)


def unified_raw(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Rebuild the unified table by joining every raw message to the wide status table."""
    flat_statuses = status.flatten_raw(read_statuses(spark, data_dir))
    unified_df = unify.unify(read_messages(spark, data_dir), flat_statuses)
    return open_database(spark, database).write(deliver.UNIFIED, unified_df)


def status_flat_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cleaned statuses by message into per-status counts and latest timestamp, uuid and id."""
    return status.flatten_cleaned(clean_statuses(spark, data_dir))


def unified_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every cleaned message, with parsed timestamps, to the cleaned wide status table."""
    return unify.unify_cleaned(
        clean_messages(spark, data_dir), clean_statuses(spark, data_dir)
    )


def unified_without_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified table with its full schema when the status source is missing."""
    statuses = extract_feed(spark, STATUSES, new_folder_path(spark, "missing-statuses"))
    messages = read_messages(spark, data_dir)
    return transform_all(
        messages, statuses, attributes=status.ALL_ATTRIBUTES
    ).unified_messages


def fill_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null counts in the cleaned unified table with zero for downstream aggregation."""
    return unify.fill_status_counts(unified_cleaned(spark, data_dir))


def status_counts_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five status counts, including zeros, for each message in the raw status log."""
    return status.status_counts(read_statuses(spark, data_dir))


def status_counts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five status counts for each message that has a known status after cleaning."""
    return status.status_counts(filter_known_statuses(spark, data_dir))


def latest_status_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cleaned wide status table to one row per message and observed status."""
    return status.unpivot_statuses(status_flat_cleaned(spark, data_dir))


def latest_status_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of the latest status event for each message."""
    return status.latest_events(clean_statuses(spark, data_dir))


def messages_with_latest_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export a compact record per cleaned message with its five status counts and latest event."""
    folder = folder or new_folder_path(spark, "output")
    messages = clean_messages(spark, data_dir)
    statuses = clean_statuses(spark, data_dir)
    records = unify.compact_records(messages, statuses)
    return deliver.export_table(records, folder, "unified_records")
