"""Detect and resolve duplicate messages by content or by identifier."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticktrail.operators import duplicates
from ticktrail.operators.clean import dated_messages
from ticktrail.operators.identity import identity_clusters
from ticktrail.operators.validate import ERRORS, ValidationSplit, split_by_errors
from ticktrail.plans.deliver import DUPLICATES
from ticktrail.queries.cleaning import clean_messages
from ticktrail.queries.support import DEFAULT_AS_OF, open_database, store_split
from ticktrail.session import cached
from ticktrail.sources.tables import read_messages

_OUTPUT_COLUMNS = ("id", "uuid", "content", "inserted_at")


def _store_records(
    spark: SparkSession, data_dir: str, database: str | None, as_of: datetime
) -> ValidationSplit:
    records = duplicates.duplicate_records(clean_messages(spark, data_dir), as_of)
    with cached(records):
        return store_split(
            open_database(spark, database), DUPLICATES, split_by_errors(records)
        )


def detect_duplicates(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the duplicates table from the valid records of messages with duplicate content."""
    return _store_records(spark, data_dir, database, as_of).valid


def validate_duplicate_records(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the records rejected from the duplicates table, with their validation errors."""
    rejected_df = _store_records(spark, data_dir, database, as_of).rejected
    return rejected_df.select("id", "content", "uuid", "direction", ERRORS)


def project_duplicate_records(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all duplicate records, valid or not, with defaults applied and any errors."""
    return duplicates.duplicate_records(clean_messages(spark, data_dir), as_of)


def duplicate_group_labels(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return valid duplicate records with a group label that is stable across runs."""
    records = duplicates.duplicate_records(
        clean_messages(spark, data_dir), as_of, labelled=True
    )
    return split_by_errors(records).valid


def duplicate_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each content value that occurs more than once, with its count."""
    return duplicates.find_duplicate_texts(clean_messages(spark, data_dir)).drop(
        "valid_records"
    )


def duplicates_in_time_window(
    spark: SparkSession, data_dir: str, minutes: float = 1
) -> DataFrame:
    """Find messages with duplicate content within ``minutes``, which may indicate a double send."""
    messages = dated_messages(read_messages(spark, data_dir)).select(*_OUTPUT_COLUMNS)
    return duplicates.duplicates_within(messages, timedelta(minutes=minutes))


def resolve_duplicates(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Deduplicate messages by content, keeping the earliest in each group.

    Writes the full rows and returns their main columns with the number of duplicates removed.
    """
    deduplicated_df = duplicates.resolve_duplicates(clean_messages(spark, data_dir))
    stored_df = open_database(spark, database).write(
        "messages_deduplicated", deduplicated_df
    )
    return stored_df.select(*_OUTPUT_COLUMNS, "removed")


def message_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group message ids into connected components linked by shared ids, uuids or external ids."""
    return identity_clusters(read_messages(spark, data_dir))
