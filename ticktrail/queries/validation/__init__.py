"""Row-level validation. Valid and rejected rows are stored separately, and none are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktrail.operators import validate
from ticktrail.operators.unify import COMPACT_MESSAGE_COLUMNS, compact_records
from ticktrail.operators.validate import ERRORS
from ticktrail.queries.cleaning import clean_messages, clean_statuses
from ticktrail.queries.support import open_database, store_split
from ticktrail.schemas import KNOWN_STATUSES, MESSAGES, STATUSES, Feed
from ticktrail.sources.tables import read_messages, read_table


def _validate_staged(
    spark: SparkSession, data_dir: str, feed: Feed, database: str | None
) -> DataFrame:
    checked_df = validate.check_feed(
        read_table(spark, data_dir, f"{feed.name}_staged"), feed
    )
    store_split(
        open_database(spark, database),
        feed.name,
        validate.split_checked_feed(checked_df, feed),
    )
    return checked_df.selectExpr(*feed.columns, f"{ERRORS} IS NULL AS valid", ERRORS)


def _store_by_validity(
    checked_df: DataFrame, table: str, database: str | None
) -> DataFrame:
    """Write valid and rejected rows to ``table`` in a single pass, partitioned by ``valid``."""
    flagged_df = checked_df.selectExpr("*", f"{ERRORS} IS NULL AS valid")
    return open_database(checked_df.sparkSession, database).write(
        table, flagged_df, partition_by=["valid"]
    )


def validate_raw_messages(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Check staged messages for required fields and an integer id, and return per-row results."""
    return _validate_staged(spark, data_dir, MESSAGES, database)


def validate_raw_statuses(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Check staged statuses for required fields and integer ids, and return per-row results."""
    checked_df = _validate_staged(spark, data_dir, STATUSES, database)
    return checked_df.select(
        "id", "status", "timestamp", "uuid", "message_uuid", "valid", ERRORS
    )


def validate_domains(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return each direction, message type or author type that is not an allowed value."""
    checked_df = validate.check_domains(read_messages(spark, data_dir))
    stored_df = _store_by_validity(checked_df, "categorised_messages", database)
    return validate.domain_violations(stored_df.filter("NOT valid"), ["id", "uuid"])


def validate_unified_records(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return normalised compact records with their domain errors, or fail on any if ``strict``."""
    records = compact_records(
        clean_messages(spark, data_dir), clean_statuses(spark, data_dir)
    )
    checked_df = validate.check_compact_records(
        records.select(*COMPACT_MESSAGE_COLUMNS, *KNOWN_STATUSES)
    )
    if strict:
        checked_df = validate.fail_on_errors(checked_df)
    return _store_by_validity(checked_df, "unified_records", database).drop("valid")
