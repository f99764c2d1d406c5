"""Build the unified table by joining each message to its aggregated status events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.times import parse_time, to_utc_date
from ticktrail.operators.clean import known_statuses
from ticktrail.operators.joins import skew_join
from ticktrail.operators.normalize import parse_times
from ticktrail.operators.status import counts_and_latest_event, flatten_cleaned
from ticktrail.schemas import KNOWN_STATUSES, MESSAGES

# Maps the unified table's message columns, in output order, to their source columns in the feed.
MESSAGE_COLUMN_SOURCES = {
    "message_id": "id",
    "message_uuid": "uuid",
    "message_type": "message_type",
    "masked_addressees": "masked_addressees",
    "masked_author": "masked_author",
    "content": "content",
    "author_type": "author_type",
    "direction": "direction",
    "external_id": "external_id",
    "external_timestamp": "external_timestamp",
    "masked_from_addr": "masked_from_addr",
    "is_deleted": "is_deleted",
    "rendered_content": "rendered_content",
    "source_type": "source_type",
    "message_inserted_at": "inserted_at",
    "message_updated_at": "updated_at",
    "msg_last_status_raw": "last_status",
    "msg_last_status_timestamp_raw": "last_status_timestamp",
}

# Message and event columns included in compact records.
COMPACT_MESSAGE_COLUMNS = (
    "id",
    "uuid",
    "message_type",
    "content",
    "author_type",
    "direction",
    "external_id",
    "external_timestamp",
    "inserted_at",
    "updated_at",
)
COMPACT_EVENT_COLUMNS = (
    "uuid",
    "timestamp",
    "inserted_at",
    "updated_at",
    "id",
    "message_id",
    "number_id",
)


def project_messages(messages: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select and rename message columns to avoid name collisions with status columns."""
    return messages.selectExpr(
        *(f"{source} AS {name}" for name, source in MESSAGE_COLUMN_SOURCES.items()),
        *extra_cols,
    )


def unify(
    messages: DataFrame, status_flat: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join messages to the status table, returning one row per input message row.

    Columns of ``messages`` outside the feed schema are dropped unless listed in ``extra_cols``.
    """
    return skew_join(
        project_messages(messages, extra_cols), status_flat, ["message_uuid"]
    )


def with_message_day(unified: DataFrame) -> DataFrame:
    """Add ``message_day``, the UTC insertion date of a raw message, or null if unparseable."""
    return unified.withColumn(
        "message_day", to_utc_date(parse_time("message_inserted_at"))
    )


def fill_status_counts(unified: DataFrame) -> DataFrame:
    """Fill null status counts and missing status count columns with zero."""
    missing_cols = [
        status for status in KNOWN_STATUSES if status not in unified.columns
    ]
    with_counts = unified.withColumns(
        {status: F.lit(0).cast("bigint") for status in missing_cols}
    )
    return with_counts.fillna(0, KNOWN_STATUSES)


def unify_cleaned(
    messages: DataFrame, statuses: DataFrame, status_flat: DataFrame | None = None
) -> DataFrame:
    """Build the unified table from cleaned messages and statuses, with all timestamps parsed.

    Counts are null for messages with no match in the log. If the log has no known status at all,
    they are zero instead; this check scans the log up to the first known status. Pass a
    precomputed ``status_flat`` for these statuses to avoid aggregating them again.
    """
    flat_df = flatten_cleaned(statuses) if status_flat is None else status_flat
    unified = unify(parse_times(messages, MESSAGES.times), flat_df)
    return (
        fill_status_counts(unified) if known_statuses(statuses).isEmpty() else unified
    )


def compact_records(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each cleaned message's main columns, five status counts and latest status event."""
    events = counts_and_latest_event(statuses).selectExpr(
        "message_uuid AS uuid",
        *KNOWN_STATUSES,
        "latest.status",
        *(f"latest.{name} AS status_{name}" for name in COMPACT_EVENT_COLUMNS),
    )
    return skew_join(messages.selectExpr(*COMPACT_MESSAGE_COLUMNS), events, ["uuid"])
