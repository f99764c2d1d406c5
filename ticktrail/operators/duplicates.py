"""Detect and deduplicate messages with identical content.

Matching is exact, including whitespace and case; null and blank content never matches. A single
campaign template can account for a large share of all messages, so rows with the same content are
only aggregated or joined to a lookup, never collected into one partition or self-joined.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.text import fingerprint, is_blank, trim, trim_to_null
from ticktrail.functions.times import format_time, timestamp_literal
from ticktrail.operators.joins import skew_join
from ticktrail.operators.timeline import SLOT, crowded_slots, gap_slot
from ticktrail.operators.validate import ERRORS, with_errors
from ticktrail.schemas import DIRECTIONS

DUPLICATE_WINDOW = timedelta(minutes=1)

# Defaults for null fields in a duplicate record.
UNKNOWN_UUID = "unknown-uuid"
UNKNOWN_DIRECTION = "unknown"


def has_text() -> Column:
    """Test whether a message's content is neither null nor blank."""
    return F.isnotnull("content") & ~is_blank("content")


def _record_rules() -> dict[str, Column]:
    return {
        "uuid": F.isnotnull("uuid") & is_blank("uuid"),
        "direction": F.isnull("direction") | ~trim("direction").isin(*DIRECTIONS),
    }


def yields_valid_record() -> Column:
    """Test whether a duplicate record built from a cleaned message would pass validation."""
    invalid_uuid, invalid_direction = _record_rules().values()
    return ~(invalid_uuid | invalid_direction)


def find_duplicate_texts(messages: DataFrame) -> DataFrame:
    """Return each duplicated ``content`` value with its ``message_count`` and ``valid_records``.

    All duplicate outputs derive from this table, so a job that writes several should cache it.
    """
    by_content = messages.filter(has_text()).groupBy("content")
    return by_content.agg(
        F.count("*").alias("message_count"),
        F.count_if(yields_valid_record()).alias("valid_records"),
    ).filter("message_count > 1")


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Return all messages with duplicated content, including the first occurrence."""
    return skew_join(
        messages.filter(has_text()),
        find_duplicate_texts(messages),
        ["content"],
        "left_semi",
    )


def to_duplicate_records(
    messages: DataFrame, as_of: datetime, labelled: bool = False
) -> DataFrame:
    """Convert cleaned messages to trimmed six-column duplicate records, plus their ``errors``.

    An unparseable insertion time defaults to ``as_of``. If ``labelled``, ``duplicate_group`` is a
    fingerprint of the untrimmed content; otherwise it is null.
    """
    label = fingerprint("content") if labelled else F.lit(None).cast("string")
    validated = with_errors(messages, _record_rules()).withColumns(
        {
            "inserted_at": F.coalesce("inserted_at", timestamp_literal(as_of)),
            "duplicate_group": label,
        }
    )
    return validated.fillna(
        {"id": 0, "uuid": UNKNOWN_UUID, "direction": UNKNOWN_DIRECTION}
    ).select(
        "id",
        trim_to_null("content").alias("content"),
        format_time("inserted_at").alias("inserted_at"),
        trim_to_null("uuid").alias("uuid"),
        trim_to_null("direction").alias("direction"),
        "duplicate_group",
        ERRORS,
    )


def duplicate_records(
    messages: DataFrame, as_of: datetime, labelled: bool = False
) -> DataFrame:
    """Build a record for each duplicate in cleaned messages; ``errors`` flags invalid records."""
    return to_duplicate_records(duplicate_messages(messages), as_of, labelled)


def count_duplicate_records(messages: DataFrame) -> DataFrame:
    """Count valid duplicate records, without building them, as a one-row ``duplicates_found``."""
    duplicate_texts = find_duplicate_texts(messages)
    return duplicate_texts.selectExpr(
        "coalesce(sum(valid_records), 0) AS duplicates_found"
    )


def duplicates_within(
    messages: DataFrame, window: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Return timestamped messages whose content also occurs at most ``window`` earlier or later."""
    text_messages = messages.filter(has_text())
    duplicate_slots = crowded_slots(text_messages, ["content"], "inserted_at", window)
    slotted = text_messages.withColumn(SLOT, gap_slot("inserted_at", window))
    return skew_join(slotted, duplicate_slots, ["content", SLOT], "left_semi").drop(
        SLOT
    )


def resolve_duplicates(messages: DataFrame) -> DataFrame:
    """Deduplicate cleaned messages by content, keeping the earliest row and a ``removed`` count.

    Null timestamps sort last; ties are broken by lowest id, then uuid, then the other columns.
    Messages with null or blank content are all kept.
    """
    columns = messages.columns
    sort_columns = ["inserted_at", "id", "uuid"]
    other_columns = [name for name in columns if name not in (*sort_columns, "content")]
    sort_key = F.struct(
        F.isnull("inserted_at").alias("undated"), *sort_columns, *other_columns
    )
    deduplicated = (
        messages.filter(has_text())
        .groupBy("content")
        .agg(F.min(sort_key).alias("earliest"), (F.count("*") - 1).alias("removed"))
        .select("content", "earliest.*", "removed")
        .selectExpr(*columns, "removed")
    )
    return deduplicated.unionByName(
        messages.filter(~has_text()).withColumn("removed", F.lit(0))
    )
