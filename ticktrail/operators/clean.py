"""Filter the raw feeds to the rows that downstream steps can process.

Cleaning filters rows before parsing timestamps. A row with a non-null but unparseable timestamp
is therefore kept, with a null timestamp, and appears in the quality report instead of being
silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.times import parse_time
from ticktrail.operators.normalize import parse_times
from ticktrail.schemas import KNOWN_STATUSES, STATUSES


def all_not_null(*columns: str) -> Column:
    """Test that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def passes_cleaning() -> Column:
    """Return the predicate that :func:`clean_messages` uses to filter raw messages."""
    return all_not_null("id", "inserted_at")


def clean_messages(messages: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Keep messages with an id and an insertion time, and parse the three message timestamps."""
    filtered = messages.filter(passes_cleaning())
    return parse_times(
        filtered, ["inserted_at", "updated_at", "external_timestamp"], time_formats
    )


def clean_statuses(statuses: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Keep statuses with a message key, a status and an event time, and parse their timestamps."""
    filtered = statuses.filter(all_not_null(*STATUSES.essential))
    return parse_times(filtered, STATUSES.times, time_formats)


def keyed_statuses(statuses: DataFrame) -> DataFrame:
    """Return statuses with a non-null ``message_uuid``."""
    return statuses.filter(all_not_null("message_uuid"))


def known_statuses(
    statuses: DataFrame, allowed: Sequence[str] = KNOWN_STATUSES
) -> DataFrame:
    """Return statuses whose value exactly matches one of ``allowed``."""
    return statuses.filter(F.col("status").isin(*allowed))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that a filter on the resulting column does not evaluate it again.

    Catalyst inlines a projected expression into a filter on it, computing it twice for every row.
    It does not inline the output of a generator.
    """
    return F.explode(F.array(value))


def filter_parseable_times(df: DataFrame, column: str) -> DataFrame:
    """Parse the string ``column`` as a timestamp and keep only the rows where parsing succeeds."""
    return df.withColumn(column, evaluate_once(parse_time(column))).filter(
        all_not_null(column)
    )


def dated_messages(messages: DataFrame) -> DataFrame:
    """Parse ``inserted_at``, keeping raw messages with an id and a parseable value."""
    return filter_parseable_times(messages.filter(passes_cleaning()), "inserted_at")


def dated_statuses(statuses: DataFrame) -> DataFrame:
    """Parse ``timestamp``, keeping raw statuses with all required fields and a parseable value."""
    return filter_parseable_times(
        statuses.filter(all_not_null(*STATUSES.essential)), "timestamp"
    )
