"""Views of the message feed shared by the analytics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.operators.clean import all_not_null, dated_messages

USER = "user_addr"

# The column holding the user's address (not the programme's own number) for each direction.
_USER_COLUMNS = {"inbound": "masked_from_addr", "outbound": "masked_addressees"}


def with_user(messages: DataFrame) -> DataFrame:
    """Add ``user_addr`` and ``is_inbound``, dropping messages with no user address."""
    direction = F.col("direction")
    user_addr = F.coalesce(
        *(F.when(direction == d, F.col(c)) for d, c in _USER_COLUMNS.items())
    )
    enriched = messages.withColumns(
        {USER: user_addr, "is_inbound": direction == "inbound"}
    )
    return enriched.filter(all_not_null(USER))


def get_user_messages(messages: DataFrame) -> DataFrame:
    """Return inbound and outbound messages with valid timestamps; see :func:`with_user`."""
    return dated_messages(with_user(messages))


def _filter_by_direction(messages: DataFrame, direction: str) -> DataFrame:
    user_col = _USER_COLUMNS[direction]
    filtered = messages.filter(
        (F.col("direction") == direction) & all_not_null(user_col)
    )
    return dated_messages(filtered).withColumn(USER, F.col(user_col))


def get_inbound_messages(messages: DataFrame) -> DataFrame:
    """Return inbound messages with valid timestamps, adding the sender as ``user_addr``."""
    return _filter_by_direction(messages, "inbound")


def get_outbound_messages(messages: DataFrame) -> DataFrame:
    """Return outbound messages with valid timestamps, adding the recipient as ``user_addr``."""
    return _filter_by_direction(messages, "outbound")
