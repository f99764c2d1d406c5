"""Aggregate the status log, which has many events per message, into one row per message.

Each aggregation is a single step with fixed-size state per message. Spark applies partial
aggregation before the shuffle, so even a skewed key with a third of all events shuffles only one
row per input partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.operators.clean import (
    all_not_null,
    dated_statuses,
    keyed_statuses,
    known_statuses,
)
from ticktrail.operators.joins import skew_join
from ticktrail.schemas import KNOWN_STATUSES, STATUSES

# Maps each status table column suffix to its source column in the status log.
ATTRIBUTE_SOURCES = {
    "timestamp": "timestamp",
    "inserted_at": "inserted_at",
    "updated_at": "updated_at",
    "status_uuid": "uuid",
    "status_id": "id",
    "status_message_id": "message_id",
    "status_number_id": "number_id",
}
ALL_ATTRIBUTES = tuple(ATTRIBUTE_SOURCES)
BRIEF_ATTRIBUTES = ("timestamp", "status_uuid", "status_id")

# Sort key for complete events, so that ties are broken independently of input order.
_EVENT_ORDER = (
    "timestamp",
    "id",
    "status",
    "uuid",
    "message_id",
    "number_id",
    "inserted_at",
    "updated_at",
)


def count_per_status() -> list[Column]:
    """Return one count aggregate per known status, aliased to the status name."""
    return [
        F.expr(f"count_if(status = '{status}') AS `{status}`")
        for status in KNOWN_STATUSES
    ]


def _ranked_value(status: str, attribute: str, sort_key: str) -> str:
    source = ATTRIBUTE_SOURCES[attribute]
    fields = (
        f"{source} AS value"
        if source == "timestamp"
        else f"{sort_key}, {source} AS value"
    )
    condition = f"status = '{status}' AND {source} IS NOT NULL"
    return f"if({condition}, struct({fields}), NULL)"


def _event_state_exprs(attributes: Sequence[str], undated_last: bool) -> dict[str, str]:
    sort_key = (
        "timestamp IS NULL AS undated, timestamp, id"
        if undated_last
        else "timestamp, id"
    )
    count_exprs = {
        status: f"bigint(status <=> '{status}')" for status in KNOWN_STATUSES
    }
    return count_exprs | {
        f"{status}_{attribute}": _ranked_value(status, attribute, sort_key)
        for status in KNOWN_STATUSES
        for attribute in attributes
    }


def _aggregate_states(df: DataFrame, state_exprs: Mapping[str, str]) -> DataFrame:
    agg_exprs = [
        F.expr(f"{'sum' if name in KNOWN_STATUSES else 'max'}({expr}) AS {name}")
        for name, expr in state_exprs.items()
    ]
    return df.groupBy("message_uuid").agg(*agg_exprs)


def status_counts(statuses: DataFrame) -> DataFrame:
    """Count each known status per message. Messages with only unknown statuses get zeros."""
    return keyed_statuses(statuses).groupBy("message_uuid").agg(*count_per_status())


def event_states(
    statuses: DataFrame,
    attributes: Sequence[str] = ALL_ATTRIBUTES,
    undated_last: bool = False,
) -> DataFrame:
    """Convert each event to a partial status table row that :func:`merge_states` can merge.

    Each attribute is a struct of its sort key (timestamp and id) and its value. Attributes are
    ranked independently, so a merged row can hold values from different events. Timestamps are
    compared without casting, which means as strings in a raw log. Events with a null timestamp
    sort as the oldest, or as the latest if ``undated_last`` is set.
    """
    state_exprs = _event_state_exprs(attributes, undated_last)
    select_exprs = [f"{expr} AS {name}" for name, expr in state_exprs.items()]
    return keyed_statuses(statuses).selectExpr("message_uuid", *select_exprs)


def message_states(
    statuses: DataFrame,
    attributes: Sequence[str] = ALL_ATTRIBUTES,
    undated_last: bool = False,
) -> DataFrame:
    """Compute :func:`event_states` followed by :func:`merge_states` in a single step.

    Spark uses a sort-based aggregation here. Combining the steps lets it sort the events rather
    than their much wider state rows.
    """
    return _aggregate_states(
        keyed_statuses(statuses), _event_state_exprs(attributes, undated_last)
    )


def _attribute_columns(states: DataFrame) -> list[str]:
    return [
        name for name in states.columns if name not in ("message_uuid", *KNOWN_STATUSES)
    ]


def merge_states(states: DataFrame) -> DataFrame:
    """Merge per-event or previously merged states into one per message. Supports streaming."""
    return _aggregate_states(
        states, {name: name for name in (*KNOWN_STATUSES, *_attribute_columns(states))}
    )


def flatten_states(states: DataFrame) -> DataFrame:
    """Build the flat status table by extracting the attribute values from merged ``states``."""
    value_exprs = [f"{name}.value AS {name}" for name in _attribute_columns(states)]
    return states.selectExpr("message_uuid", *KNOWN_STATUSES, *value_exprs)


def flatten_raw(
    statuses: DataFrame, attributes: Sequence[str] = ALL_ATTRIBUTES
) -> DataFrame:
    """Pivot a raw status log to one row per message.

    Each row has the five status counts and the latest non-null ``attributes`` for each status.
    """
    return flatten_states(message_states(statuses, attributes))


def flatten_cleaned(
    statuses: DataFrame, attributes: Sequence[str] = BRIEF_ATTRIBUTES
) -> DataFrame:
    """Pivot cleaned statuses like :func:`flatten_raw`, using known statuses only.

    An event with an unparseable timestamp is treated as the latest for its status.
    """
    return flatten_states(
        message_states(known_statuses(statuses), attributes, undated_last=True)
    )


def unpivot_statuses(
    flat_df: DataFrame, attributes: Sequence[str] = BRIEF_ATTRIBUTES
) -> DataFrame:
    """Unpivot a status table to one row per message and status, with its ``events`` count."""
    status_structs = [
        F.struct(
            F.lit(status).alias("status"),
            F.col(status).alias("events"),
            *(
                F.expr(f"{status}_{attribute} AS {attribute}")
                for attribute in attributes
            ),
        )
        for status in KNOWN_STATUSES
    ]
    return flat_df.select("message_uuid", F.inline(F.array(*status_structs))).filter(
        "events > 0"
    )


def counts_and_latest_event(statuses: DataFrame) -> DataFrame:
    """Aggregate known statuses per message into five counts and a full ``latest`` event struct."""
    latest = F.max(F.struct(*_EVENT_ORDER)).alias("latest")
    return (
        known_statuses(statuses)
        .groupBy("message_uuid")
        .agg(*count_per_status(), latest)
    )


def latest_events(statuses: DataFrame) -> DataFrame:
    """Return each message's latest known event from cleaned statuses, with the log's columns."""
    events = counts_and_latest_event(statuses).select("message_uuid", "latest.*")
    return events.selectExpr(*STATUSES.columns)


def earliest_times(statuses: DataFrame, status_names: Sequence[str]) -> DataFrame:
    """Return the earliest parseable timestamp of each requested status per message in a raw log.

    Output columns are named ``<status>_at``. Supports streaming.
    """
    aggs = [
        F.expr(f"min(if(status = '{s}', timestamp, NULL)) AS {s}_at")
        for s in status_names
    ]
    return (
        dated_statuses(known_statuses(statuses, status_names))
        .groupBy("message_uuid")
        .agg(*aggs)
    )


def with_status_flags(
    messages: DataFrame, statuses: DataFrame, status_names: Sequence[str]
) -> DataFrame:
    """Add a non-null ``was_<status>`` flag to ``messages`` for each requested status.

    A raw log row sets the flag if it has a timestamp, even an unparseable one.
    """
    events = known_statuses(
        statuses.filter(all_not_null(*STATUSES.essential)), status_names
    )
    # Use a bitmask so that plans selecting different flags can still reuse this shuffle.
    bit_cases = " ".join(
        f"WHEN '{status}' THEN {1 << i}" for i, status in enumerate(status_names)
    )
    per_message = events.groupBy(F.col("message_uuid").alias("uuid"))
    bitmasks = per_message.agg(F.expr(f"bit_or(CASE status {bit_cases} END) AS seen"))
    flags = [
        f"bit_get(seen, {i}) <=> 1 AS was_{status}"
        for i, status in enumerate(status_names)
    ]
    return skew_join(messages, bitmasks, ["uuid"]).selectExpr("* EXCEPT (seen)", *flags)
