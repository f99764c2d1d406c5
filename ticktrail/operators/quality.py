"""The data quality tables, report and score."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.times import format_time, timestamp_literal, to_utc_date
from ticktrail.operators.clean import all_not_null
from ticktrail.operators.duplicates import count_duplicate_records
from ticktrail.operators.joins import skew_join, union_by_name
from ticktrail.schemas import FEEDS, KNOWN_STATUSES, MESSAGES, STATUSES, Feed


class StandardCheck(NamedTuple):
    """A counter included in every report, and its severity when nonzero."""

    name: str
    description: str
    severity: str


# Check definitions, report counters in output order, and score penalties per failed check.
STANDARD_CHECKS = (
    StandardCheck("total_messages", "Total messages processed", "info"),
    StandardCheck("total_statuses", "Total status records processed", "info"),
    StandardCheck(
        "missing_required_fields", "Records missing required fields", "error"
    ),
    StandardCheck("invalid_statuses", "Status records with invalid values", "error"),
)
REPORT_COUNTERS = (
    "total_messages",
    "total_statuses",
    "messages_without_status",
    "invalid_statuses",
    "future_timestamps",
    "missing_required_fields",
    "duplicates_found",
)
ERROR_PENALTY = 20
WARNING_PENALTY = 5


def duplicate_message_ids(messages: DataFrame) -> DataFrame:
    """Return duplicated message ids with their ``dup_count``. Nulls are grouped as one id."""
    by_id = messages.groupBy(F.col("id").alias("message_id"))
    return by_id.agg(F.count("*").alias("dup_count")).filter("dup_count > 1")


def incomplete_messages(messages: DataFrame) -> DataFrame:
    """Return the message rows that are missing an id, a uuid or an insertion time."""
    return messages.filter(~all_not_null(*MESSAGES.essential))


def message_counter_columns() -> list[Column]:
    """Return the per-row standard counter columns for cleaned messages."""
    is_incomplete = ~all_not_null(*MESSAGES.essential)
    return [
        F.lit(1).alias("total_messages"),
        is_incomplete.cast("int").alias("missing_required_fields"),
    ]


def status_counter_columns() -> list[Column]:
    """Return the per-row standard counter columns for cleaned statuses."""
    is_unknown = ~F.col("status").isin(*KNOWN_STATUSES)
    return [
        F.lit(1).alias("total_statuses"),
        is_unknown.cast("int").alias("invalid_statuses"),
    ]


def sum_counters(
    counter_dfs: Iterable[DataFrame], group_by: Sequence[str] = ()
) -> DataFrame:
    """Union and sum the counters, defaulting to zero. Always one row if ``group_by`` is empty."""
    combined = union_by_name(counter_dfs)
    counters = [name for name in combined.columns if name not in group_by]
    return combined.groupBy(*group_by).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counters)
    )


def standard_counters(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return one row of standard check values for cleaned messages and statuses."""
    return sum_counters(
        [
            messages.select(message_counter_columns()),
            statuses.select(status_counter_columns()),
        ]
    )


def future_rows(messages: DataFrame, statuses: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``source``, ``id`` and timestamp ``ts`` of cleaned rows dated after ``as_of``."""
    combined = union_by_name(
        df.selectExpr(f"'{feed.name}' AS source", "id", f"{feed.own_time} AS ts")
        for feed, df in zip(FEEDS, (messages, statuses))
    )
    return combined.filter(F.col("ts") > timestamp_literal(as_of))


def _extended_row_counters(
    messages: DataFrame, statuses: DataFrame, as_of: datetime, *group_by: Column
) -> list[DataFrame]:
    """Return per-row values of the standard and two optional counters for each cleaned feed."""

    def flag_future_timestamp(feed: Feed) -> Column:
        return (
            (F.col(feed.own_time) > timestamp_literal(as_of))
            .cast("int")
            .alias("future_timestamps")
        )

    tracked_uuids = statuses.selectExpr(
        "message_uuid AS uuid", "true AS tracked"
    ).distinct()
    missing_status = F.expr("int(tracked IS NULL) AS messages_without_status")
    joined = skew_join(messages, tracked_uuids, ["uuid"])
    return [
        joined.select(
            *group_by,
            *message_counter_columns(),
            flag_future_timestamp(MESSAGES),
            missing_status,
        ),
        statuses.select(
            *group_by, *status_counter_columns(), flag_future_timestamp(STATUSES)
        ),
    ]


def check_result(
    name: str, check_type: str, value: Column, description: str | None, severity: str
) -> Column:
    """Build one entry of a report's ``checks``. Severity is ``info`` when the value is zero."""
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(check_type).alias("check_type"),
        value.cast("bigint").alias("value"),
        F.lit(description).cast("string").alias("description"),
        F.when(value == 0, "info").otherwise(severity).alias("severity"),
    )


def with_standard_checks(counters: DataFrame) -> DataFrame:
    """Add ``checks``, an array of standard check results built from the counter columns."""
    results = [
        check_result(name, "count", F.col(name), description, severity)
        for name, description, severity in STANDARD_CHECKS
    ]
    return counters.withColumn("checks", F.array(*results))


def with_score(report: DataFrame) -> DataFrame:
    """Add the error and warning counts from ``checks`` and the resulting score out of 100."""
    with_counts = report.selectExpr(
        "*",
        "bigint(size(filter(checks, check -> check.severity = 'error'))) AS errors_found",
        "bigint(size(filter(checks, check -> check.severity = 'warning'))) AS warnings_found",
    )
    penalty = ERROR_PENALTY * F.col("errors_found") + WARNING_PENALTY * F.col(
        "warnings_found"
    )
    return with_counts.withColumn(
        "data_quality_score", F.greatest(100 - penalty, F.lit(0))
    )


def quality_report(
    messages: DataFrame, statuses: DataFrame, as_of: datetime, extended: bool = False
) -> DataFrame:
    """Build a one-row report on the cleaned feeds with counters, ``checks`` and generation time.

    ``messages_without_status`` requires joining both feeds, so it and ``future_timestamps`` are
    zero unless ``extended`` is set.
    """
    if extended:
        counter_dfs = _extended_row_counters(messages, statuses, as_of)
    else:
        counter_dfs = [
            messages.select(message_counter_columns()),
            statuses.select(status_counter_columns()),
        ]
    counters = sum_counters([*counter_dfs, count_duplicate_records(messages)])
    missing_counters = set(REPORT_COUNTERS).difference(counters.columns)
    counters = counters.withColumns(
        {name: F.lit(0).cast("bigint") for name in missing_counters}
    )
    return with_standard_checks(counters).select(
        *REPORT_COUNTERS,
        "checks",
        timestamp_literal(as_of).alias("report_generated_at"),
    )


def quality_summary(report: DataFrame, as_of: datetime) -> DataFrame:
    """Score and summarize a report, or any DataFrame with its totals and ``checks`` columns."""
    return with_score(report).select(
        "total_messages",
        "total_statuses",
        "data_quality_score",
        "errors_found",
        "warnings_found",
        format_time(timestamp_literal(as_of), "T").alias("report_generated_at"),
    )


def daily_quality(
    messages: DataFrame, statuses: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the extended counters and score for cleaned rows per UTC insertion date."""
    counter_dfs = _extended_row_counters(
        messages, statuses, as_of, to_utc_date("inserted_at").alias("day")
    )
    return with_score(with_standard_checks(sum_counters(counter_dfs, ["day"]))).select(
        "day",
        *(check.name for check in STANDARD_CHECKS),
        "messages_without_status",
        "future_timestamps",
        "data_quality_score",
    )
