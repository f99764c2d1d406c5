"""Publish results as database tables or export them as files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ticktrail.functions.times import parse_time, to_utc_date
from ticktrail.operators.changes import diff_messages
from ticktrail.operators.quality import incomplete_messages, duplicate_message_ids
from ticktrail.operators.status import flatten_raw
from ticktrail.operators.unify import unify, unify_cleaned
from ticktrail.plans.transform import TransformResults
from ticktrail.schemas import FEEDS, MESSAGES, STATUSES
from ticktrail.session import run_concurrently
from ticktrail.sinks.catalog import Database, PublishError, TableOutcome
from ticktrail.sinks.jsonl import read_jsonl, write_jsonl

# Output names for published tables and exported files.
STATUS_FLAT = "message_status_flat"
UNIFIED = "unified_messages"
DUPLICATES = "duplicates"
REJECTED_DUPLICATES = "duplicates_rejected"
DUPLICATE_IDS = "dq_duplicate_messages"
INCOMPLETE_MESSAGES = "dq_missing_required_fields"
QUALITY_REPORT = "quality_report"
CHANGES = "unified_changes"

# Partition column added to tables that are partitioned by day.
DAY = "day"

ProgressCallback = Callable[[TableOutcome], None]


def publish_or_fail(
    database: Database,
    tables: Mapping[str, DataFrame],
    on_table: ProgressCallback | None = None,
    partition_by: Sequence[str] = (),
) -> list[TableOutcome]:
    """Try to overwrite all ``tables``, call ``on_table`` for each, and raise if any failed."""
    if partition_by:
        # Rebalance to write few files per partition while splitting those too large for one task.
        tables = {
            name: df.hint("rebalance", *partition_by) for name, df in tables.items()
        }
    outcomes = database.publish(tables, partition_by)
    if on_table:
        for outcome in outcomes:
            on_table(outcome)
    failures = [outcome.error for outcome in outcomes if not outcome.ok]
    if failures:
        raise PublishError("; ".join(failures))
    return outcomes


def publish_raw(
    database: Database,
    raw_tables: Mapping[str, DataFrame],
    on_table: ProgressCallback | None = None,
    by_day: bool = False,
    time_formats: Sequence[str] = (),
) -> list[TableOutcome]:
    """Overwrite the raw tables of both feeds, raising on failure like :func:`publish_or_fail`.

    If ``by_day`` is set, tables are partitioned by ``day``, the UTC date of the message insertion
    or status event. Rows with a null or unparseable timestamp go to the null partition.
    """
    if not by_day:
        return publish_or_fail(database, raw_tables, on_table)
    day_exprs = {
        feed.raw_table: to_utc_date(parse_time(feed.own_time, time_formats))
        for feed in FEEDS
    }
    tables_with_day = {
        name: df.withColumn(DAY, day_exprs[name]) for name, df in raw_tables.items()
    }
    return publish_or_fail(database, tables_with_day, on_table, [DAY])


def publish_results(
    database: Database,
    raw_messages: DataFrame,
    raw_statuses: DataFrame,
    results: TransformResults,
) -> list[TableOutcome]:
    """Publish the raw feeds and the three cleaned tables, and return each table's outcome."""
    independent_tables = {
        DUPLICATES: results.duplicates,
        MESSAGES.raw_table: raw_messages,
        STATUSES.raw_table: raw_statuses,
    }

    def publish_status_and_unified() -> list[TableOutcome]:
        (status_outcome,) = database.publish({STATUS_FLAT: results.status_flat})
        flat_df = (
            database.table(STATUS_FLAT) if status_outcome.ok else results.status_flat
        )
        unified = unify_cleaned(results.messages, results.statuses, flat_df)
        return [status_outcome, *database.publish({UNIFIED: unified})]

    steps = [
        publish_status_and_unified,
        partial(database.create().publish, independent_tables),
    ]
    return [
        outcome
        for outcomes in run_concurrently(database.spark, steps)
        for outcome in outcomes
    ]


def rebuild_tables(
    database: Database, on_table: ProgressCallback | None = None
) -> list[TableOutcome]:
    """Rebuild a database's status, unified and data quality tables using only its raw tables.

    If the raw messages are partitioned by day, the unified table uses the same partition values.

    Raises:
        PublishError: if a write fails. The unified table is never built from a stale status table.
    """
    messages = database.table(MESSAGES.raw_table)
    independent_tables = {
        STATUS_FLAT: flatten_raw(database.table(STATUSES.raw_table)),
        DUPLICATE_IDS: duplicate_message_ids(messages),
        INCOMPLETE_MESSAGES: incomplete_messages(messages.drop(DAY)),
    }
    outcomes = publish_or_fail(database, independent_tables, on_table)
    partition_by = [DAY] if DAY in messages.columns else []
    unified = unify(messages, database.table(STATUS_FLAT), partition_by)
    return outcomes + publish_or_fail(
        database, {UNIFIED: unified}, on_table, partition_by
    )


def publish_changes(
    database: Database, on_table: ProgressCallback | None = None
) -> list[TableOutcome]:
    """Publish the messages added, removed or changed by the last overwrite of the unified table."""
    changes = diff_messages(database.previous(UNIFIED), database.table(UNIFIED))
    return publish_or_fail(database, {CHANGES: changes}, on_table)


def export_path(folder: str, name: str) -> str:
    """Return the path of export ``name`` in ``folder``. The report is a single JSON document."""
    return (
        f"{folder}/{name}.json" if name == QUALITY_REPORT else f"{folder}/{name}.jsonl"
    )


def export_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the JSON export ``name`` and read it back. Creates ``folder`` if it is missing."""
    path = export_path(folder, name)
    write_jsonl(rows, path, replace=True)
    return read_jsonl(rows.sparkSession, path, rows.schema)


def export_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Export ``tables`` concurrently with :func:`export_table`."""
    exports = [partial(export_table, df, folder, name) for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, exports)))


def result_files(results: TransformResults) -> dict[str, DataFrame]:
    """Return the results to export when a run does not publish tables."""
    return {
        UNIFIED: results.unified_messages,
        DUPLICATES: results.duplicates,
        QUALITY_REPORT: results.quality_report,
    }
