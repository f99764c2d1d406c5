"""Queries that write tables and files. Each returns its output as read back from storage."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.plans import deliver
from ticktrail.plans.transform import TransformResults, transform_all
from ticktrail.queries.support import DEFAULT_AS_OF, count_rows, open_database
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.sources.feeds import CSV_DIALECT, extract_feed
from ticktrail.sources.tables import (
    read_feeds,
    read_messages,
    read_raw_tables,
    read_statuses,
    read_table,
)
from ticktrail.workspace import new_folder_path


def _run_transforms(
    spark: SparkSession, data_dir: str, as_of: datetime, extended: bool = False
) -> TransformResults:
    return transform_all(*read_feeds(spark, data_dir), as_of, extended_report=extended)


def write_table_replace(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the raw status table with the extracted statuses."""
    return open_database(spark, database).write(
        STATUSES.raw_table, read_statuses(spark, data_dir)
    )


def materialize_query(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the raw status table, then materialize event counts by number and status using SQL."""
    target_db = open_database(spark, database)
    target_db.write(STATUSES.raw_table, read_statuses(spark, data_dir))
    table = target_db.qualified(STATUSES.raw_table)
    query = f"SELECT number_id, status, count(*) AS events FROM {table} GROUP BY number_id, status"
    return target_db.materialize("events_by_number", query)


def scan_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Round-trip the messages through CSV to show what the format fails to preserve."""
    path = f"{folder or new_folder_path(spark, 'output')}/{MESSAGES.raw_table}-{uuid.uuid4().hex}.csv"
    read_messages(spark, data_dir).write.options(**CSV_DIALECT).csv(path)
    return extract_feed(spark, MESSAGES, path, "csv")


def export_raw_jsonl(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export both raw feeds losslessly as JSON Lines and return the messages."""
    raw_tables = read_raw_tables(spark, data_dir)
    return deliver.export_tables(
        raw_tables, folder or new_folder_path(spark, "output")
    )[MESSAGES.raw_table]


def write_jsonl(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the cleaned unified table as JSON Lines, with explicit nulls and exact timestamps."""
    unified_df = _run_transforms(spark, data_dir, DEFAULT_AS_OF).unified_messages
    return deliver.export_table(
        unified_df, folder or new_folder_path(spark, "output"), deliver.UNIFIED
    )


def write_records_jsonl(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the duplicate records as JSON Lines, each with all six keys."""
    duplicates = _run_transforms(spark, data_dir, as_of).duplicates
    return deliver.export_table(
        duplicates, folder or new_folder_path(spark, "output"), deliver.DUPLICATES
    )


def write_report_json(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the extended quality report as nested JSON and return one row per check."""
    report = _run_transforms(spark, data_dir, as_of, extended=True).quality_report
    folder = folder or new_folder_path(spark, "output")
    exported_df = deliver.export_table(report, folder, deliver.QUALITY_REPORT)
    return exported_df.select("*", F.inline("checks")).drop("checks")


def export_results(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the three transform outputs as files and return the record count of each."""
    outputs = deliver.result_files(_run_transforms(spark, data_dir, as_of))
    exported_tables = deliver.export_tables(
        outputs, folder or new_folder_path(spark, "output")
    )
    return count_rows(exported_tables, "output_name", "record_count")
