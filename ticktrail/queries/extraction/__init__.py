"""Queries that extract and audit the spreadsheet exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.operators.joins import union_by_name
from ticktrail.plans.detected import column_summary, publish_detected
from ticktrail.queries.support import create_export_folder, open_database
from ticktrail.schemas import FEEDS, MESSAGES, STATUSES, Feed
from ticktrail.session import create_local_dataframe, run_concurrently
from ticktrail.sources.detection import schema_drift
from ticktrail.sources.downloads import tab_folder
from ticktrail.sources.exports import audit_exports, infer_column_types
from ticktrail.sources.feeds import extract_feed
from ticktrail.sources.tables import read_table, table_path

_COLUMN_SUMMARY_SCHEMA = (
    "tab string, column_name string, stored_type string, "
    "row_count long, filled_cells long, distinct_values long"
)


def _extract(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    folder = create_export_folder(spark, data_dir, only=feed)
    return extract_feed(spark, feed, tab_folder(folder, feed.name))


def extract_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all message exports into a common schema, regardless of each file's column order."""
    return _extract(spark, data_dir, MESSAGES)


def extract_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all status exports into a common schema, regardless of each file's column order."""
    return _extract(spark, data_dir, STATUSES)


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all statuses in ``data_dir``, including the daily loads and backfill if present."""
    tables = (STATUSES.raw_table, "statuses_daily", "statuses_backfill")
    return extract_feed(
        spark, STATUSES, [table_path(data_dir, name) for name in tables], "parquet"
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export is loadable, its record count and any missing or extra columns."""
    downloads = read_table(spark, data_dir, "sheet_exports")
    return audit_exports(downloads.select("export_id", "tab", "body"))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to expose schema drift."""
    return infer_column_types(read_table(spark, data_dir, "sheet_exports"))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most common type per tab and column, and the exports that deviate from it."""
    return schema_drift(read_table(spark, data_dir, "sheet_exports"))


def publish_detected_schema(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish all exported columns of each tab with inferred types and return a column summary."""
    target_db = open_database(spark, database)
    folder = create_export_folder(spark, data_dir)
    tasks = [
        partial(publish_detected, target_db, feed, tab_folder(folder, feed.name))
        for feed in FEEDS
    ]
    summaries = [create_local_dataframe(spark, [], _COLUMN_SUMMARY_SCHEMA)]
    for feed, columns in zip(FEEDS, run_concurrently(spark, tasks)):
        if columns:
            summary = column_summary(
                target_db.table(feed.name), [col.heading for col in columns]
            )
            summaries.append(summary.withColumn("tab", F.lit(feed.name)))
    return union_by_name(summaries)
