"""Data quality queries for the message and status feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.operators import quality
from ticktrail.operators.joins import union_by_name
from ticktrail.operators.profile import profile_columns
from ticktrail.operators.rules import load_checks, run_checks
from ticktrail.plans import deliver
from ticktrail.queries.cleaning import clean_messages, clean_statuses
from ticktrail.queries.support import DEFAULT_AS_OF, open_database
from ticktrail.sources.tables import read_messages, read_raw_tables, read_table
from ticktrail.workspace import new_folder_path


def _read_cleaned_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return clean_messages(spark, data_dir), clean_statuses(spark, data_dir)


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.standard_counters(*_read_cleaned_feeds(spark, data_dir))


def dq_duplicate_messages(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Rebuild the table of duplicate message ids."""
    duplicate_ids = quality.duplicate_message_ids(read_messages(spark, data_dir))
    return open_database(spark, database).write(deliver.DUPLICATE_IDS, duplicate_ids)


def dq_missing_required_fields(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Rebuild the table of messages with a missing id, uuid or insertion timestamp."""
    incomplete_df = quality.incomplete_messages(read_messages(spark, data_dir))
    return open_database(spark, database).write(
        deliver.INCOMPLETE_MESSAGES, incomplete_df
    )


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and statuses that remain after cleaning."""
    return _counters(spark, data_dir).select("total_messages", "total_statuses")


def count_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned messages that still lack a uuid or a parseable insertion timestamp."""
    counters = clean_messages(spark, data_dir).select(quality.message_counter_columns())
    return quality.sum_counters([counters.select("missing_required_fields")])


def count_invalid_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned statuses that have an unknown status value."""
    counters = clean_statuses(spark, data_dir).select(quality.status_counter_columns())
    return quality.sum_counters([counters.select("invalid_statuses")])


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four standard checks and return the value and severity of each."""
    return quality.with_standard_checks(_counters(spark, data_dir)).select(
        F.inline("checks")
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the run's quality report as a single JSON document and return its counters."""
    report = quality.quality_report(*_read_cleaned_feeds(spark, data_dir), as_of)
    folder = folder or new_folder_path(spark, "output")
    return deliver.export_table(report, folder, deliver.QUALITY_REPORT).drop("checks")


def quality_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate the standard checks into a single quality score from 0 to 100."""
    return quality.quality_summary(
        quality.with_standard_checks(_counters(spark, data_dir)), as_of
    )


def quality_trend_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the counters and score per arrival date to track data quality over time."""
    return quality.daily_quality(*_read_cleaned_feeds(spark, data_dir), as_of)


def future_timestamps(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find messages and statuses dated after ``as_of``, which suggests clock skew or a typo."""
    return quality.future_rows(*_read_cleaned_feeds(spark, data_dir), as_of)


def custom_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in the ``quality_rules`` table; adding a rule needs no code change."""
    tables = read_raw_tables(spark, data_dir)
    checks = load_checks(read_table(spark, data_dir, "quality_rules"), tables)
    return run_checks(spark, checks, tables)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, distinct values and its longest value."""
    return union_by_name(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_raw_tables(spark, data_dir).items()
    )
