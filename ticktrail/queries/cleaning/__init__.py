"""Individual cleaning steps that drop untrackable rows and cast columns to their expected types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktrail.functions.times import format_time
from ticktrail.operators import clean, normalize, unify
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.sources.tables import read_messages, read_statuses, read_table


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have an id and an insertion time, with timestamps parsed."""
    return clean.clean_messages(read_messages(spark, data_dir))


def clean_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses that have a message key, status and event time, with timestamps parsed."""
    return clean.clean_statuses(read_statuses(spark, data_dir))


def filter_known_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned statuses with a known value, the input to the cleaned status table."""
    return clean.known_statuses(clean_statuses(spark, data_dir))


def filter_keyed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses that have a message key, the input to the raw status table."""
    return clean.keyed_statuses(read_statuses(spark, data_dir))


def project_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename message columns to match the unified table."""
    return unify.project_messages(read_messages(spark, data_dir))


def project_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily status loads, dropping columns outside the status log schema."""
    return normalize.select_existing(
        read_table(spark, data_dir, "statuses_daily"), STATUSES.columns
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform staged messages with inferred types to the message feed schema."""
    return normalize.conform_to_schema(
        read_table(spark, data_dir, "messages_staged"), MESSAGES.schema
    )


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim Unicode whitespace from all message string columns and convert blanks to null."""
    return normalize.normalize_strings(read_messages(spark, data_dir))


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN values left by type inference in staged statuses with null."""
    return normalize.normalize_nulls(read_table(spark, data_dir, "statuses_staged"))


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string and float ids in staged statuses to integers, and flag invalid ones."""
    staged_df = read_table(spark, data_dir, "statuses_staged")
    return normalize.coerce_integers(staged_df, STATUSES.integers)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four timestamp columns of all messages. Unparseable values become null."""
    return normalize.parse_times(read_messages(spark, data_dir), MESSAGES.times)


def parse_iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four message timestamps as ISO 8601 only, keeping the raw string on failure."""
    parsed_df = normalize.parse_iso_times(
        read_messages(spark, data_dir), MESSAGES.times
    )
    output_cols = [
        name for column in MESSAGES.times for name in (column, f"{column}_unparsed")
    ]
    return parsed_df.select("id", "uuid", *output_cols)


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize mixed-format status timestamps to one string format that sorts chronologically."""
    parsed_df = normalize.parse_times(read_statuses(spark, data_dir), STATUSES.times)
    with_iso = parsed_df.withColumn("timestamp_iso", format_time("timestamp", "T"))
    return normalize.format_times(with_iso, STATUSES.times)
