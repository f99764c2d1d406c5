"""Read report inputs from a data directory that stores each table as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from ticktrail.schemas import FEEDS, MESSAGES, STATUSES
from ticktrail.sources.conventions import ParsingOptions

# Session config key for additional Spark datetime patterns, separated by "|".
TIME_FORMATS_KEY = "spark.ticktrail.timeFormats"

# Explicit schemas avoid a Spark job to read the Parquet footers.
_SCHEMAS = {
    **{feed.raw_table: feed.schema for feed in FEEDS},
    **{
        f"{feed.name}_daily": StructType(
            [*feed.schema, StructField("load_date", DateType())]
        )
        for feed in FEEDS
    },
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def with_configured_times(df: DataFrame) -> DataFrame:
    """Convert raw timestamps in the ``TIME_FORMATS_KEY`` formats to ISO 8601 for downstream use."""
    formats = df.sparkSession.conf.get(TIME_FORMATS_KEY, None)
    return ParsingOptions(
        time_formats=formats.split("|") if formats else ()
    ).with_standard_times(df)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir``."""
    reader = spark.read.schema(_SCHEMAS[table]) if table in _SCHEMAS else spark.read
    return with_configured_times(reader.parquet(table_path(data_dir, table)))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages table."""
    return read_table(spark, data_dir, MESSAGES.raw_table)


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw statuses table."""
    return read_table(spark, data_dir, STATUSES.raw_table)


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw messages and statuses tables."""
    return read_messages(spark, data_dir), read_statuses(spark, data_dir)


def read_feeds_with_loads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw messages and statuses tables, each unioned with all of its daily loads."""
    messages_df, statuses_df = (
        read_table(spark, data_dir, feed.raw_table).unionByName(
            read_table(spark, data_dir, f"{feed.name}_daily").drop("load_date")
        )
        for feed in FEEDS
    )
    return messages_df, statuses_df


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw messages and statuses tables, keyed by table name."""
    return {
        feed.raw_table: read_table(spark, data_dir, feed.raw_table) for feed in FEEDS
    }
