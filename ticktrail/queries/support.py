"""Shared defaults and helpers for the built-in queries."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.operators.joins import union_by_name
from ticktrail.operators.validate import ValidationSplit
from ticktrail.schemas import Feed
from ticktrail.session import run_concurrently
from ticktrail.sinks.catalog import Database
from ticktrail.sources.downloads import unpack_downloads
from ticktrail.sources.tables import read_table
from ticktrail.workspace import new_folder_path

logger = logging.getLogger(__name__)

# Default run timestamp, fixed so that query results are reproducible.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def new_database(spark: SparkSession) -> Database:
    """Return a handle to a uniquely named database in shared storage, without creating it."""
    return Database(
        spark, f"ticktrail_{uuid.uuid4().hex}", new_folder_path(spark, "database")
    )


def open_database(spark: SparkSession, name: str | None) -> Database:
    """Get or create the database ``name``, or create a new one if no name is given."""
    return (Database(spark, name) if name else new_database(spark)).create()


def store_split(
    database: Database, table: str, split: ValidationSplit
) -> ValidationSplit:
    """Overwrite ``table`` with the valid rows and ``<table>_rejected`` with the rejected rows."""
    quarantine_table = f"{table}_rejected"

    def write_rejected() -> DataFrame:
        rejected_df = database.write(quarantine_table, split.rejected)
        if count := rejected_df.count():
            logger.warning(
                "Rejected %d rows; see %s.%s", count, database.name, quarantine_table
            )
        return rejected_df

    write_tasks = [lambda: database.write(table, split.valid), write_rejected]
    return ValidationSplit(*run_concurrently(database.spark, write_tasks))


def count_rows(
    tables: Mapping[str, DataFrame], name_column: str, count_column: str
) -> DataFrame:
    """Return one row per table with its name and row count."""
    return union_by_name(
        df.agg(F.lit(name).alias(name_column), F.count("*").alias(count_column))
        for name, df in tables.items()
    )


def create_export_folder(
    spark: SparkSession, data_dir: str, only: Feed | None = None, named: bool = False
) -> str:
    """Unpack ``sheet_exports``, optionally for one feed, into a new folder and return its path."""
    downloads = read_table(spark, data_dir, "sheet_exports")
    folder = new_folder_path(spark, "exports")
    selected_downloads = (
        downloads.filter(F.col("tab") == only.name) if only else downloads
    )
    unpack_downloads(selected_downloads, folder, named)
    return folder
