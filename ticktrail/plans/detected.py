"""Publish a feed using the schema inferred from its exports, so that new columns are included."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.operators.joins import union_by_name
from ticktrail.schemas import Feed
from ticktrail.session import create_local_dataframe
from ticktrail.sinks.catalog import Database
from ticktrail.sources.detection import (
    DetectedColumn,
    detect_columns,
    read_typed_records,
)
from ticktrail.sources.exports import NULL_TOKENS
from ticktrail.sources.feeds import read_export_files
from ticktrail.workspace import exists

logger = logging.getLogger(__name__)


def publish_detected(
    database: Database, feed: Feed, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> list[DetectedColumn]:
    """Overwrite the data and schema of table ``feed.name`` with the exports under ``path``.

    Returns the detected columns. If there is no usable export, returns an empty list and leaves
    the table unchanged.
    """
    columns = []
    if exists(database.spark, path):
        files = read_export_files(database.spark, feed, path)
        columns = detect_columns(files, feed, null_tokens)
    if not columns:
        logger.warning(
            "%s has no usable export, so table %s is not replaced", path, feed.name
        )
        return columns
    for header, name, _ in columns:
        if name != header:
            logger.warning("The %s column %r is stored as %r", feed.name, header, name)
    database.write(feed.name, read_typed_records(files, feed, columns, null_tokens))
    return columns


def column_summary(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Profile each column of ``df``: its header, type, and row, non-null and distinct counts."""
    columns = [
        (header, data_type) for header, (_, data_type) in zip(headers, df.dtypes)
    ]
    renamed_df = df.toDF(*(f"cell_{i}" for i in range(len(columns))))

    def cast_to_string(name: str, data_type: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so these equal values cast to the same string.
        return (F.col(name) + 0.0 if data_type == "double" else F.col(name)).cast(
            "string"
        )

    values = F.array(*(cast_to_string(*column) for column in renamed_df.dtypes))
    exploded_df = renamed_df.select(
        F.posexplode(values).alias("at", "value"), F.lit(1).alias("row")
    )
    metadata_rows = [(i, *column) for i, column in enumerate(columns)]
    metadata_df = create_local_dataframe(
        df.sparkSession, metadata_rows, "at int, column_name string, stored_type string"
    )
    # Add a placeholder row per column so that all columns appear even if the table is empty.
    counts = (
        union_by_name([exploded_df, metadata_df.select("at")])
        .groupBy("at")
        .agg(
            F.count("row").alias("row_count"),
            F.count("value").alias("filled_cells"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    return metadata_df.join(counts, "at").drop("at")
