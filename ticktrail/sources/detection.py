"""Schema inference and schema drift detection for spreadsheet exports."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktrail.operators.joins import skew_join, union_by_name
from ticktrail.schemas import Feed
from ticktrail.sources.exports import (
    COLUMN_TYPES,
    NULL_TOKENS,
    infer_column_types,
    read_columns,
)
from ticktrail.workspace import materialize

# More columns than this indicates malformed exports rather than a queryable table.
MAX_COLUMNS = 10_000


class DetectedColumn(NamedTuple):
    """A source column ``heading`` with its output ``name`` and inferred ``data_type``."""

    heading: str
    name: str
    data_type: str


def _unique_column_names(headings: Sequence[str]) -> list[str]:
    """Add a numeric suffix to ``headings`` that are empty or case-insensitive duplicates."""
    reserved = {heading.lower() for heading in headings}
    used = {""}
    names = []
    for name in headings:
        if name.lower() in used:
            candidates = (f"{name}_{suffix}" for suffix in itertools.count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in reserved | used
            )
        used.add(name.lower())
        names.append(name)
    return names


def detect_columns(
    files_df: DataFrame, feed: Feed, null_tokens: Sequence[str] = NULL_TOKENS
) -> list[DetectedColumn]:
    """Infer column names and types from all usable export files, without sampling.

    Columns in the feed schema come first, followed by the rest sorted by name. Spark column names
    are case-insensitive, so given ``Note`` and ``note``, the second is stored as ``note_2``.

    Raises:
        ValueError: If there are more than ``MAX_COLUMNS`` columns.
    """
    types_df = infer_column_types(
        files_df.withColumn("tab", F.lit(feed.name)), (), null_tokens
    )
    types = {
        row.column_name: row.inferred_type for row in types_df.take(MAX_COLUMNS + 1)
    }
    if len(types) > MAX_COLUMNS:
        raise ValueError(
            f"The {feed.name} exports name more than {MAX_COLUMNS} columns."
        )
    feed_columns = [name for name in feed.columns if name in types]
    headings = feed_columns + sorted(types.keys() - feed_columns)
    return [
        DetectedColumn(heading, name, types[heading])
        for heading, name in zip(headings, _unique_column_names(headings))
    ]


def read_typed_records(
    files_df: DataFrame,
    feed: Feed,
    columns: Sequence[DetectedColumn],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read all records from usable export files, using the names and types in ``columns``."""
    aliases = {column.heading: f"cell_{index}" for index, column in enumerate(columns)}
    raw_df = read_columns(files_df, feed, aliases, null_tokens=null_tokens)
    return raw_df.select(
        [
            F.col(aliases[heading]).cast(data_type).alias(name)
            for heading, name, data_type in columns
        ]
    )


def schema_drift(downloads: DataFrame) -> DataFrame:
    """Report type drift per tab and column: one baseline row, plus one per file that differs.

    The baseline ``usual_type`` is the most common type across files; ties go to the narrowest.
    ``files`` counts the files that have the row's ``inferred_type`` and at least one non-null value
    in that column.
    """
    column_keys = ["tab", "column_name"]
    file_keys = ["export_id", "file_name"]
    # Rereading one row per file and column is far cheaper than parsing the exports twice.
    file_types_df = materialize(
        infer_column_types(downloads, ["tab", *file_keys]), "column-types"
    )
    has_values = F.col("filled_cells") > 0
    type_counts_df = file_types_df.groupBy(*column_keys, "inferred_type").agg(
        F.count_if(has_values).alias("files")
    )
    type_width = F.array_position(F.lit(list(COLUMN_TYPES)), F.col("inferred_type"))
    frequency_window = Window.partitionBy(column_keys).orderBy(
        F.desc("files"), type_width
    )
    usual_type = F.first("inferred_type").over(frequency_window).alias("usual_type")
    types_df = type_counts_df.select(*column_keys, usual_type, "inferred_type", "files")
    is_usual_type = F.col("inferred_type") == F.col("usual_type")
    drifted_df = skew_join(
        file_types_df.filter(has_values),
        types_df.filter(~is_usual_type),
        [*column_keys, "inferred_type"],
        "inner",
    )
    return union_by_name(
        [
            types_df.filter(is_usual_type),
            drifted_df.select(*types_df.columns, *file_keys),
        ]
    )
