"""Extract the message and status feeds from files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.operators.joins import union_by_name
from ticktrail.operators.normalize import conform_to_schema
from ticktrail.schemas import Feed
from ticktrail.sources import exports
from ticktrail.sources.export_files import ExportFolder
from ticktrail.workspace import new_folder_path

logger = logging.getLogger(__name__)

SOURCE_FORMATS = ("exports", "csv", "csv-lines", "parquet")

_LOGGED_FILES = 1000

# Spreadsheet CSV dialect: quotes are doubled, cells may span lines and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    null_tokens: Sequence[str] = exports.NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files of any size that share a header, failing on a header mismatch.

    Columns are strings unless ``infer_types`` is set, which costs an extra scan. With
    ``multi_line``, each file is read by one task; without it, files can be split across tasks.
    """
    reader = spark.read.options(
        **CSV_DIALECT, enforceSchema=False, inferSchema=infer_types
    )
    df = reader.csv(path, multiLine=multi_line)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: exports.token_to_null(F.col(f"`{name}`"), null_tokens)
            for name in string_columns
        }
    )


def _report_unusable(files: DataFrame, feed: Feed) -> None:
    """Log unusable ``files``, and write the full list to Parquet if it exceeds the log limit."""
    sample_rows = files.orderBy("file").take(_LOGGED_FILES + 1)
    for (file,) in sample_rows[:_LOGGED_FILES]:
        logger.warning(
            "Skipping %s: it has no header with the %s columns", file, feed.name
        )
    if len(sample_rows) > _LOGGED_FILES:
        report_path = new_folder_path(files.sparkSession, "unusable-files")
        files.write.parquet(report_path)
        logger.warning(
            "Skipping more %s files; all of them are listed in %s",
            feed.name,
            report_path,
        )


def read_export_files(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read the ``file`` and ``body`` of ``feed``'s exports in ``path``, logging unusable ones."""
    folder = ExportFolder(spark, path)
    _report_unusable(folder.unusable(feed), feed)
    return folder.bodies


def _read_source(
    spark: SparkSession,
    feed: Feed,
    path: str,
    source_format: str,
    null_tokens: Sequence[str],
) -> DataFrame:
    if source_format == "exports":
        files_df = read_export_files(spark, feed, path)
        return exports.parse_exports(files_df, feed, null_tokens=null_tokens)
    if source_format == "parquet":
        df = spark.read.parquet(path)
    else:
        df = read_csv(
            spark, path, null_tokens=null_tokens, multi_line=source_format == "csv"
        )
    return conform_to_schema(df, feed.schema, needed=[*feed.required, feed.join_key])


def extract_feed(
    spark: SparkSession,
    feed: Feed,
    paths: str | Sequence[str],
    source_format: str = "exports",
    missing_ok: bool = True,
    null_tokens: Sequence[str] = exports.NULL_TOKENS,
) -> DataFrame:
    """Read all rows under ``paths`` into the schema of ``feed``, matching columns by name.

    Args:
        source_format: ``exports`` for spreadsheet exports with per-file headers (unusable files
            are logged and skipped); ``csv`` for dumps with a shared header; ``csv-lines`` for
            such dumps with one record per line; or ``parquet``.
        missing_ok: Whether to treat a missing path as empty and log a warning. All other read
            errors are raised, so a broken source is never mistaken for an empty one.
        null_tokens: CSV values to treat as null.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"The source format must be one of {SOURCE_FORMATS}: {source_format!r}"
        )
    dfs = []
    for path in [paths] if isinstance(paths, str) else paths:
        try:
            dfs.append(_read_source(spark, feed, path, source_format, null_tokens))
        except AnalysisException as error:
            if not missing_ok or error.getCondition() != "PATH_NOT_FOUND":
                raise
            logger.warning(
                "The %s source %s does not exist; it counts as empty", feed.name, path
            )
    return (
        union_by_name(dfs)
        if dfs
        else conform_to_schema(spark.range(0).select(), feed.schema).limit(0)
    )
