"""Streaming file sources, and replay of stored tables as file streams."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from ticktrail.schemas import Feed
from ticktrail.session import limit_listing_parallelism
from ticktrail.sources.downloads import unpack_downloads
from ticktrail.sources.export_files import (
    FILE_AND_BODY_EXPRS,
    WHOLE_FILE_OPTIONS,
    ExportFolder,
    parse_file_names,
)
from ticktrail.sources.tables import with_configured_times
from ticktrail.workspace import create_folder, list_names, list_input_files, rename


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    limit_listing_parallelism(spark)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files in ``folder``, recursively."""
    return with_configured_times(
        _stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def stream_export_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file`` and ``body`` of each spreadsheet export in ``folder``, recursively."""
    files_df = _stream_reader(spark, files_per_batch).load(
        folder, "text", **WHOLE_FILE_OPTIONS
    )
    return files_df.selectExpr(*FILE_AND_BODY_EXPRS)


def _batch_size(total: int, num_batches: int) -> int:
    """Return the batch size needed to process ``total`` rows or files in ``num_batches``."""
    return max(math.ceil(total / num_batches), 1)


class _LandingFolder:
    """A streaming source directory in which each write becomes visible only once complete."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._pending = f"{folder}/pending"
        self.path = f"{folder}/arrived"
        create_folder(spark, self.path)

    def deliver(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a staging path, move the output into place and return its path."""
        name = uuid.uuid4().hex
        write_fn(f"{self._pending}/{name}")
        rename(self._spark, f"{self._pending}/{name}", f"{self.path}/{name}")
        return f"{self.path}/{name}"


def replay(
    spark: SparkSession, feed: Feed, path: str, num_batches: int, folder: str
) -> DataFrame:
    """Replay the stored ``feed`` as a stream, to backfill or catch up a streaming job.

    File streams read whole files, so the table is rewritten as smaller files in a landing directory
    under ``folder``. Each call adds only the source files not yet copied, to be read in about
    ``num_batches`` micro-batches.
    """
    landing = _LandingFolder(spark, folder)
    source_df = spark.read.schema(feed.schema).parquet(path)
    landing_reader = spark.read.schema(StructType().add("source_file", StringType()))
    copied_files_df = landing_reader.parquet(
        landing.path, recursiveFileLookup=True
    ).distinct()
    new_df = source_df.withColumn("source_file", F.col("_metadata.file_path"))
    new_df = new_df.join(copied_files_df, "source_file", "left_anti")
    files_per_batch = None
    # Emit a first batch even for an empty table, so the job can create its empty output tables.
    if (row_count := new_df.count()) or not list_names(spark, landing.path):
        writer = new_df.write.option(
            "maxRecordsPerFile", _batch_size(row_count, num_batches)
        )
        file_count = list_input_files(
            landing_reader.parquet(landing.deliver(writer.parquet))
        ).count()
        files_per_batch = _batch_size(file_count, num_batches)
    return stream_parquet(spark, landing.path, feed.schema, files_per_batch)


def replay_downloads(downloads: DataFrame, num_batches: int, folder: str) -> DataFrame:
    """Replay the ``downloads`` table as a stream of export files. See :func:`replay`."""
    spark = downloads.sparkSession
    landing = _LandingFolder(spark, folder)
    unpacked_df = parse_file_names(ExportFolder(spark, landing.path).files())
    new_df = downloads.join(
        unpacked_df, downloads.export_id.eqNullSafe(unpacked_df.export_id), "left_anti"
    )
    file_count = new_df.count()
    # Open the stream before writing files: opening lists the directory and discards the result.
    stream_df = stream_export_files(
        spark,
        landing.path,
        _batch_size(file_count, num_batches) if file_count else None,
    )
    if file_count:
        landing.deliver(partial(unpack_downloads, new_df, named=True))
    return stream_df
