"""Helpers for staging tables in shared storage and indexing rows without a global window."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.session import default_settings, create_local_dataframe
from ticktrail.workspace import materialize

_STAGING_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` under ``spark.checkpoint.dir``, free its shuffle files and read it back."""
    with default_settings(df.sparkSession, _STAGING_CONF):
        return materialize(df, purpose)


def scratch_name(purpose: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a column for each field of ``struct_expr``, evaluating the struct only once."""
    temp_column = scratch_name("record")
    df = df.withColumn(temp_column, struct_expr)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add ``index_column``, a consecutive zero-based row index ordered by ``order_by``.

    Range partitions are indexed in parallel, then offset by the row counts of the preceding
    partitions. Only those counts, one per partition, are collected to the driver. Ties are broken
    by source partition id, so rows with equal sort keys can still spread across partitions.
    """
    source_column, partition_column, offset_column = map(
        scratch_name, ("origin", "part", "offset")
    )
    partitioned = df.withColumn(
        source_column, F.spark_partition_id()
    ).repartitionByRange(*order_by, source_column)
    indexed = partitioned.sortWithinPartitions(*order_by).withColumn(
        index_column, F.monotonically_increasing_id()
    )
    indexed = stage(indexed.drop(source_column), "numbered")
    indexed = indexed.withColumn(
        partition_column, F.shiftright(index_column, _ROW_BITS)
    )

    sizes = sorted(indexed.groupBy(partition_column).count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = [
        (index, start - (index << _ROW_BITS))
        for (index, _), start in zip(sizes, starts)
    ]
    offsets = create_local_dataframe(
        df.sparkSession, offsets, f"{partition_column} long, {offset_column} long"
    )
    joined = indexed.join(F.broadcast(offsets), partition_column)
    return joined.withColumn(
        index_column, F.col(index_column) + F.col(offset_column)
    ).drop(partition_column, offset_column)
