"""JSON Lines exports. Each export is a directory of part files, so tasks write in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ticktrail.operators.normalize import (
    format_times,
    normalize_nulls,
    parse_times,
    select_existing,
)


def _time_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TimestampType()]


def write_jsonl(
    df: DataFrame, path: str, fields: Sequence[str] | None = None, replace: bool = False
) -> None:
    """Write one JSON object per row to ``path``. Fails if it exists, unless ``replace`` is set.

    Each object includes every column, or only the ``fields`` present in ``df``. Nulls and NaN are
    written as ``null``, and timestamps as UTC strings with microsecond precision.
    """
    if fields is not None:
        df = select_existing(df, fields)
    formatted_df = format_times(normalize_nulls(df), _time_columns(df.schema))
    formatted_df.write.json(
        path, mode="overwrite" if replace else "error", ignoreNullFields=False
    )


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_jsonl` with ``schema``, failing on malformed records."""
    time_columns = _time_columns(schema)
    json_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in time_columns else f
            for f in schema
        ]
    )
    return parse_times(
        spark.read.json(path, schema=json_schema, mode="FAILFAST"), time_columns
    )
