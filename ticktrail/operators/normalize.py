"""Normalize column types and formats without dropping any rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ticktrail.functions.numbers import (
    FLOATING_TYPES,
    is_not_integer,
    nan_to_null,
    to_integer,
)
from ticktrail.functions.text import concat_matching_names, trim_to_null
from ticktrail.functions.times import format_time, parse_iso_time, parse_time


def _columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the given order."""
    existing = set(df.columns)
    return df.select([name for name in columns if name in existing])


def conform_to_schema(
    df: DataFrame, schema: StructType, needed: Sequence[str] = ()
) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra ones.

    Raises:
        ValueError: if any of the ``needed`` columns is missing.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in needed if name not in source_types]
    if missing:
        raise ValueError(f"The table lacks the columns {', '.join(missing)}.")

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType)
        if source_types[field.name] == field.dataType:
            return F.col(field.name)
        if field.dataType == LongType():
            return to_integer(F.col(field.name), source_types[field.name])
        if (source_types[field.name], field.dataType) == (
            TimestampType(),
            StringType(),
        ):
            return format_time(field.name)
        return F.col(field.name).try_cast(field.dataType)

    return df.select([cast_field(field).alias(field.name) for field in schema])


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim every string column and replace blank values with null."""
    string_columns = _columns_of_type(df, StringType)
    return df.withColumns({name: trim_to_null(name) for name in string_columns})


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = _columns_of_type(df, *FLOATING_TYPES)
    return df.withColumns({name: nan_to_null(F.col(name)) for name in float_columns})


def coerce_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to bigint and list those with non-integer values in ``invalid_columns``."""
    typed_columns = {name: (F.col(name), df.schema[name].dataType) for name in columns}
    invalid = concat_matching_names(
        {name: is_not_integer(*value) for name, value in typed_columns.items()}
    )
    integers = {name: to_integer(*value) for name, value in typed_columns.items()}
    return df.withColumns({**integers, "invalid_columns": invalid})


def parse_times(
    df: DataFrame, columns: Sequence[str], extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse any string columns among ``columns`` as timestamps. Unparseable values become null."""
    string_columns = [
        name for name in _columns_of_type(df, StringType) if name in columns
    ]
    return df.withColumns(
        {name: parse_time(name, extra_formats) for name in string_columns}
    )


def normalize_time_formats(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    """Convert values in ``columns`` that only ``formats`` can parse to ISO 8601; keep the rest."""

    def reformat(name: str) -> Column:
        reformatted = F.when(
            parse_time(name).isNull(), format_time(parse_time(name, formats))
        )
        return F.coalesce(reformatted, name)

    string_columns = [
        name for name in _columns_of_type(df, StringType) if name in columns
    ]
    return df.withColumns({name: reformat(name) for name in string_columns})


def parse_iso_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` as ISO 8601, preserving unparseable values in ``<column>_unparsed``."""
    parsed = df.withColumns(
        {f"{name}_unparsed": F.col(name) for name in columns}
    ).withColumns({name: parse_iso_time(name) for name in columns})
    return parsed.withColumns(
        {
            f"{name}_unparsed": F.when(F.isnull(name), F.col(f"{name}_unparsed"))
            for name in columns
        }
    )


def format_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format string or timestamp ``columns`` as uniform UTC strings that sort chronologically."""
    return parse_times(df, columns).withColumns(
        {name: format_time(name) for name in columns}
    )
