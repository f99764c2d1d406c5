"""Column expressions that parse integers from spreadsheet exports and type-inferred columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

FLOATING_TYPES = (DoubleType, FloatType)

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
_BIGINT_LIMIT = float(2**63)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Readers that infer types use NaN for missing values."""
    return F.when(~F.isnan(number), number)


def integer_from_text(text: Column | str) -> Column:
    """Parse text such as ``12``, `` +12 `` or ``12.0`` as a bigint; return null otherwise."""
    digits = F.regexp_extract(text, _INTEGER_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def integer_from_float(number: Column) -> Column:
    """Cast ``number`` to bigint without rounding; return null if fractional or out of range."""
    in_range = (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT)
    return F.when(in_range & (number == F.rint(number)), number.try_cast("bigint"))


def to_integer(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` from ``data_type`` to bigint; return null unless it is an exact integer."""
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    if isinstance(data_type, FLOATING_TYPES):
        return integer_from_float(value)
    return integer_from_text(value.cast("string"))


def is_not_integer(value: Column, data_type: DataType) -> Column:
    """Check whether ``value`` is present (neither null nor NaN) but not an exact integer."""
    normalized = nan_to_null(value) if isinstance(data_type, FLOATING_TYPES) else value
    return normalized.isNotNull() & to_integer(value, data_type).isNull()
