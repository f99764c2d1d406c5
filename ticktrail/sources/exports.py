"""Parse spreadsheet CSV exports whose headers vary from file to file.

Spark's CSV source assumes one column order for all files in a scan, but users add, drop and reorder
spreadsheet columns between exports. Each file is therefore loaded as one row with a ``body`` column
and mapped to the schema using its own header. This requires no shuffle and works the same way for
directories, streams and download tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.numbers import integer_from_text
from ticktrail.schemas import FEEDS, Feed

# Strings that spreadsheets and data tools use for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Types that schema inference can produce, narrowest first.
COLUMN_TYPES = ("bigint", "double", "boolean", "string")

_BYTE_ORDER_MARK = "\ufeff"

# A cell is zero or more quoted segments followed by unquoted text. Possessive quantifiers keep
# matching in linear time and constant stack space, regardless of cell length.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_CELL_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_CELL_AND_COMMA_PATTERN = rf"({_QUOTED_PATTERN}[^,]*+),"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_BOOLEAN_PATTERN = r"(?i)\A *(?:true|false) *\z"


def _body_without_bom() -> Column:
    body = F.col("body")
    return F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)


def _split_records() -> Column:
    """Split ``body`` into non-empty CSV records, starting with the header."""
    return F.regexp_extract_all(_body_without_bom(), F.lit(_RECORD_PATTERN), 0)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)


def _split_cells(record: Column) -> Column:
    cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def token_to_null(cell: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace ``cell`` with null if it exactly matches one of ``null_tokens``."""
    return F.when(~cell.isin(list(null_tokens)), cell)


def header_record() -> Column:
    """Extract the raw header record from ``body``, or an empty string if there is none."""
    return F.regexp_extract(_body_without_bom(), _RECORD_PATTERN, 0)


def _with_header(files_df: DataFrame) -> DataFrame:
    header_df = files_df.withColumn("header", header_record())
    column_names = F.when(F.col("header") != "", _split_cells(F.col("header")))
    return header_df.withColumn("header", column_names.otherwise(F.array()))


def _missing_columns(columns: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(columns)), "header")


def _has_required_columns(feed: Feed) -> Column:
    return F.size(_missing_columns([*feed.required, feed.join_key])) == 0


def _case_by_tab(expr_fn: Callable[[Feed], Column], default: Column) -> Column:
    cases = [F.when(F.col("tab") == feed.name, expr_fn(feed)) for feed in FEEDS]
    return F.coalesce(*cases, default)


def filter_usable_exports(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the files whose header has all columns required by ``feed``."""
    return _with_header(files_df).filter(_has_required_columns(feed)).drop("header")


def read_columns(
    files_df: DataFrame,
    feed: Feed,
    column_mapping: Mapping[str, str],
    passthrough_columns: Sequence[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse ``feed``'s usable exports into string columns, followed by ``passthrough_columns``.

    ``column_mapping`` maps each source heading to its output column name.
    """
    column_indexes = F.transform(
        F.lit(list(column_mapping)), lambda name: F.array_position("header", name) - 1
    )
    indexed_df = _with_header(files_df).select(
        *passthrough_columns,
        "body",
        F.when(_has_required_columns(feed), column_indexes).alias("places"),
    )
    records = F.posexplode(F.when(F.isnotnull("places"), _split_records())).alias(
        "number", "record"
    )
    records_df = indexed_df.select(*passthrough_columns, "places", records).filter(
        "number > 0"
    )
    cells = F.transform(
        _split_cells(F.col("record")), lambda cell: token_to_null(cell, null_tokens)
    )
    string_columns = (
        F.expr(f"get(cells, int(places[{index}]))").alias(name)
        for index, name in enumerate(column_mapping.values())
    )
    return records_df.withColumn("cells", cells).select(
        *string_columns, *passthrough_columns
    )


def parse_exports(
    files_df: DataFrame,
    feed: Feed,
    passthrough_columns: Sequence[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse export files into the schema of ``feed``, followed by ``passthrough_columns``.

    Files missing a required column produce no rows. Missing columns, missing cells and non-integer
    IDs become null; all other strings are left unchanged.
    """
    raw_df = read_columns(
        files_df,
        feed,
        {name: name for name in feed.columns},
        passthrough_columns,
        null_tokens,
    )
    return raw_df.withColumns({name: integer_from_text(name) for name in feed.integers})


def audit_exports(files_df: DataFrame) -> DataFrame:
    """Replace each ``body`` with a ``usable`` flag, record count, and missing and extra columns."""

    def join_names(names: Column) -> Column:
        return F.when(F.size(names) > 0, F.array_join(names, ","))

    expected_columns = _case_by_tab(lambda feed: F.lit(feed.columns), F.array())
    header_df = _with_header(files_df).withColumns(
        {
            "expected": expected_columns,
            "usable": _case_by_tab(_has_required_columns, F.lit(False)),
        }
    )
    extra_columns = F.filter("header", lambda name: ~F.array_contains("expected", name))
    is_usable = F.col("usable")
    return header_df.select(
        *(name for name in files_df.columns if name != "body"),
        is_usable,
        F.when(is_usable, F.size(_split_records()) - 1)
        .otherwise(0)
        .cast("bigint")
        .alias("record_count"),
        join_names(F.array_except("expected", "header")).alias("missing_columns"),
        F.when(is_usable, join_names(extra_columns)).alias("extra_columns"),
    )


def infer_column_types(
    files_df: DataFrame,
    group_by: Sequence[str] = ("export_id", "position"),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Infer the narrowest type that fits each column's non-null values in the usable exports.

    Results are grouped by ``column_name`` and ``group_by``, which may include columns of
    ``files_df`` and ``position``, the column's position in the header.
    """
    passthrough_columns = [name for name in group_by if name != "position"]
    is_usable = _case_by_tab(_has_required_columns, F.lit(False))
    records_df = _with_header(files_df).select(
        *passthrough_columns,
        "header",
        F.posexplode(F.when(is_usable, _split_records())).alias("number", "record"),
    )
    # Keep the header record, with null cells, so that header-only files still report their columns.
    parsed_df = records_df.withColumn(
        "cells", F.when(F.col("number") > 0, _split_cells(F.col("record")))
    )
    exploded_df = parsed_df.select(
        *passthrough_columns, "cells", F.posexplode("header").alias("at", "column_name")
    )
    cells_df = exploded_df.withColumns(
        {
            "cell": token_to_null(F.get("cells", "at"), null_tokens),
            "position": F.col("at") + 1,
        }
    )

    cell = F.col("cell")
    is_integer = cell.rlike(_INTEGER_PATTERN) & cell.try_cast("bigint").isNotNull()
    inferred_type = (
        F.when(F.count(cell) == 0, "string")
        .when(F.count_if(is_integer) == F.count(cell), "bigint")
        .when(F.every(cell.rlike(_DECIMAL_PATTERN)), "double")
        .when(F.every(cell.rlike(_BOOLEAN_PATTERN)), "boolean")
        .otherwise("string")
    )
    grouped = cells_df.groupBy(*group_by, "column_name")
    return grouped.agg(
        inferred_type.alias("inferred_type"), F.count(cell).alias("filled_cells")
    )
