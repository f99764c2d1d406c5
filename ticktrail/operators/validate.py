"""Row-level validation. Rules flag rows with errors; callers decide how to handle invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.numbers import is_not_integer
from ticktrail.functions.text import concat_matching_names
from ticktrail.operators.normalize import (
    conform_to_schema,
    format_times,
    normalize_strings,
)
from ticktrail.schemas import MESSAGE_DOMAINS, Feed

ERRORS = "errors"

Domains = Mapping[str, Sequence[str]]


class ValidationSplit(NamedTuple):
    """All rows of a checked table, split into valid and rejected. Rejected rows keep ``errors``."""

    valid: DataFrame
    rejected: DataFrame


def with_errors(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``errors``: the names of the rules that a row violates, or null if it is valid."""
    return df.withColumn(ERRORS, concat_matching_names(rules))


def split_by_errors(checked_df: DataFrame) -> ValidationSplit:
    """Split rows into valid and rejected DataFrames (lenient validation)."""
    return ValidationSplit(
        valid=checked_df.filter(F.isnull(ERRORS)).drop(ERRORS),
        rejected=checked_df.filter(F.isnotnull(ERRORS)),
    )


def fail_on_errors(checked_df: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing any job that reads an invalid row (strict validation)."""
    error_message = F.concat(F.lit("Record is invalid in: "), F.col(ERRORS))
    # Assert inside a filter so that column pruning cannot remove the check.
    return checked_df.filter(F.assert_true(F.isnull(ERRORS), error_message).isNull())


def check_feed(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Flag rows with a null required column or a non-integer value in an integer column."""
    rules = {}
    for name in feed.columns:
        is_invalid = F.isnull(name) if name in feed.required else None
        if name in feed.integers:
            type_mismatch = is_not_integer(F.col(name), staged_df.schema[name].dataType)
            is_invalid = (
                type_mismatch if is_invalid is None else is_invalid | type_mismatch
            )
        if is_invalid is not None:
            rules[name] = is_invalid
    return with_errors(staged_df, rules)


def split_checked_feed(checked_df: DataFrame, feed: Feed) -> ValidationSplit:
    """Split the result of :func:`check_feed` and cast the valid rows to the feed schema."""
    valid_df, rejected_df = split_by_errors(checked_df)
    return ValidationSplit(conform_to_schema(valid_df, feed.schema), rejected_df)


def _domain_rules(domains: Domains) -> dict[str, Column]:
    return {name: ~F.col(name).isin("", *allowed) for name, allowed in domains.items()}


def check_domains(df: DataFrame, domains: Domains = MESSAGE_DOMAINS) -> DataFrame:
    """Flag rows with a categorical value outside its domain. Nulls and empty strings are valid."""
    return with_errors(df, _domain_rules(domains))


def domain_violations(
    df: DataFrame, id_cols: Sequence[str], domains: Domains = MESSAGE_DOMAINS
) -> DataFrame:
    """Return one row per :func:`check_domains` violation, with its ids, column name and value."""
    rules = _domain_rules(domains)
    invalid_df = with_errors(df, rules).filter(F.isnotnull(ERRORS))
    bad_values = invalid_df.withColumns(
        {name: F.when(rules[name], F.col(name)) for name in rules}
    )
    return bad_values.unpivot(
        list(id_cols), list(rules), "column_name", "bad_value"
    ).filter(F.isnotnull("bad_value"))


def check_compact_records(records: DataFrame) -> DataFrame:
    """Trim strings, format timestamps and validate categorical columns in compact records."""
    timestamp_cols = [
        name for name, data_type in records.dtypes if data_type == "timestamp"
    ]
    return check_domains(format_times(normalize_strings(records), timestamp_cols))
