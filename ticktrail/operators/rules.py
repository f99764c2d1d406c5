"""User-defined quality checks, configured in a rules table or as predicates in code."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ticktrail.functions.text import is_blank
from ticktrail.operators.joins import union_by_name
from ticktrail.operators.quality import check_result

logger = logging.getLogger(__name__)

CHECK_TYPES = ("count", "flag", "percentage", "boolean")


@dataclass(frozen=True)
class Check:
    """A row-level check on ``table``; ``violated`` is None if the rule is invalid.

    Depending on ``check_type``, the value is the number of violating rows (``count``), their
    percentage rounded down (``percentage``), or 1 if there are any (``flag``, ``boolean``).
    """

    name: str
    table: str
    violated: Column | None
    check_type: str = "count"
    severity: str = "warning"
    description: str | None = None


def _violation_condition(rule: Row) -> Column | None:
    escaped_name = rule.column_name.replace("`", "``")
    value = F.col(f"`{escaped_name}`").cast("string")
    if rule.test_kind == "is_null":
        return value.isNull()
    if rule.test_kind == "is_blank":
        return is_blank(value)
    if rule.test_kind == "not_in" and rule.allowed_values is not None:
        allowed = [text for text in rule.allowed_values if text is not None]
        return value.isNotNull() & ~value.isin(allowed)
    if rule.test_kind == "longer_than" and rule.max_length is not None:
        return F.length(value) > rule.max_length
    return None


def load_checks(rules: DataFrame, tables: Mapping[str, DataFrame]) -> list[Check]:
    """Build checks on ``tables`` from ``rules``, a config table small enough to collect.

    A rule has a ``check_name``, ``check_type``, ``severity`` and ``description``, and tests the
    ``column_name`` of its ``source_table`` as a string. Its ``test_kind`` is ``is_null``,
    ``is_blank``, ``not_in`` (the array ``allowed_values``) or ``longer_than`` (``max_length``).
    """
    checks = []
    for rule in rules.collect():
        table = tables.get(rule.source_table)
        column_exists = table is not None and rule.column_name in table.columns
        checks.append(
            Check(
                name=rule.check_name,
                table=rule.source_table,
                violated=_violation_condition(rule) if column_exists else None,
                check_type=rule.check_type,
                severity=rule.severity,
                description=rule.description,
            )
        )
    return checks


def _check_value(check: Check) -> Column:
    violations = F.count_if(check.violated)
    if check.check_type == "count":
        return violations
    if check.check_type == "percentage":
        return F.call_function(
            "div", violations * 100, F.greatest(F.count("*"), F.lit(1))
        )
    return F.least(violations, F.lit(1))


def _build_result(check: Check, value: Column) -> Column:
    return check_result(
        check.name, check.check_type, value, check.description, check.severity
    )


def run_checks(
    spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run all checks with a single scan of each table and return one row per check.

    A check that cannot be evaluated gets a null value and does not block the others.
    """
    results_by_table: dict[str, list[Column]] = {}
    skipped = []
    for check in checks:
        if (
            check.violated is not None
            and check.table in tables
            and check.check_type in CHECK_TYPES
        ):
            results_by_table.setdefault(check.table, []).append(
                _build_result(check, _check_value(check))
            )
        else:
            logger.warning("Quality check %s cannot be evaluated", check.name)
            skipped.append(_build_result(check, F.lit(None)))

    result_dfs = [
        tables[name].agg(F.array(*results).alias("checks"))
        for name, results in results_by_table.items()
    ]
    result_type = (
        "array<struct<check_name string, check_type string, value bigint,"
        " description string, severity string>>"
    )
    one_row = spark.range(1, numPartitions=1)
    result_dfs.append(
        one_row.select(F.array(*skipped).cast(result_type).alias("checks"))
    )
    return union_by_name(result_dfs).select(F.inline("checks"))
