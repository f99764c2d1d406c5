"""Tests for validation modes, schema conformance and configurable checks."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import helpers
from tests.helpers import assert_rows_equal, rows_of
from ticktrail.operators import validate
from ticktrail.operators.normalize import conform_to_schema
from ticktrail.operators.quality import check_result, with_score
from ticktrail.operators.rules import Check, run_checks
from ticktrail.queries.support import open_database
from ticktrail.queries.validation import validate_raw_statuses, validate_unified_records
from ticktrail.schemas import STATUSES
from ticktrail.session import create_local_dataframe


def test_valid_and_rejected_tables_match_validation_results(spark, odd_data):
    database = open_database(spark, None)
    results = validate_raw_statuses(spark, odd_data, database.name)
    valid = database.table("statuses")
    rejected = database.table("statuses_rejected")
    assert valid.schema == STATUSES.schema
    assert valid.count() == results.filter("valid").count() > 0
    assert rows_of(rejected, "id", "errors") == rows_of(
        results.filter("NOT valid"), "id", "errors"
    )


def test_strict_mode_passes_valid_rows_and_raises_on_invalid_rows(spark):
    validated = validate.check_domains(
        helpers.messages(spark, "direction", zip(["inbound", "up"]))
    )
    assert validate.fail_on_errors(validated.limit(1)).count() == 1
    with pytest.raises(PySparkException, match="invalid in: direction"):
        validate.fail_on_errors(validated).count()


def test_strict_mode_fails_the_job(spark, odd_data):
    with pytest.raises(Exception, match="Record is invalid"):
        validate_unified_records(spark, odd_data, strict=True)


def test_conform_to_schema_adds_drops_and_casts_columns(spark):
    noon = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    source_schema = "note string, id double, number_id string, timestamp timestamp"
    df = create_local_dataframe(spark, [("x", 7.0, "12.5", noon)], source_schema)
    conformed = conform_to_schema(df, STATUSES.schema)
    assert conformed.schema == STATUSES.schema
    assert_rows_equal(conformed, [(7, None, "2024-05-01 12:00:00", *[None] * 6)])
    with pytest.raises(ValueError, match="message_uuid"):
        conform_to_schema(df, STATUSES.schema, needed=["id", "message_uuid"])


@pytest.mark.parametrize(
    ("severities", "score"),
    [(["error"] * 6, 0), (["error", "warning"], 75), (["critical"], 100)],
)
def test_quality_score_by_severity(spark, severities, score):
    checks = [
        check_result("check", "count", F.lit(1), None, severity)
        for severity in severities
    ]
    report = spark.range(1).select(F.array(*checks).alias("checks"))
    assert with_score(report).first().data_quality_score == score


def test_checks_accept_arbitrary_predicates(spark):
    is_low = F.col("id") < 2
    checks = [
        Check("low", "numbers", is_low),
        Check("share", "numbers", is_low, "percentage", "error"),
        Check("negative", "numbers", F.col("id") < 0, "flag"),
        Check("elsewhere", "letters", is_low),
    ]
    results = run_checks(spark, checks, {"numbers": spark.range(3)})
    assert_rows_equal(
        results.select("check_name", "value", "severity"),
        [
            ("low", 2, "warning"),
            ("share", 66, "error"),
            ("negative", 0, "info"),
            ("elsewhere", None, "warning"),
        ],
    )
