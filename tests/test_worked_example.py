"""Tests against hand-calculated results for ten synthetic messages and eleven statuses."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests import helpers
from tests.helpers import assert_rows_equal
from ticktrail.operators import duplicates, quality, reconcile
from ticktrail.operators.clean import dated_messages
from ticktrail.operators.status import flatten_raw
from ticktrail.operators.unify import unify
from ticktrail.plans.transform import transform_all
from ticktrail.schemas import KNOWN_STATUSES

AS_OF = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        (1, "m1", "hello", "outbound", "2024-01-01 10:00:00"),
        (2, "m2", "hello", "inbound", "2024-01-01 10:00:30"),
        (3, "m3", "hello", None, "2024-01-01 12:00:00"),
        (4, None, "hello", "outbound", "not-a-date"),
        (5, "m5", "hello ", "outbound", "2024-01-01 10:01:00"),
        (5, "m6", "  ", "inbound", "2099-01-01 00:00:00"),
        (7, "m7", "  ", "inbound", "2024-01-02 09:00:00"),
        (None, "m8", "bye", "outbound", "2024-01-02 10:00:00"),
        (None, "m9", None, "outbound", None),
        (10, "m10", "bye", "outbound", "2024-01-02 11:00:00"),
    ]
    return helpers.messages(spark, "id uuid content direction inserted_at", rows)


@pytest.fixture(scope="module")
def statuses(spark):
    rows = [
        (101, "m1", "sent", "2024-01-01 10:00:01", "s101", 7),
        (102, "m1", "sent", "2024-01-01 10:00:05", None, 8),
        (103, "m1", "delivered", "2024-01-01 10:00:09", "s103", 7),
        (104, "m1", "read", "2024-01-01 10:05:00", "s104", 7),
        (105, "m1", "read", "2024-01-01 10:05:00", "s105", None),
        (106, "m2", "queued", "2024-01-01 10:00:31", "s106", 7),
        (107, "m3", "failed", "2024-01-01 12:00:01", "s107", 7),
        (108, "m3", "failed", "not-a-date", "s108", 7),
        (109, "m5", "sent", None, "s109", 7),
        (110, None, "sent", "2024-01-01 10:00:00", "s110", 7),
        (111, "m99", "deleted", "2024-01-01 10:00:00", "s111", 7),
    ]
    return helpers.statuses(
        spark, "id message_uuid status timestamp uuid number_id", rows
    )


@pytest.fixture(scope="module")
def results(messages, statuses):
    return transform_all(messages, statuses, AS_OF, extended_report=True)


def collect_by_uuid(df):
    return {row.message_uuid: row for row in df.collect()}


def get_status_counts(row):
    return [row[status] for status in KNOWN_STATUSES]


def test_raw_unified_table(messages, statuses):
    flat_statuses = flatten_raw(statuses)
    assert collect_by_uuid(flat_statuses).keys() == {"m1", "m2", "m3", "m5", "m99"}
    unified = collect_by_uuid(unify(messages, flat_statuses))
    m1 = unified["m1"]
    m3 = unified["m3"]
    m5 = unified["m5"]
    assert (len(unified), len(m1)) == (10, 58)
    assert get_status_counts(m1) == [2, 1, 2, 0, 0]
    assert (m1.sent_status_id, m1.sent_status_uuid, m1.sent_status_number_id) == (
        102,
        "s101",
        8,
    )
    assert (m1.read_status_id, m1.read_status_number_id) == (105, 7)
    assert (m3.failed_timestamp, m3.failed_status_id) == ("not-a-date", 108)
    assert (m5.sent, m5.sent_timestamp, m5.sent_status_id) == (1, None, 109)
    assert get_status_counts(unified["m2"]) == [0] * 5
    assert get_status_counts(unified["m7"]) == [None] * 5


def test_cleaned_unified_table(results):
    assert collect_by_uuid(results.status_flat).keys() == {"m1", "m3", "m99"}
    unified = collect_by_uuid(results.unified_messages)
    m1, m3 = unified["m1"], unified["m3"]
    assert (len(unified), len(m1)) == (8, 38)
    assert (m1.sent_timestamp, m1.sent_status_uuid) == (
        datetime(2024, 1, 1, 10, 0, 5),
        "s101",
    )
    assert (m3.failed_timestamp, m3.failed_status_id) == (
        datetime(2024, 1, 1, 12, 0, 1),
        108,
    )
    assert (
        get_status_counts(unified["m2"])
        == get_status_counts(unified["m5"])
        == [None] * 5
    )


def test_counts_are_zero_when_all_statuses_are_unknown(messages, statuses):
    unified = transform_all(
        messages, statuses.filter("status = 'queued'")
    ).unified_messages
    assert_rows_equal(unified.select(*KNOWN_STATUSES), [(0,) * 5] * 8)


def test_detects_duplicates(messages, results):
    assert_rows_equal(
        results.duplicates,
        [
            (1, "hello", "2024-01-01 10:00:00", "m1", "outbound", None),
            (2, "hello", "2024-01-01 10:00:30", "m2", "inbound", None),
            (4, "hello", "2025-01-01 00:00:00", "unknown-uuid", "outbound", None),
        ],
    )
    rejected = results.rejected_duplicates.select("id", "direction", "errors")
    assert_rows_equal(rejected, [(3, "unknown", "direction")])
    assert_rows_equal(
        duplicates.duplicates_within(dated_messages(messages)).select("id"),
        [(1,), (2,)],
    )


def test_quality_tables(messages, results):
    assert_rows_equal(quality.duplicate_message_ids(messages), [(5, 2), (None, 2)])
    assert_rows_equal(
        quality.incomplete_messages(messages).select("uuid"), zip([None, "m8", "m9"])
    )
    unmatched = reconcile.messages_without_status(results.messages, results.statuses)
    assert_rows_equal(unmatched.select("uuid"), zip([None, "m5", "m6", "m7", "m10"]))


def test_quality_report_and_score(results):
    assert_rows_equal(
        results.quality_report.drop("checks"), [(8, 9, 5, 1, 1, 1, 3, AS_OF)]
    )
    summary = quality.quality_summary(results.quality_report, AS_OF)
    assert_rows_equal(summary, [(8, 9, 60, 2, 0, "2025-01-01T00:00:00")])
