"""Boundary-condition tests for the reports, using small synthetic inputs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql.types import StructType

from tests import helpers
from ticktrail.analytics import conversations, delivery, engagement, latency

NOON = datetime(2024, 12, 2, 12)
TICK = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)


def assert_table(df, expected_schema, expected_rows):
    assert (
        df.schema.simpleString() == StructType.fromDDL(expected_schema).simpleString()
    )
    helpers.assert_rows_equal(df, expected_rows)


def make_messages_df(spark, *rows):
    """Build messages from (user, direction, time) rows, with ids 1, 2, ... and uuids m1, m2, ..."""
    columns = "id uuid masked_from_addr masked_addressees direction inserted_at"
    message_rows = [
        (
            i,
            f"m{i}",
            user,
            user,
            f"{direction}bound",
            str(time),
            "template",
            "Hi",
            "STACK",
        )
        for i, (user, direction, time) in enumerate(rows, 1)
    ]
    return helpers.messages(
        spark, f"{columns} message_type content author_type", message_rows
    )


def events(spark, *rows):
    return helpers.statuses(
        spark, "message_uuid status timestamp", [(*r, str(NOON)) for r in rows]
    )


def test_session_continues_after_gap_of_exactly_thirty_minutes(spark):
    second_time = NOON + HALF_HOUR
    third_time = NOON + 2 * HALF_HOUR + TICK
    assert_table(
        conversations.sessionize_messages(
            make_messages_df(
                spark,
                ("a", "out", NOON),
                ("a", "in", second_time),
                ("a", "in", third_time),
            )
        ),
        """user_addr string, session_start timestamp, session_end timestamp, inbound long,
        outbound long, user_initiated boolean""",
        [
            ("a", NOON, second_time, 1, 1, False),
            ("a", third_time, third_time, 1, 0, True),
        ],
    )


def test_resend_is_strictly_later_and_within_one_day(spark):
    failures = [(user, "out", NOON) for user in "abc"]
    retries = [
        ("a", "out", NOON + DAY),
        ("b", "out", NOON + DAY + TICK),
        ("c", "out", NOON),
    ]
    statuses = events(
        spark, ("m1", "failed"), ("m2", "failed"), ("m3", "failed"), ("m4", "read")
    )
    assert_table(
        delivery.compute_resend_outcomes(
            make_messages_df(spark, *failures, *retries), statuses
        ),
        """uuid string, masked_addressees string, content string, sent_at timestamp,
        resend_uuid string, resend_at timestamp, resend_arrived boolean""",
        [
            ("m1", "a", "Hi", NOON, "m4", NOON + DAY, True),
            ("m2", "b", "Hi", NOON, None, None, None),
            ("m3", "c", "Hi", NOON, None, None, None),
        ],
    )


def test_reply_is_strictly_later_and_within_one_day(spark):
    sends = [(user, "out", NOON) for user in "aabc"]
    replies = [
        ("a", "in", NOON + DAY),
        ("b", "in", NOON + DAY + TICK),
        ("c", "in", NOON),
    ]
    messages = make_messages_df(spark, *sends, *replies)
    assert_table(
        conversations.compute_template_effectiveness(
            messages, events(spark, ("m3", "read"))
        ),
        """content string, sends long, recipients long, read long, replied long, read_rate double,
        reply_rate double""",
        [("Hi", 4, 3, 1, 2, 0.25, 0.5)],
    )


def test_response_is_strictly_later_with_ties_broken_by_lowest_id(spark):
    later = NOON + TICK
    responses = [("a", "out", NOON), ("a", "out", later), ("a", "out", later)]
    assert_table(
        conversations.compute_response_times(
            make_messages_df(spark, ("a", "in", NOON), ("a", "in", later), *responses)
        ),
        """id long, user_addr string, received_at timestamp, response_id long,
        response_author_type string, responded_at timestamp, wait_seconds double""",
        [
            (1, "a", NOON, 4, "STACK", later, 0.000001),
            (2, "a", later, None, None, None, None),
        ],
    )


def test_failure_spike_exceeds_three_times_prior_week_rate(spark):
    daily_counts = [
        (1, 1, 1, 9),
        (1, 8, 3, 7),
        (2, 1, 1, 9),
        (2, 8, 3, 5),
        (3, 1, 1, 9),
        (3, 9, 3, 0),
    ]
    rows = [
        (number_id, status, f"2024-12-0{day}")
        for number_id, day, failed, delivered in daily_counts
        for status in ["failed"] * failed + ["delivered"] * delivered
    ]
    assert_table(
        delivery.detect_failure_spikes(
            helpers.statuses(spark, "number_id status timestamp", rows)
        ),
        """number_id long, day date, outcomes long, failed long, failure_rate double,
        baseline_rate double, spike boolean""",
        [
            *(
                (number_id, date(2024, 12, 1), 10, 1, 0.1, None, False)
                for number_id in (1, 2, 3)
            ),
            (1, date(2024, 12, 8), 10, 3, 0.3, 0.1, False),
            (2, date(2024, 12, 8), 8, 3, 0.375, 0.1, True),
            (3, date(2024, 12, 9), 3, 3, 1.0, None, False),
        ],
    )


def test_rolling_windows_end_after_seven_and_twenty_eight_days(spark):
    day_offsets = {"a": 0, "b": 6, "c": 7, "d": 27, "e": 28}
    messages = make_messages_df(
        spark, *((user, "in", NOON + days * DAY) for user, days in day_offsets.items())
    )
    assert_table(
        engagement.compute_rolling_active_users(messages),
        "day date, active_1d long, active_7d long, active_28d long, stickiness double",
        [
            (date(2024, 12, 2), 1, 1, 1, 1.0),
            (date(2024, 12, 8), 1, 2, 2, 0.5),
            (date(2024, 12, 9), 1, 2, 3, 1 / 3),
            (date(2024, 12, 29), 1, 1, 4, 0.25),
            (date(2024, 12, 30), 1, 2, 4, 0.25),
        ],
    )


def test_funnel_distinguishes_null_groups_from_rollup_totals(spark):
    message_attrs = [("a", "STACK", "text"), ("b", "STACK", None), ("c", None, None)]
    rows = [(*attrs, 1, "soon", "outbound") for attrs in message_attrs]
    columns = "uuid author_type message_type id inserted_at direction"
    messages = helpers.messages(spark, columns, rows)
    statuses = events(
        spark, ("a", "read"), ("a", "failed"), ("b", "sent"), ("b", "failed")
    )
    assert_table(
        delivery.compute_delivery_funnel(messages, statuses),
        """level string, author_type string, message_type string, messages long, reached_sent long,
        reached_delivered long, reached_read long, failed_undelivered long, read_rate double""",
        [
            ("detail", "STACK", "text", 1, 1, 1, 1, 0, 1.0),
            ("detail", "STACK", None, 1, 1, 0, 0, 1, None),
            ("detail", None, None, 1, 0, 0, 0, 0, None),
            ("author", "STACK", None, 2, 2, 1, 1, 1, 1.0),
            ("author", None, None, 1, 0, 0, 0, 0, None),
            ("total", None, None, 3, 2, 1, 1, 1, 1.0),
        ],
    )


def test_median_of_waits_within_one_day_interpolates_for_even_count(spark):
    waits = [-1, 0, 10, 25, 86_400, 86_401]
    rows = [
        (str(wait), status, str(NOON + timedelta(seconds=seconds)))
        for wait in waits
        for status, seconds in (("sent", 0), ("read", wait))
    ]
    assert_table(
        latency.compute_read_rates_by_send_time(
            helpers.statuses(spark, "message_uuid status timestamp", rows)
        ),
        """weekday int, hour int, messages long, read_in_day long, read_rate double,
        median_wait_seconds double""",
        [(1, 12, 6, 4, 4 / 6, 17.5)],
    )
