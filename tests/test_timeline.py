"""Tests comparing the time-bucketed timeline operators with brute-force implementations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.helpers import assert_rows_equal
from ticktrail.operators.duplicates import duplicates_within
from ticktrail.session import create_local_dataframe


def draw(seed, count=300):
    """Generate random (key, time, number) rows with many ties and gaps close to one minute."""
    rng = random.Random(seed)
    start = datetime(1969, 12, 31, 23)
    return [
        (
            rng.choice("aaaabbcdefg"),
            start
            + timedelta(
                seconds=30 * rng.randrange(240), microseconds=rng.randint(-1, 1)
            ),
            row_id,
        )
        for row_id in range(count)
    ]


def make_timeline_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "key string, time timestamp, number long"
    )


@pytest.mark.parametrize("minutes", [0, 1, 2.5])
def test_duplicates_within_window_match_brute_force(spark, minutes):
    rows, window = draw(6), timedelta(minutes=minutes)
    messages = make_timeline_df(spark, rows).toDF("content", "inserted_at", "id")
    expected = [
        (key, time, row_id)
        for key, time, row_id in rows
        if any(k == key and i != row_id and abs(t - time) <= window for k, t, i in rows)
    ]
    assert 0 < len(expected) < len(rows)
    assert_rows_equal(duplicates_within(messages, window), expected)
