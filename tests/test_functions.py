"""Edge-case tests for column expressions."""

from __future__ import annotations

import sys
from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticktrail.functions import numbers, text, times
from ticktrail.session import create_local_dataframe


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_dataframe(spark, zip(values), f"value {data_type}")
    return [result for (result,) in df.select(function("value")).collect()]


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_parses_valid_timestamps(spark):
    expected = {
        "2024-10-25": datetime(2024, 10, 25),
        "2024-10-25 08:03": datetime(2024, 10, 25, 8, 3),
        "2024-10-25T08:03Z": datetime(2024, 10, 25, 8, 3),
        "2024-10-25T08:03+05:30": datetime(2024, 10, 25, 2, 33),
        "2024-10-25 08:03:08.4": datetime(2024, 10, 25, 8, 3, 8, 400_000),
        "2024-10-25 23:03:08.456387-04:00": datetime(2024, 10, 26, 3, 3, 8, 456_387),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2/29/2024 3:04": datetime(2024, 2, 29, 3, 4),
        "01/02/2024 13:04:05": datetime(2024, 1, 2, 13, 4, 5),
    }
    assert_function_outputs(spark, times.parse_time, expected)


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        None,
        "",
        "now",
        "12:30:00",
        "2024",
        "2024-1-2",
        "2024-10-25Z",
        "2024-10-25\n",
    ]
    invalid += [
        "2023-02-29",
        "2024-10-25 08:03:60",
        "0000-01-01",
        "2/29/2023 3:04",
        "1/2/2024",
    ]
    assert_function_outputs(spark, times.parse_time, dict.fromkeys(invalid))


def test_custom_time_formats_are_used_as_fallback(spark):
    expected = dict.fromkeys(
        ["25.10.2024 08:03", "2024-10-25 08:03"], datetime(2024, 10, 25, 8, 3)
    )
    assert_function_outputs(
        spark, lambda value: times.parse_time(value, ["d.M.yyyy HH:mm"]), expected
    )


def test_parsing_is_unchanged_in_utc_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    expected = {"2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000)}
    assert_function_outputs(
        session, times.parse_time, expected | {"2024-11-31 08:15:00": None}
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    moments=st.lists(
        st.datetimes(datetime(1000, 1, 1), datetime(9999, 1, 1)), min_size=20
    ),
    offset=st.integers(-14 * 60, 14 * 60),
)
def test_timestamp_parse_and_format_round_trip(spark, moments, offset):
    tz = timezone(timedelta(minutes=offset))
    iso_strings = [
        ts.replace(tzinfo=timezone.utc).astimezone(tz).isoformat() for ts in moments
    ]
    formatted = apply_column_function(
        spark, lambda value: times.format_time(times.parse_time(value)), iso_strings
    )
    assert formatted == [str(ts) for ts in moments]


def test_weeks_start_on_monday_in_utc(spark):
    expected = {
        "2024-12-01 23:59:59.999999": date(2024, 11, 25),
        "2024-12-02 00:00:00": date(2024, 12, 2),
        "1969-12-28 23:59:59.5": date(1969, 12, 22),
    }
    assert_function_outputs(
        spark, lambda value: times.week_start(times.parse_time(value)), expected
    )


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_trimming_keeps_inner_and_zero_width_characters(spark):
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    expected = {None: None, text.WHITESPACE: None, f"{text.WHITESPACE}a \tb\n": "a \tb"}
    assert_function_outputs(
        spark, text.trim_to_null, expected | {f" {zero_width_space} ": zero_width_space}
    )


def test_integers_from_text(spark):
    expected = {
        "12": 12,
        " +012.00 ": 12,
        str(-(2**63)): -(2**63),
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    invalid = [None, "", "12.5", "1,200", "3.00E+09", "x", "12\n", str(2**63)]
    assert_function_outputs(
        spark, numbers.integer_from_text, expected | dict.fromkeys(invalid)
    )


def test_integers_from_floats(spark):
    expected = {
        12.0: 12,
        -(2.0**63): -(2**63),
        12.5: None,
        2.0**63: None,
        float("inf"): None,
    }
    assert_function_outputs(
        spark, lambda name: numbers.integer_from_float(F.col(name)), expected, "double"
    )
