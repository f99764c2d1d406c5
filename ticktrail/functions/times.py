"""Column expressions for timestamps. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser is lenient: it accepts padded text, a bare year or a time without a date.
# Input is validated against these patterns before parsing.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_PLAIN_ISO_PATTERN = _ISO_DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_ISO_PATTERN = (
    _ISO_DATE_PATTERN
    + r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_US_DATETIME_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d(?::\d\d)?\z"

# A Z is appended before parsing. It defaults the zone to UTC and is ignored after an explicit zone.
_ISO_FORMAT = "yyyy-MM-dd[[' ']['T']HH:mm[:ss[.SSSSSS]]]XXX['Z']"
_US_DATETIME_FORMAT = "M/d/yyyy H:mm[:ss]X"

# Fast path: nearly all timestamps are plain ISO. Casting is several times faster than parsing with
# a format, and faster still without a zone suffix. Catalyst resolves the suffix at planning time.
_UTC_SUFFIX_SQL = "if(current_timezone() IN ('UTC', 'Etc/UTC'), '', 'Z')"

# Custom patterns also accept year 0 and five-digit years, which the two built-in formats reject.
_VALID_TIMESTAMP_RANGE_SQL = "BETWEEN TIMESTAMP '0001-01-01 00:00:00Z' AND TIMESTAMP '9999-12-31 23:59:59.999999Z'"


def _build_parse_sql(column: str, pattern: str) -> str:
    escaped = pattern.replace("'", r"\'")
    return f"try_to_timestamp(`{column}` || 'Z', '{escaped}')"


def _build_iso_cases_sql(column: str) -> str:
    return f"""
        WHEN `{column}` RLIKE r'{_PLAIN_ISO_PATTERN}'
            THEN try_to_timestamp(`{column}` || {_UTC_SUFFIX_SQL})
        WHEN `{column}` RLIKE r'{_ISO_PATTERN}' THEN {_build_parse_sql(column, _ISO_FORMAT)}
    """


def parse_iso_time(column: str) -> Column:
    """Parse ``column`` as an ISO 8601 timestamp, or return null. The offset defaults to UTC."""
    return F.expr(f"CASE {_build_iso_cases_sql(column)} END")


def parse_time(column: str, other_formats: Sequence[str] = ()) -> Column:
    """Parse ``column`` as an ISO 8601 or ``M/d/yyyy H:mm[:ss]`` timestamp, or return null.

    ``other_formats`` are fallback Spark datetime patterns without a time zone, tried in order.
    """
    us_case_sql = f"WHEN `{column}` RLIKE r'{_US_DATETIME_PATTERN}' THEN {_build_parse_sql(column, _US_DATETIME_FORMAT)}"
    parse_exprs = [f"CASE {_build_iso_cases_sql(column)} {us_case_sql} END"]
    fallback_exprs = (
        _build_parse_sql(column, f"{pattern}X") for pattern in other_formats
    )
    parse_exprs += [
        f"CASE WHEN {expr} {_VALID_TIMESTAMP_RANGE_SQL} THEN {expr} END"
        for expr in fallback_exprs
    ]
    return F.expr(f"coalesce({', '.join(parse_exprs)})")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def format_time(timestamp: Column | str, separator: str = " ") -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, plus six fractional digits if nonzero."""
    text = to_utc_ntz(timestamp).cast("string")
    text = F.when(F.unix_micros(timestamp) % 1_000_000 == 0, text).otherwise(
        F.rpad(text, 26, "0")
    )
    return text if separator == " " else F.replace(text, F.lit(" "), F.lit(separator))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(to_utc_date(timestamp), "week")


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, Spark's timestamp resolution."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its bucket of size ``width``, in epoch microseconds."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(to_microseconds(width)))


def timestamp_literal(value: datetime) -> Column:
    """Convert ``value`` to a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))
