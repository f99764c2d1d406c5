"""Column expressions for text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters. By default, Spark's trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is empty or only whitespace; return null for null input."""
    return F.ltrim(text, F.lit(WHITESPACE)) == ""


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic, fixed-width hash of ``text`` (hex-encoded SHA-256)."""
    return F.sha2(text, 256)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    matching_names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *matching_names), F.lit(""))
