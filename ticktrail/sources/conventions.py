"""Options for parsing nulls and timestamps in spreadsheet exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ticktrail.operators.normalize import normalize_time_formats
from ticktrail.schemas import FEEDS
from ticktrail.sources.exports import NULL_TOKENS


@dataclass(frozen=True)
class ParsingOptions:
    """Options shared by refreshes, loads, streams and reports to parse input consistently.

    Attributes:
        null_tokens: CSV values to treat as null.
        time_formats: Fallback Spark datetime patterns for timestamps that are neither ISO 8601
            nor slash-separated.
    """

    null_tokens: Sequence[str] = NULL_TOKENS
    time_formats: Sequence[str] = ()

    def with_standard_times(self, df: DataFrame) -> DataFrame:
        """Convert raw timestamp strings that only ``time_formats`` can parse to ISO 8601."""
        time_columns = [name for feed in FEEDS for name in feed.times]
        return (
            normalize_time_formats(df, time_columns, self.time_formats)
            if self.time_formats
            else df
        )


DEFAULT_PARSING_OPTIONS = ParsingOptions()
