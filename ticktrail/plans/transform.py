"""Transform the two raw feeds into the outputs of an ETL run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame

from ticktrail.operators.clean import clean_messages, clean_statuses
from ticktrail.operators.duplicates import duplicate_records, find_duplicate_texts
from ticktrail.operators.normalize import parse_times
from ticktrail.operators.quality import quality_report
from ticktrail.operators.status import BRIEF_ATTRIBUTES, flatten_cleaned
from ticktrail.operators.unify import unify_cleaned
from ticktrail.operators.validate import ValidationSplit, split_by_errors
from ticktrail.schemas import MESSAGES


@dataclass(frozen=True, eq=False)
class TransformResults:
    """The cleaned feeds and their derived DataFrames. Each query plan is built on first access."""

    messages: DataFrame
    statuses: DataFrame
    as_of: datetime
    attributes: Sequence[str]
    extended_report: bool

    @cached_property
    def status_flat(self) -> DataFrame:
        """One row per message with a known status."""
        return flatten_cleaned(self.statuses, self.attributes)

    @cached_property
    def unified_messages(self) -> DataFrame:
        """Every cleaned message with its status counts and latest events."""
        return unify_cleaned(self.messages, self.statuses, self.status_flat)

    @cached_property
    def _checked_duplicates(self) -> DataFrame:
        return duplicate_records(self.messages, self.as_of)

    @cached_property
    def _duplicates(self) -> ValidationSplit:
        return split_by_errors(self._checked_duplicates)

    @property
    def shared(self) -> tuple[DataFrame, DataFrame]:
        """Intermediates worth caching, reused by valid and rejected duplicates and the report."""
        return find_duplicate_texts(self.messages), self._checked_duplicates

    @property
    def duplicates(self) -> DataFrame:
        """Valid records for messages with duplicate content."""
        return self._duplicates.valid

    @property
    def rejected_duplicates(self) -> DataFrame:
        """Duplicate records that failed validation, with their ``errors``."""
        return self._duplicates.rejected

    @cached_property
    def quality_report(self) -> DataFrame:
        """A single row of data quality metrics and check results."""
        return quality_report(
            self.messages, self.statuses, self.as_of, self.extended_report
        )


def transform_all(
    raw_messages: DataFrame,
    raw_statuses: DataFrame,
    as_of: datetime | None = None,
    attributes: Sequence[str] = BRIEF_ATTRIBUTES,
    extended_report: bool = False,
    time_formats: Sequence[str] = (),
) -> TransformResults:
    """Clean and join both feeds, find duplicates and build the data quality report.

    Args:
        as_of: The run timestamp. Defaults to the current time; set it for reproducible results.
        attributes: The latest-event attributes to keep per status in the status table.
        extended_report: Whether the report also counts untracked messages and future timestamps.
        time_formats: Fallback Spark datetime patterns for timestamps that are neither ISO 8601 nor
            slash-separated.
    """
    messages = clean_messages(raw_messages, time_formats)
    return TransformResults(
        messages=parse_times(messages, MESSAGES.times, time_formats),
        statuses=clean_statuses(raw_statuses, time_formats),
        as_of=as_of or datetime.now(timezone.utc),
        attributes=attributes,
        extended_report=extended_report,
    )
