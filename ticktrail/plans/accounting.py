"""Row count reconciliation for a full refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.operators.clean import known_statuses
from ticktrail.operators.quality import sum_counters
from ticktrail.plans import deliver
from ticktrail.plans.transform import TransformResults
from ticktrail.schemas import MESSAGES, STATUSES

logger = logging.getLogger(__name__)


class StageRowCounts(NamedTuple):
    """Input and output row counts for a pipeline stage."""

    rows_in: int
    rows_out: int

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_out


def count_matched_statuses(results: TransformResults) -> int:
    """Count known statuses that match a cleaned message, once each even if message uuids repeat."""
    events = known_statuses(results.statuses).selectExpr(
        "message_uuid AS uuid", "1 AS events"
    )
    message_keys = results.messages.selectExpr("uuid", "1 AS owners")
    matched_df = sum_counters([events, message_keys], ["uuid"]).filter("owners > 0")
    return matched_df.agg(F.sum("events")).first()[0] or 0


def report_stage_counts(
    row_counts: Mapping[str, int],
    report: DataFrame,
    matched_count: int,
    published: bool,
) -> dict[str, StageRowCounts]:
    """Log and return per-stage counts from a run's table ``row_counts`` and stored ``report``.

    The unified table is built from all extracted messages when ``published``, and from the cleaned
    messages when exported.
    """
    totals = report.first()
    extracted = row_counts[MESSAGES.raw_table]
    cleaned = totals.total_messages
    known = totals.total_statuses - totals.invalid_statuses
    rejected = row_counts[deliver.REJECTED_DUPLICATES]
    candidates = totals.duplicates_found + rejected
    stages = {
        "clean_messages": StageRowCounts(extracted, cleaned),
        "clean_statuses": StageRowCounts(
            row_counts[STATUSES.raw_table], totals.total_statuses
        ),
        "known_statuses": StageRowCounts(totals.total_statuses, known),
        "matched_statuses": StageRowCounts(known, matched_count),
        "unified_messages": StageRowCounts(
            extracted if published else cleaned, row_counts[deliver.UNIFIED]
        ),
        "duplicate_candidates": StageRowCounts(cleaned, candidates),
        "duplicates": StageRowCounts(candidates, totals.duplicates_found),
    }
    for name, counts in stages.items():
        logger.info(
            "Stage %s: %d rows in, %d out, %d dropped",
            name,
            *counts,
            counts.rows_dropped,
        )
    if rejected:
        logger.warning("Left %d invalid records out of the duplicates", rejected)
    return stages
