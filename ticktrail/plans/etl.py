"""The full refresh: extract both feeds, transform them, and publish tables or export files.

Every output is fully overwritten from the sources and no state is kept between runs. To recover
from an interrupted run, rerun the job.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticktrail.operators.status import BRIEF_ATTRIBUTES
from ticktrail.plans import deliver
from ticktrail.plans.accounting import (
    StageRowCounts,
    report_stage_counts,
    count_matched_statuses,
)
from ticktrail.plans.transform import TransformResults, transform_all
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.session import cached, run_concurrently
from ticktrail.sinks.catalog import Database, PublishError, TableOutcome
from ticktrail.sources.conventions import DEFAULT_PARSING_OPTIONS, ParsingOptions
from ticktrail.sources.feeds import extract_feed

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlSettings:
    """Input and output configuration for an ETL run.

    Attributes:
        messages: The path or paths of the message source.
        statuses: The path or paths of the status source.
        output_folder: The export directory, used if publishing is disabled or fails.
        source_format: ``exports``, ``csv`` or ``parquet``.
        allow_missing_sources: Whether to treat a missing source as empty.
        conventions: The null tokens and timestamp formats used by the sources.
        publish: Whether to publish tables instead of exporting files.
        database: The target database.
        database_location: The storage location to use if the database has to be created.
        partition_by_day: Whether to partition the raw and unified tables by ``day``.
        track_changes: Whether to publish a diff against the previous unified table.
        export_raw: Whether to include both raw feeds in the exported files.
        status_attributes: The latest-event attributes to keep per status in the cleaned results.
        extended_report: Whether the report also counts untracked messages and future timestamps.
        as_of: The run timestamp. Defaults to the current time.
    """

    messages: str | Sequence[str]
    statuses: str | Sequence[str]
    output_folder: str
    source_format: str = "exports"
    allow_missing_sources: bool = True
    conventions: ParsingOptions = DEFAULT_PARSING_OPTIONS
    publish: bool = True
    database: str = "messaging"
    database_location: str | None = None
    partition_by_day: bool = False
    track_changes: bool = False
    export_raw: bool = False
    status_attributes: Sequence[str] = BRIEF_ATTRIBUTES
    extended_report: bool = False
    as_of: datetime | None = None


@dataclass(frozen=True)
class EtlRun:
    """The outputs of an ETL run: ``tables`` if it was ``published``, and ``files`` otherwise.

    ``stages`` holds the input and output row counts for each stage.
    """

    results: TransformResults
    published: bool
    stages: Mapping[str, StageRowCounts]
    tables: Sequence[TableOutcome] = ()
    files: Mapping[str, DataFrame] = field(default_factory=dict)


def run_etl(
    spark: SparkSession,
    settings: EtlSettings,
    on_table: deliver.ProgressCallback | None = None,
) -> EtlRun:
    """Run the full refresh, calling ``on_table`` with each table's outcome as the run progresses.

    If publishing fails, the run logs a warning, falls back to exporting files and still succeeds.
    Any other error propagates.
    """
    raw_tables = _extract(spark, settings)
    if settings.publish:
        try:
            return _publish(spark, raw_tables, settings, on_table)
        except PublishError as error:
            logger.warning(
                "Publishing failed, so the results are saved as files. %s", error
            )
    return _export(spark, raw_tables, settings)


def _extract(spark: SparkSession, settings: EtlSettings) -> dict[str, DataFrame]:
    null_tokens = settings.conventions.null_tokens
    options = (settings.source_format, settings.allow_missing_sources, null_tokens)
    messages, statuses = run_concurrently(
        spark,
        [
            lambda: extract_feed(spark, MESSAGES, settings.messages, *options),
            lambda: extract_feed(spark, STATUSES, settings.statuses, *options),
        ],
    )
    return {MESSAGES.raw_table: messages, STATUSES.raw_table: statuses}


def _transform(
    raw_tables: dict[str, DataFrame], settings: EtlSettings
) -> TransformResults:
    return transform_all(
        raw_tables[MESSAGES.raw_table],
        raw_tables[STATUSES.raw_table],
        settings.as_of,
        settings.status_attributes,
        settings.extended_report,
        settings.conventions.time_formats,
    )


def _publish(
    spark: SparkSession,
    raw_tables: dict[str, DataFrame],
    settings: EtlSettings,
    on_table: deliver.ProgressCallback | None,
) -> EtlRun:
    database = Database(spark, settings.database, settings.database_location).create()
    # Parse the sources once here, so that downstream steps scan only the columns they need.
    by_day = settings.partition_by_day
    time_formats = settings.conventions.time_formats
    outcomes = deliver.publish_raw(database, raw_tables, on_table, by_day, time_formats)
    results = _transform(
        {name: database.table(name).drop(deliver.DAY) for name in raw_tables}, settings
    )

    def publish_cleaned() -> list[TableOutcome]:
        cleaned_tables = {
            deliver.DUPLICATES: results.duplicates,
            deliver.REJECTED_DUPLICATES: results.rejected_duplicates,
            deliver.QUALITY_REPORT: results.quality_report,
        }
        with cached(*results.shared):
            return deliver.publish_or_fail(database, cleaned_tables, on_table)

    rebuild = partial(deliver.rebuild_tables, database, on_table)
    steps = [publish_cleaned, rebuild, partial(count_matched_statuses, results)]
    cleaned_outcomes, rebuilt_outcomes, matched_count = run_concurrently(spark, steps)
    outcomes += cleaned_outcomes + rebuilt_outcomes
    if settings.track_changes:
        outcomes += deliver.publish_changes(database, on_table)
    row_counts = {outcome.table_name: outcome.row_count for outcome in outcomes}
    stages = report_stage_counts(
        row_counts,
        database.table(deliver.QUALITY_REPORT),
        matched_count,
        published=True,
    )
    return EtlRun(results, published=True, stages=stages, tables=outcomes)


def _export(
    spark: SparkSession, raw_tables: dict[str, DataFrame], settings: EtlSettings
) -> EtlRun:
    # Parquet is cheaper to rescan than to cache; uncached CSV would be reparsed for every output.
    dfs_to_cache = () if settings.source_format == "parquet" else raw_tables.values()
    with cached(*dfs_to_cache):
        results = _transform(raw_tables, settings)
        outputs = deliver.result_files(results) | (
            raw_tables if settings.export_raw else {}
        )
        with cached(*results.shared):
            exported = deliver.export_tables(outputs, settings.output_folder)
            dfs_to_count = raw_tables | {
                deliver.UNIFIED: exported[deliver.UNIFIED],
                deliver.REJECTED_DUPLICATES: results.rejected_duplicates,
            }
            count_actions = [df.count for df in dfs_to_count.values()]
            *row_counts, matched_count = run_concurrently(
                spark, [*count_actions, partial(count_matched_statuses, results)]
            )
    logger.info("Saved %s in %s", ", ".join(outputs), settings.output_folder)
    report = exported[deliver.QUALITY_REPORT]
    stages = report_stage_counts(
        dict(zip(dfs_to_count, row_counts)), report, matched_count, published=False
    )
    return EtlRun(results, published=False, stages=stages, files=exported)
