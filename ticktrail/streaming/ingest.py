"""Streaming ingestion of spreadsheet exports into the raw tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ticktrail.operators.clean import all_not_null
from ticktrail.operators.joins import union_by_name
from ticktrail.operators.quality import sum_counters
from ticktrail.schemas import FEEDS, Feed
from ticktrail.session import cached, run_concurrently
from ticktrail.sinks.commit_log import AppendLog
from ticktrail.sources.conventions import DEFAULT_PARSING_OPTIONS, ParsingOptions
from ticktrail.sources.export_files import limit_partitions, parse_file_names
from ticktrail.sources.exports import audit_exports, parse_exports
from ticktrail.streaming.job import StreamQuerySpec, StreamJob

logger = logging.getLogger(__name__)


class ExportIngest(StreamJob):
    """Append each file's records exactly once, tagged with its ``export_id``.

    Attributes:
        landed: The raw table for each tab.
        quarantined: The records missing a required field, for each tab.
        unusable: The files that produced no records, with the columns missing from their headers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        conventions: ParsingOptions = DEFAULT_PARSING_OPTIONS,
    ) -> None:
        super().__init__(spark, folder)
        self.conventions = conventions

        def make_log(name: str, feed: Feed) -> AppendLog:
            schema = StructType([*feed.schema, StructField("export_id", LongType())])
            return AppendLog(spark, f"{folder}/{name}", schema)

        self.landed = {feed.name: make_log(feed.raw_table, feed) for feed in FEEDS}
        self.quarantined = {
            feed.name: make_log(f"{feed.name}_quarantine", feed) for feed in FEEDS
        }
        self.unusable = AppendLog(spark, f"{folder}/unusable_files")

    def flows(self, files: DataFrame) -> dict[str, StreamQuerySpec]:
        return {"exports": StreamQuerySpec(files, self._store)}

    def _store(self, label: str, batch_df: DataFrame) -> None:
        batch_df = limit_partitions(batch_df)
        with cached(batch_df):
            files = parse_file_names(batch_df)
            steps = [partial(self._land, label, files, feed) for feed in FEEDS]
            run_concurrently(
                self.spark, [*steps, partial(self._report_unusable, label, files)]
            )

    def _land(self, label: str, files: DataFrame, feed: Feed) -> None:
        feed_files = files.filter(F.col("tab") == feed.name)
        records = parse_exports(
            feed_files, feed, ["export_id"], self.conventions.null_tokens
        )
        records = self.conventions.with_standard_times(records)
        has_required_fields = all_not_null(*feed.essential)
        with cached(records):
            self.landed[feed.name].commit(label, records.filter(has_required_fields))
            self.quarantined[feed.name].commit(
                label, records.filter(~has_required_fields)
            )

    def _report_unusable(self, label: str, files: DataFrame) -> None:
        empty_files = self.files_in_batch("exports", label).join(
            files, "file", "left_anti"
        )
        unusable = audit_exports(
            union_by_name([files, parse_file_names(empty_files)])
        ).filter("NOT usable")
        self.unusable.commit(
            label, unusable.select("file", "tab", "export_id", "missing_columns")
        )
        if num_skipped := self.unusable.rows_of(label).count():
            logger.warning(
                "Skipped %d unusable files; see %s", num_skipped, self.unusable.folder
            )

    def records(self, feed: Feed) -> DataFrame:
        """Return all stored records for ``feed``, both landed and quarantined."""
        return union_by_name(
            logs[feed.name].read() for logs in (self.landed, self.quarantined)
        )

    def read(self) -> DataFrame:
        """Return the ``landed`` and ``quarantined`` record counts for each file with records."""
        destinations = {"landed": self.landed, "quarantined": self.quarantined}
        counter_dfs = (
            log.read().select(
                "export_id", F.lit(tab).alias("tab"), F.lit(1).alias(destination)
            )
            for destination, logs in destinations.items()
            for tab, log in logs.items()
        )
        return sum_counters(counter_dfs, ["export_id", "tab"])
