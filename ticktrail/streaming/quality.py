"""Continuous data quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.functions.text import fingerprint
from ticktrail.operators import quality
from ticktrail.operators.clean import clean_messages, clean_statuses
from ticktrail.operators.duplicates import has_text, yields_valid_record
from ticktrail.operators.joins import union_by_name
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.sinks.commit_log import AppendLog
from ticktrail.streaming.job import StreamQuerySpec, StreamJob, commit_batch

_ALL_ROWS_KEY = "all rows"
_COUNTER_COLUMNS = (*(check.name for check in quality.STANDARD_CHECKS), "valid_records")


class QualityMonitor(StreamJob):
    """Write the data quality counters and score to ``reports`` after every micro-batch.

    A single aggregation tracks the overall counters and a count per text for duplicate detection.
    The duplicate count is the number of valid records minus ``lone_records``, those whose text is
    unique. Each batch emits a delta for ``lone_records``, so a report can be computed from just the
    current batch and the previous report.
    """

    feeds = (MESSAGES, STATUSES)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.reports = AppendLog(spark, f"{folder}/reports")

    def flows(
        self, messages: DataFrame, statuses: DataFrame
    ) -> dict[str, StreamQuerySpec]:
        messages = clean_messages(messages)
        statuses = clean_statuses(statuses)
        totals_key = F.lit(_ALL_ROWS_KEY).alias("subject")
        valid_flag = (
            (has_text() & yields_valid_record()).cast("int").alias("valid_records")
        )
        counter_dfs = [
            messages.select(totals_key, valid_flag, *quality.message_counter_columns()),
            statuses.select(totals_key, *quality.status_counter_columns()),
            messages.filter(has_text()).select(
                fingerprint("content").alias("subject"), valid_flag
            ),
        ]
        # current_timestamp() is fixed per micro-batch, even on replay. A text was therefore unique
        # before this batch if and only if exactly one of its rows predates the latest timestamp.
        rows = union_by_name(counter_dfs).withColumn("seen", F.current_timestamp())
        seen_micros = F.unix_micros("seen").cast("decimal(20, 0)")
        row_count = F.count("*")
        first_seen = F.min(seen_micros)
        last_seen = F.max(seen_micros)
        was_unique = (first_seen < last_seen) & (
            F.sum(seen_micros) - first_seen == (row_count - 1) * last_seen
        )
        unique_delta = (row_count == 1).cast("int") - was_unique.cast("int")
        counts = rows.groupBy("subject").agg(
            *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS),
            (
                unique_delta * F.min(F.struct("seen", "valid_records")).valid_records
            ).alias("lone_records"),
        )
        return {"tallies": StreamQuerySpec(counts, self._store)}

    def _store(self, label: str, batch_df: DataFrame) -> None:
        is_totals_row = F.col("subject") == _ALL_ROWS_KEY
        updates = batch_df.select(
            *(
                F.when(is_totals_row, F.col(name)).alias(name)
                for name in _COUNTER_COLUMNS
            ),
            F.when(~is_totals_row, F.col("lone_records")).alias("lone_records"),
        )
        if prev_label := self.reports.last_label():
            updates = updates.unionByName(
                self.reports.rows_of(prev_label).select(updates.columns)
            )
        counters = updates.agg(
            *(F.max(name).alias(name) for name in _COUNTER_COLUMNS),
            F.sum("lone_records").alias("lone_records"),
        )
        duplicates_expr = "valid_records - lone_records AS duplicates_found"
        counters = counters.fillna(0).selectExpr("*", duplicates_expr)
        report = quality.with_score(quality.with_standard_checks(counters))
        commit_batch(
            self.reports, label, report.select(*counters.columns, "data_quality_score")
        )

    def read(self) -> DataFrame:
        return self.reports.rows_of(self.reports.last_label()).drop(
            "valid_records", "lone_records"
        )
