"""Queries that run the full refresh, its individual stages and failure recovery drills."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.analytics.volume import compute_daily_volume
from ticktrail.operators.joins import union_by_name
from ticktrail.operators.quality import sum_counters
from ticktrail.operators.status import flatten_raw
from ticktrail.operators.unify import unify
from ticktrail.plans import deliver, transform
from ticktrail.plans.etl import EtlSettings, run_etl
from ticktrail.queries.support import (
    DEFAULT_AS_OF,
    count_rows,
    create_export_folder,
    new_database,
    open_database,
)
from ticktrail.schemas import FEEDS, KNOWN_STATUSES, MESSAGES, STATUSES
from ticktrail.session import create_local_dataframe, run_concurrently
from ticktrail.sinks.catalog import Database, PublishError, TableOutcome
from ticktrail.sources.arrivals import replay_downloads
from ticktrail.sources.conventions import ParsingOptions
from ticktrail.sources.downloads import tab_folder, unpack_deliveries
from ticktrail.sources.exports import NULL_TOKENS
from ticktrail.sources.tables import (
    read_feeds,
    read_feeds_with_loads,
    read_raw_tables,
    read_table,
    table_path,
)
from ticktrail.streaming.ingest import ExportIngest
from ticktrail.workspace import new_folder_path

# Parsing options for hand-edited sheets with formula errors, placeholder dates and day-first dates.
HAND_EDITED_CONVENTIONS = ParsingOptions(
    null_tokens=(*NULL_TOKENS, "#VALUE!", "not-a-date", "0000-00-00 00:00:00"),
    time_formats=("d/M/yyyy H:mm",),
)

_DELIVERIES = 3


class _SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


@dataclass(frozen=True)
class _FaultyDatabase(Database):
    """A database that injects a failure into the last task of each write to table ``failing``."""

    failing: str = ""

    def write(self, table: str, df: DataFrame, **options: object) -> DataFrame:
        if table == self.failing:
            error_expr = F.raise_error("The drill cut this write short.").cast(
                "boolean"
            )
            failing_partition = (
                self.spark.range(1, numPartitions=1).filter(error_expr).select()
            )
            df = union_by_name([df, failing_partition])
        return super().write(table, df, **options)


def _table_source_settings(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> EtlSettings:
    database = new_database(spark)
    return EtlSettings(
        messages=table_path(data_dir, MESSAGES.raw_table),
        statuses=table_path(data_dir, STATUSES.raw_table),
        source_format="parquet",
        allow_missing_sources=False,
        output_folder=new_folder_path(spark, "output"),
        database=database.name,
        database_location=database.location,
        as_of=as_of,
    )


def _export_source_settings(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> EtlSettings:
    folder = create_export_folder(spark, data_dir)
    return replace(
        _table_source_settings(spark, data_dir, as_of),
        messages=tab_folder(folder, MESSAGES.name),
        statuses=tab_folder(folder, STATUSES.name),
        source_format="exports",
        allow_missing_sources=True,
    )


def transform_all(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row of control totals for the unified table, duplicates and quality report."""
    messages, statuses = read_feeds(spark, data_dir)
    results = transform.transform_all(messages, statuses, as_of)
    counters = (
        "total_statuses",
        "invalid_statuses",
        "missing_required_fields",
        "duplicates_found",
    )
    return sum_counters(
        [
            results.unified_messages.selectExpr("1 AS unified_rows", *KNOWN_STATUSES),
            results.duplicates.selectExpr("1 AS duplicate_records"),
            results.quality_report.select(*counters),
        ]
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish both raw feeds and the three cleaned tables, and return each table's outcome."""
    messages, statuses = read_feeds(spark, data_dir)
    results = transform.transform_all(messages, statuses, as_of)
    outcomes = deliver.publish_results(
        open_database(spark, database), messages, statuses, results
    )
    schema = "table_name string, ok boolean, row_count long, error string"
    return create_local_dataframe(spark, outcomes, schema)


def run_table_transforms(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the raw feeds, rebuild the four derived tables and return row and column counts."""
    target_db = open_database(spark, database)
    raw_tables = read_raw_tables(spark, data_dir)
    deliver.publish_or_fail(target_db, raw_tables)
    table_stats = [
        (
            outcome.table_name,
            outcome.row_count,
            len(target_db.table(outcome.table_name).columns),
        )
        for outcome in deliver.rebuild_tables(target_db)
    ]
    return create_local_dataframe(
        spark, table_stats, "table_name string, row_count long, column_count int"
    )


def etl_exports_to_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full ETL from CSV exports to tables and return the published unified table."""
    settings = _export_source_settings(spark, data_dir, as_of)
    run_etl(spark, settings)
    return Database(spark, settings.database).table(deliver.UNIFIED)


def etl_exports_to_files(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full ETL from CSV exports to files and return the exported unified table."""
    run = run_etl(
        spark, replace(_export_source_settings(spark, data_dir, as_of), publish=False)
    )
    return run.files[deliver.UNIFIED]


def etl_publish_fallback(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Simulate an unreachable table store and return record counts for the fallback files."""
    settings = _table_source_settings(spark, data_dir, as_of)
    run = run_etl(
        spark, replace(settings, database_location="unreachable://table-store")
    )
    counts = count_rows(run.files, "output_name", "record_count")
    return counts.withColumn("published", F.lit(run.published))


def etl_daily_refresh_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Simulate a crash between tables in the next day's refresh, rerun it and return row counts."""

    def simulate_crash(outcome: TableOutcome) -> None:
        raise _SimulatedCrash(f"Stopped after {outcome.table_name}")

    first_day_settings = _table_source_settings(spark, data_dir, as_of)
    next_day_settings = replace(
        first_day_settings,
        messages=[first_day_settings.messages, table_path(data_dir, "messages_daily")],
        statuses=[first_day_settings.statuses, table_path(data_dir, "statuses_daily")],
    )
    run_etl(spark, first_day_settings)
    with suppress(_SimulatedCrash):
        run_etl(spark, next_day_settings, on_table=simulate_crash)
    row_counts = [
        (outcome.table_name, outcome.row_count)
        for outcome in run_etl(spark, next_day_settings).tables
        if outcome.table_name
        not in (deliver.REJECTED_DUPLICATES, deliver.QUALITY_REPORT)
    ]
    return create_local_dataframe(
        spark, row_counts, "table_name string, row_count long"
    )


def etl_row_accounting(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full ETL from CSV exports to files and return the row counts for each stage."""
    run = run_etl(
        spark, replace(_export_source_settings(spark, data_dir, as_of), publish=False)
    )
    stage_counts = [
        (stage, *counts, counts.rows_dropped) for stage, counts in run.stages.items()
    ]
    schema = "stage string, rows_in long, rows_out long, rows_dropped long"
    return create_local_dataframe(spark, stage_counts, schema)


def publish_for_analysis(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full ETL with the large tables partitioned by day and return per-partition counts."""
    settings = replace(
        _table_source_settings(spark, data_dir, as_of), partition_by_day=True
    )
    run_etl(spark, settings)
    database = Database(spark, settings.database)
    join_keys = {feed.raw_table: feed.join_key for feed in FEEDS} | {
        deliver.UNIFIED: "message_uuid"
    }
    combined_df = union_by_name(
        database.table(name).selectExpr(
            f"'{name}' AS table_name", deliver.DAY, f"{key} AS uuid"
        )
        for name, key in join_keys.items()
    )
    return combined_df.groupBy("table_name", deliver.DAY).agg(
        F.count("*").alias("row_count"), F.count_distinct("uuid").alias("message_uuids")
    )


def refresh_changes(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the unified table before and after the daily loads and return the changed messages."""
    target_db = open_database(spark, database)
    for messages, statuses in (
        read_feeds(spark, data_dir),
        read_feeds_with_loads(spark, data_dir),
    ):
        target_db.write(deliver.UNIFIED, unify(messages, flatten_raw(statuses)))
    deliver.publish_changes(target_db)
    return target_db.table(deliver.CHANGES)


def publish_all_or_nothing(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Simulate a failed write during publish and during rebuild, and return row counts after each.

    Counts are read from a new session. Both affected tables are then overwritten without cleanup.
    """
    database = new_database(spark).create()
    first_day_feeds = read_feeds(spark, data_dir)
    next_day_feeds = read_feeds_with_loads(spark, data_dir)

    def make_faulty_database(table: str) -> Database:
        return _FaultyDatabase(spark, database.name, database.location, table)

    def publish(
        target_db: Database, feeds: tuple[DataFrame, DataFrame]
    ) -> list[TableOutcome]:
        return deliver.publish_results(
            target_db, *feeds, transform.transform_all(*feeds, as_of)
        )

    def rebuild(target_db: Database) -> list[TableOutcome]:
        outcomes = []
        with suppress(PublishError):
            deliver.rebuild_tables(target_db, outcomes.append)
        return outcomes

    initial_outcomes = publish(database, first_day_feeds)
    table_names = [outcome.table_name for outcome in initial_outcomes]

    def collect_row_counts(attempt: int, outcomes: list[TableOutcome]) -> list[tuple]:
        replaced = {outcome.table_name for outcome in outcomes if outcome.ok}
        reader_db = Database(spark.newSession(), database.name)
        counts = run_concurrently(
            spark, [reader_db.table(name).count for name in table_names]
        )
        return [
            (attempt, name, name in replaced, count)
            for name, count in zip(table_names, counts)
        ]

    rows = collect_row_counts(1, initial_outcomes)
    rows += collect_row_counts(
        2, publish(make_faulty_database(STATUSES.raw_table), next_day_feeds)
    )
    rows += collect_row_counts(3, rebuild(make_faulty_database(deliver.UNIFIED)))
    database.write(STATUSES.raw_table, next_day_feeds[1])
    deliver.rebuild_tables(database)
    schema = "attempt int, table_name string, replaced boolean, row_count long"
    return create_local_dataframe(spark, rows, schema)
