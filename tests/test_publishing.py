"""Tests for schema inference, daily partitioning and change detection on small synthetic inputs."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import helpers
from tests.helpers import assert_rows_equal, rows_of
from ticktrail.analytics.volume import compute_daily_volume
from ticktrail.operators.status import flatten_raw
from ticktrail.operators.unify import unify
from ticktrail.plans import deliver
from ticktrail.plans.detected import column_summary, publish_detected
from ticktrail.queries.refresh import HAND_EDITED_CONVENTIONS
from ticktrail.queries.support import new_database
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.session import create_local_dataframe
from ticktrail.sinks.catalog import Database
from ticktrail.sources.detection import schema_drift

HEADER = "id,status,timestamp,uuid,message_uuid,inserted_at,updated_at"


@pytest.fixture
def database(spark):
    return new_database(spark).create()


def test_inferred_schema_evolves_with_new_exports(database, tmp_path, caplog):
    def publish(file_name, text):
        (tmp_path / file_name).write_text(text)
        headers = [
            column.heading
            for column in publish_detected(database, STATUSES, str(tmp_path))
        ]
        summary = column_summary(database.table("statuses"), headers)
        return summary.filter("filled_cells > 0")

    first_summary = publish("a.csv", f"note,{HEADER}\n TRUE , +0 \ntrue,0\nNA,7")
    assert_rows_equal(
        first_summary, [("id", "bigint", 3, 3, 2), ("note", "boolean", 3, 2, 1)]
    )

    (tmp_path / "sign-in.csv").write_text("<html>")
    second_summary = publish(
        "b.csv", f'Note,,"a.`b`, c",note,{HEADER}\n1e999,x,9223372036854775808,1,-0.0'
    )
    expected = [
        ("id", "double", 4, 4, 2),
        ("note", "string", 4, 3, 3),
        ("Note", "double", 4, 1, 1),
        ("", "string", 4, 1, 1),
        ("a.`b`, c", "double", 4, 1, 1),
    ]
    assert_rows_equal(second_summary, expected)
    assert database.table("statuses").columns[-4:] == [
        "_2",
        "Note",
        "a.`b`, c",
        "note_2",
    ]
    assert "sign-in.csv" in caplog.text

    assert publish_detected(database, STATUSES, str(tmp_path / "sign-in.csv")) == []
    assert database.table("statuses").count() == 4


def test_schema_drift_breaks_ties_by_type_width_and_ignores_all_null_columns(spark):
    records = ["1.5,true", "1,true", "NA,maybe"]
    files = [
        (i, "statuses", f"{i}.csv", f"{HEADER}\n{record}")
        for i, record in enumerate(records)
    ]
    schema = "export_id long, tab string, file_name string, body string"
    downloads = create_local_dataframe(spark, files, schema)
    expected = [
        ("id", "bigint", "bigint", 1, None, None),
        ("id", "bigint", "double", 1, 0, "0.csv"),
        ("status", "boolean", "boolean", 2, None, None),
        ("status", "boolean", "string", 1, 2, "2.csv"),
        ("uuid", "string", "string", 0, None, None),
    ]
    drift = schema_drift(downloads).filter(
        F.col("column_name").isin("id", "status", "uuid")
    )
    assert_rows_equal(drift.drop("tab"), expected)


def test_rebuild_preserves_daily_partitioning_and_queries_prune_partitions(
    spark, database
):
    def refresh(*times):
        raw_tables = {
            MESSAGES.raw_table: helpers.messages(spark, "inserted_at", zip(times)),
            STATUSES.raw_table: helpers.statuses(spark, "timestamp", zip(times)),
        }
        deliver.publish_raw(
            database, raw_tables, by_day=True, time_formats=["d.M.yyyy H:mm"]
        )
        deliver.rebuild_tables(database)

    refresh("2024-01-01")
    refresh("2024-10-24T23:30-01:00", "26.10.2024 8:03", "soon")
    for name in (MESSAGES.raw_table, STATUSES.raw_table, deliver.UNIFIED):
        table = database.table(name)
        assert_rows_equal(
            table.select("day"), [(date(2024, 10, 25),), (date(2024, 10, 26),), (None,)]
        )
        (file,) = table.filter("day = DATE '2024-10-26'").inputFiles()
        assert "day=2024-10-26" in file
    assert ("26.10.2024 8:03",) in rows_of(
        database.table(MESSAGES.raw_table), "inserted_at"
    )
    assert database.table(deliver.INCOMPLETE_MESSAGES).columns == MESSAGES.columns


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_new_catalog_recovers_table_with_no_rows_or_only_null_partition(
    spark, database, rows
):
    database.write(
        "table",
        create_local_dataframe(spark, rows, "id long, day date"),
        partition_by=["day"],
    )
    table = (
        Database(spark, new_database(spark).name, database.location)
        .create()
        .table("table")
    )
    assert table.dtypes == [("id", "bigint"), ("day", "date")]
    assert_rows_equal(table, rows)


def test_change_detection_matches_identical_rows_one_to_one(spark, database):
    def refresh(messages, statuses):
        flat_statuses = flatten_raw(
            helpers.statuses(spark, "message_uuid status", statuses)
        )
        unified = unify(
            helpers.messages(spark, "uuid content", messages), flat_statuses
        )
        database.write(deliver.UNIFIED, unified)

    common_rows = [("same", "a"), ("twice", "a"), ("tracked", "a")]
    refresh([*common_rows, ("gone", "a"), (None, None)], [("same", "sent")])
    refresh(
        [*common_rows, ("twice", "a"), ("new", "a"), (None, "")],
        [("same", "sent"), ("tracked", "?")],
    )
    deliver.publish_changes(database)
    expected = [
        ("twice", "changed", 1, 2, 0, 1),
        ("tracked", "changed", 1, 1, 1, 1),
        ("gone", "removed", 1, 0, 1, 0),
        ("new", "added", 0, 1, 0, 1),
        (None, "changed", 1, 1, 1, 1),
    ]
    assert_rows_equal(database.table(deliver.CHANGES), expected)


def test_extra_time_format_is_tried_last_for_raw_and_normalized_input(spark):
    times = [
        "25/11/2024 9:05",
        "3/11/2024 9:05",
        "25/11/0000 9:05",
        "31/11/2024 9:05",
        None,
    ]
    raw_df = helpers.messages(spark, "id inserted_at", enumerate(times))
    november = datetime(2024, 11, 25, 9, 5)
    march = datetime(2024, 3, 11, 9, 5)
    expected = [("messages", time.date(), 1, time, time) for time in (november, march)]
    for messages in (raw_df, HAND_EDITED_CONVENTIONS.with_standard_times(raw_df)):
        volume = compute_daily_volume(
            messages, helpers.statuses(spark), HAND_EDITED_CONVENTIONS
        )
        assert_rows_equal(volume, [*expected, ("messages", None, 2, None, None)])
