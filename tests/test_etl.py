"""Tests for the full-refresh ETL job's outputs and failure handling."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import read_json_lines, rows_of
from ticktrail.plans.deliver import rebuild_tables
from ticktrail.plans.etl import EtlSettings, run_etl
from ticktrail.queries.support import create_export_folder, new_database
from ticktrail.sinks.catalog import Database
from ticktrail.sources.conventions import ParsingOptions
from ticktrail.sources.downloads import tab_folder

EXPECTED_TABLES = {
    "messages_raw",
    "statuses_raw",
    "duplicates",
    "duplicates_rejected",
    "quality_report",
    "message_status_flat",
    "unified_messages",
    "dq_duplicate_messages",
    "dq_missing_required_fields",
}
EXPECTED_FILES = {"unified_messages.jsonl", "duplicates.jsonl", "quality_report.json"}


@pytest.fixture(scope="module")
def exports(spark, odd_data):
    return create_export_folder(spark, odd_data)


@pytest.fixture
def settings(spark, exports, tmp_path):
    return EtlSettings(
        messages=tab_folder(exports, "messages"),
        statuses=tab_folder(exports, "statuses"),
        output_folder=str(tmp_path / "new/output"),
        database=new_database(spark).name,
        database_location=str(tmp_path / "tables"),
        as_of=datetime(2025, 1, 1),
    )


def read_output_tables(spark, settings):
    names = [table.name for table in spark.catalog.listTables(settings.database)]
    return {name: rows_of(spark.table(f"{settings.database}.{name}")) for name in names}


def read_output_files(settings):
    return {
        path.name: read_json_lines(path)
        for path in Path(settings.output_folder).glob("*.json*")
    }


def test_rerun_is_idempotent_with_new_catalog(spark, settings):
    assert run_etl(spark, settings).published
    initial_tables = read_output_tables(spark, settings)
    assert initial_tables.keys() == EXPECTED_TABLES
    assert not Path(settings.output_folder).exists()

    rerun_settings = replace(settings, database=new_database(spark).name)
    rebuild_tables(
        Database(
            spark, rerun_settings.database, rerun_settings.database_location
        ).create()
    )
    assert (
        read_output_tables(spark, rerun_settings)["unified_messages"]
        == initial_tables["unified_messages"]
    )
    run_etl(spark, rerun_settings)
    assert read_output_tables(spark, rerun_settings) == initial_tables


def test_run_without_publishing_overwrites_only_its_output_files(spark, settings):
    settings = replace(settings, publish=False)
    run_etl(spark, settings)
    files = read_output_files(settings)
    assert files.keys() == EXPECTED_FILES
    assert not spark.catalog.databaseExists(settings.database)
    assert {len(json.loads(line)) for line in files["duplicates.jsonl"]} == {6}
    (report,) = map(json.loads, files["quality_report.json"])
    assert report["duplicates_found"] == len(files["duplicates.jsonl"])
    assert report["checks"][0]["value"] == len(files["unified_messages.jsonl"])

    unrelated_file = Path(settings.output_folder) / "notes.txt"
    unrelated_file.write_text("keep me")
    run_etl(spark, replace(settings, export_raw=True))
    rerun_files = read_output_files(settings)
    assert rerun_files.keys() == EXPECTED_FILES | {
        "messages_raw.jsonl",
        "statuses_raw.jsonl",
    }
    assert {name: rerun_files[name] for name in EXPECTED_FILES} == files
    assert unrelated_file.exists()


def test_publish_failure_falls_back_to_file_output(spark, settings, tmp_path, caplog):
    original_write = Database.write

    def fail_statuses_write(database, table, rows, **options):
        if table == "statuses_raw":
            rows = rows.withColumn("status", F.raise_error("disk full").cast("string"))
        return original_write(database, table, rows, **options)

    with mock.patch.object(Database, "write", fail_statuses_write):
        assert not run_etl(spark, settings).published
    assert "Publishing failed" in caplog.text
    assert read_output_tables(spark, settings).keys() == {"messages_raw"}

    no_publish_settings = replace(
        settings, publish=False, output_folder=str(tmp_path / "other")
    )
    run_etl(spark, no_publish_settings)
    assert read_output_files(settings) == read_output_files(no_publish_settings)


def test_null_tokens_and_time_formats_are_configurable(spark, settings, tmp_path):
    # Synthetic spreadsheet export with a non-default null token and timestamp format.
    export = tmp_path / "messages.csv"
    export.write_text(
        "id,uuid,content,inserted_at,updated_at,message_type,author_type,direction\n"
        "1,-,None,25.10.2024 08:03"
    )
    settings = replace(
        settings, conventions=ParsingOptions(["", "-"], ["d.M.yyyy HH:mm"])
    )
    result = run_etl(spark, replace(settings, messages=str(export), publish=False))
    actual = rows_of(
        result.files["unified_messages"],
        "message_uuid",
        "content",
        "message_inserted_at",
    )
    assert actual == [(None, "None", datetime(2024, 10, 25, 8, 3))]


def test_error_outside_publishing_fails_job(spark, settings, tmp_path):
    # Synthetic file with a .parquet extension but invalid contents.
    corrupt_file = tmp_path / "messages.parquet"
    corrupt_file.write_text("not a table")
    with pytest.raises(Exception, match="messages.parquet"):
        run_etl(
            spark,
            replace(settings, messages=str(corrupt_file), source_format="parquet"),
        )
