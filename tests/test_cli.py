"""Tests for the CLI, run in the shared test SparkSession."""

from __future__ import annotations

import json

import pytest

from tests.helpers import read_json_lines, rows_of, statuses
from ticktrail import cli
from ticktrail.queries.index import all_queries
from ticktrail.queries.support import new_database
from ticktrail.sources.tables import TIME_FORMATS_KEY, table_path


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    yield lambda *args: cli.main([str(arg) for arg in args])
    spark.conf.unset(TIME_FORMATS_KEY)


def test_list_describes_every_query(run, capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_with_options(run, odd_data, tmp_path):
    output = tmp_path / "summary.jsonl"
    run(
        "query",
        "quality_summary",
        "--data",
        odd_data,
        "--as-of",
        "2030-01-02",
        "--output",
        output,
    )
    (summary,) = map(json.loads, read_json_lines(output))
    assert summary["report_generated_at"] == "2030-01-02T00:00:00"
    with pytest.raises(SystemExit, match="does not take minutes"):
        run("query", "quality_summary", "--data", odd_data, "--minutes", 5)


def test_parsing_options_apply_to_reports_loads_and_streams(spark, run, tmp_path):
    format_args = ["--time-formats", "d.M.yyyy HH:mm"]
    table = table_path(tmp_path, "statuses_raw")
    event = statuses(
        spark, "number_id status timestamp", [(1, "failed", "25.10.2024 08:03")]
    )
    event.write.parquet(table)
    options = ["--data", tmp_path, "--output", tmp_path / "a.jsonl", *format_args]
    run("query", "number_failure_spikes", *options)
    assert [
        json.loads(line)["day"] for line in read_json_lines(tmp_path / "a.jsonl")
    ] == ["2024-10-25"]

    run(
        "stream",
        "hourly-counts",
        "--folder",
        tmp_path / "b",
        "--statuses",
        table,
        *format_args,
    )
    counts = cli.STREAM_JOBS["hourly-counts"](spark, f"{tmp_path}/b").read()
    assert rows_of(counts, "failed") == [(1,)]

    export = tmp_path / "statuses.csv"
    header = "message_uuid,status,timestamp,uuid,id,inserted_at,updated_at"
    export.write_text(f"{header}\nm,sent,1.2.2024 03:04,-")
    options = ["--statuses", export, "--null-tokens", "-", *format_args]
    run("load", "status-table", "--folder", tmp_path / "c", *options)
    loaded = cli.INCREMENTAL_TABLES["status-table"](spark, f"{tmp_path}/c").read()
    assert rows_of(loaded, "sent_timestamp", "sent_status_uuid") == [
        ("2024-02-01 03:04:00", None)
    ]


def test_detect_with_options_from_a_file(spark, run, tmp_path):
    export = tmp_path / "a.csv"
    options_file = tmp_path / "options"
    database = new_database(spark)
    export.write_text(
        "id,status,timestamp,uuid,message_uuid,inserted_at,updated_at\n1\n?"
    )
    options_file.write_text("--null-tokens\n?\n")
    database_args = [
        "--database",
        database.name,
        "--database-location",
        database.location,
    ]
    run("detect", "statuses", "--exports", export, *database_args, f"@{options_file}")
    assert rows_of(database.table("statuses"), "id") == [(1,), (None,)]
    with pytest.raises(SystemExit, match="no usable messages export"):
        run("detect", "messages", "--exports", export, *database_args)
