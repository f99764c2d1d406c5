"""Tests for reading exports from disk. Cell values and malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.helpers import assert_rows_equal, recorded_stages
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.session import create_local_dataframe
from ticktrail.sources import feeds
from ticktrail.sources.downloads import tab_folder, unpack_deliveries, unpack_downloads
from ticktrail.sources.export_files import ExportFolder, parse_file_names
from ticktrail.sources.feeds import SOURCE_FORMATS, extract_feed, read_csv

HEADER = "id,status,timestamp,uuid,message_uuid,inserted_at,updated_at"
SPECIAL_CHARACTERS = 'a ,"\r\n\\\N{THUMBS UP SIGN}\N{LINE SEPARATOR}'


@settings(max_examples=8, deadline=None, database=None)
@given(
    cells=st.lists(st.text(SPECIAL_CHARACTERS, max_size=6), min_size=30),
    ending=st.sampled_from(["\n", "\r\n"]),
)
def test_special_characters_round_trip_through_csv(
    spark, tmp_path_factory, cells, ending
):
    folder = tmp_path_factory.mktemp("exports")
    with open(folder / "statuses.csv", "w", encoding="utf-8", newline="") as file:
        file.write(HEADER + ending)
        writer = csv.writer(file, lineterminator=ending, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows((i, cell, cell) for i, cell in enumerate(cells))
    extracted = extract_feed(spark, STATUSES, str(folder)).select(
        "id", "status", "timestamp"
    )
    assert_rows_equal(
        extracted, [(i, cell or None, cell or None) for i, cell in enumerate(cells)]
    )


def test_long_cell_is_not_truncated(spark, tmp_path):
    text = 'line "one",\n' * 100_000
    escaped = text.replace('"', '""')
    (tmp_path / "long.csv").write_text(f'{HEADER}\n1,"{escaped}"\n2,sent')
    extracted = extract_feed(spark, STATUSES, str(tmp_path))
    assert_rows_equal(extracted.select("id", "status"), [(1, text), (2, "sent")])


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
@pytest.mark.parametrize(
    ("opening", "cell"),
    [
        (f'{HEADER}\n0,5" nail\n', '"two\nlines"'),
        (f'{HEADER}\n0,5" nail\n', "plain"),
        ("\n" * 70 + f"{HEADER}\n0,first\n", "plain"),
    ],
    ids=["stray quote and line breaks", "stray quote", "late header"],
)
def test_malformed_export_yields_each_record_exactly_once(
    spark, tmp_path, opening, cell, pack
):
    body = opening + "".join(f"{i},{cell}\n" for i in range(1, 5000))
    (tmp_path / ("a.csv" if pack is bytes else "a.csv.gz")).write_bytes(
        pack(body.encode())
    )
    assert_rows_equal(
        extract_feed(spark, STATUSES, str(tmp_path)).select("id"), zip(range(5000))
    )


def test_parses_large_malformed_export(spark, tmp_path):
    cell = "a line of a long cell\n" * 320
    records = "".join(f'{i},"{cell}"\r\n' for i in range(1, 5000))
    (tmp_path / "large.csv").write_text(
        "\n" * 70 + f'{HEADER}\n0,5" nail\n{records}', newline=""
    )
    assert (tmp_path / "large.csv").stat().st_size > 32 << 20
    extracted = extract_feed(spark, STATUSES, str(tmp_path))
    assert_rows_equal(
        extracted.groupBy("status").count(), [('5" nail', 1), (cell, 4999)]
    )


def test_line_delimited_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "dump.csv").write_text(HEADER + "\n1,sent,a,b,c,d,e" * 20_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    extracted = extract_feed(session, STATUSES, str(tmp_path), "csv-lines")
    assert extracted.count() == 20_000
    assert extracted.selectExpr("spark_partition_id()").distinct().count() > 5


def test_unbalanced_quote_does_not_merge_records(spark, tmp_path):
    (tmp_path / "stray.csv").write_text(
        f'{HEADER}\n1,5" nail\n2,sent\n3,"open\n4,read\n'
    )
    extracted = extract_feed(spark, STATUSES, str(tmp_path)).select("id", "status")
    assert_rows_equal(
        extracted, [(1, '5" nail'), (2, "sent"), (3, '"open'), (4, "read")]
    )


def test_invalid_files_are_logged_and_skipped(spark, tmp_path, caplog):
    invalid_files = {
        "empty.csv": "",
        "sign-in.csv": "<html>\n</html>",
        "partial.csv": "id,status\n1,a",
    }
    for name, body in invalid_files.items():
        (tmp_path / name).write_text(body)
    (tmp_path / "last week").mkdir()
    (tmp_path / "last week/good.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n7,sent".encode())
    )

    assert_rows_equal(extract_feed(spark, STATUSES, str(tmp_path)).select("id"), [(7,)])
    assert len(caplog.records) == len(invalid_files)
    assert all(name in caplog.text for name in invalid_files)


def test_invalid_files_are_listed_in_table_when_over_log_limit(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(feeds, "_LOGGED_FILES", 2)
    for i in range(5):
        (tmp_path / f"{i}.csv").touch()
    extract_feed(spark, STATUSES, str(tmp_path))
    assert spark.read.parquet(caplog.records[2].args[-1]).count() == 5


@pytest.mark.parametrize("source_format", SOURCE_FORMATS)
def test_missing_source_is_empty_unless_required(
    spark, tmp_path, caplog, source_format
):
    path = str(tmp_path / "absent")
    empty_df = extract_feed(spark, MESSAGES, path, source_format)
    assert (empty_df.schema, empty_df.count()) == (MESSAGES.schema, 0)
    assert "does not exist" in caplog.text
    with pytest.raises(AnalysisException):
        extract_feed(spark, MESSAGES, path, source_format, missing_ok=False)


def test_plain_csv_with_inferred_types(spark, tmp_path):
    (tmp_path / "table.csv").write_text('id,cost,note\n1,2.5,NA\n2,,"a ""b""\nc"\n')
    df = read_csv(spark, str(tmp_path), infer_types=True)
    assert_rows_equal(df, [(1, 2.5, None), (2, None, 'a "b"\nc')])


@pytest.mark.parametrize("root", ["{}", "file://{}", "viewfs://shared/data"])
def test_downloads_are_unpacked_on_any_file_system(spark, tmp_path, root):
    mount_key = "fs.viewfs.mounttable.shared.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    rows = [
        (-1, "statuses", f"{HEADER}\n7,sent"),
        (2, "statuses", None),
        (3, "../notes", "a"),
    ]
    folder = f"{root.format(tmp_path)}/exports"
    downloads = create_local_dataframe(
        spark, rows, "export_id long, tab string, body string"
    )
    unpack_downloads(downloads, folder, named=True)
    assert {
        str(file.parent.relative_to(tmp_path)) for file in tmp_path.rglob("part-*")
    } == {
        "exports/tab=statuses/name=statuses_-1.csv",
        "exports/tab=statuses/name=statuses_2.csv",
        "exports/tab=other/name=other_3.csv",
    }
    files = parse_file_names(ExportFolder(spark, folder).bodies).select(
        "export_id", "tab"
    )
    assert_rows_equal(files, [(-1, "statuses"), (2, "statuses"), (3, "other")])
    extracted = extract_feed(spark, STATUSES, tab_folder(folder, "statuses"))
    assert_rows_equal(extracted.select("id", "status"), [(7, "sent")])


def test_file_listing_parallelism_is_capped(spark, tmp_path):
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    for i in range(max_tasks + 40):
        (tmp_path / str(i)).mkdir()
        (tmp_path / f"{i}/a.csv").touch()
    with recorded_stages(spark) as stages:
        folder = ExportFolder(spark.newSession(), str(tmp_path))
    assert [stage.numTasks() for stage in stages] == [max_tasks]
    assert folder.files().count() == max_tasks + 40


def test_each_delivery_has_one_folder_per_tab(spark, tmp_path):
    downloads = spark.range(10).selectExpr(
        "id AS export_id", "'statuses' AS tab", "'a' AS body"
    )
    deliveries = unpack_deliveries(downloads, str(tmp_path), 2)
    folders = [str(file.parent) for file in tmp_path.rglob("part-*")]
    assert len(folders) == 10
    assert set(folders) == {tab_folder(delivery, "statuses") for delivery in deliveries}
