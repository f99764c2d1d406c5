"""Tests for JSON exports, catalog tables and commit logs."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, read_json_lines
from ticktrail.queries.support import new_database, open_database
from ticktrail.session import create_local_dataframe
from ticktrail.sinks.catalog import Database
from ticktrail.sinks.jsonl import write_jsonl


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, value long")


def failing(df):
    return df.repartition(2).withColumn(
        "value", F.raise_error(F.col("key")).cast("long")
    )


def test_json_preserves_nulls_and_timestamp_precision(spark, tmp_path):
    row = (None, float("nan"), datetime(2024, 5, 1, 12, 0, 0, 1), 2**62 + 1)
    df = create_local_dataframe(
        spark, [row], "text string, share double, time timestamp, id long"
    )
    write_jsonl(df, str(tmp_path / "all"))
    write_jsonl(df, str(tmp_path / "some"), fields=["id", "absent", "text"])
    expected = {
        "text": None,
        "share": None,
        "time": "2024-05-01 12:00:00.000001",
        "id": 2**62 + 1,
    }
    assert [*map(json.loads, read_json_lines(tmp_path / "all"))] == [expected]
    assert read_json_lines(tmp_path / "some") == [f'{{"id":{2**62 + 1},"text":null}}']
    with pytest.raises(AnalysisException, match="already exists"):
        write_jsonl(df, str(tmp_path / "all"))


def test_write_overwrites_or_appends_by_column_name(spark):
    database = open_database(spark, None)
    database.write("table", spark.range(5))
    database.write("table", make_key_value_df(spark, ("a", 1)))
    database.write(
        "table", make_key_value_df(spark, ("b", 2)).select("value", "key"), "append"
    )
    assert_rows_equal(database.table("table"), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="if_exists"):
        database.write("table", spark.range(1), "merge")


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_failed_overwrite_preserves_previous_version(spark, tmp_path, partition_by):
    def open_in_new_catalog():
        name = new_database(spark).name
        return Database(spark.newSession(), name, f"{tmp_path}/our tables").create()

    database = open_in_new_catalog()
    for value in (0, 1):
        database.write(
            "table",
            make_key_value_df(database.spark, ("a", value)),
            partition_by=partition_by,
        )
    partly_failing_df = make_key_value_df(database.spark, ("b", 2)).union(
        failing(make_key_value_df(database.spark, ("c", 3)))
    )
    (result,) = database.publish({"table": partly_failing_df}, partition_by)
    assert not result.ok and len(database.versions("table")) == 2
    for reader in (database, open_in_new_catalog()):
        assert_rows_equal(reader.table("table").select("key", "value"), [("a", 1)])


def test_table_can_be_overwritten_from_itself(spark):
    database = open_database(spark, None)
    stored_df = database.write("table", spark.range(5))
    assert_rows_equal(database.write("table", stored_df.filter("id > 2")), [(3,), (4,)])


def test_published_table_compresses_hex_ids(spark):
    ids = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS uuid")
    stored_df = open_database(spark, None).write("table", ids)
    assert stored_df.select("_metadata.file_size").first()[0] < 0.6 * 32 * 20_000


def test_publish_continues_after_table_failure(spark):
    df = make_key_value_df(spark, ("a", 1))
    failure, success = open_database(spark, None).publish(
        {"bad": failing(df), "good": df}
    )
    assert (failure.ok, failure.row_count, bool(failure.error)) == (False, None, True)
    assert success == ("good", True, 1, None)
