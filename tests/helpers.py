"""Test helpers for building small feed DataFrames and comparing results."""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from ticktrail.queries.specification import load_specification
from ticktrail.schemas import MESSAGES, STATUSES, Feed
from ticktrail.session import create_local_dataframe


def make_feed_df(spark: SparkSession, feed: Feed, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of ``feed``, filling missing columns with null."""
    rows = [tuple(record.get(name) for name in feed.columns) for record in records]
    return create_local_dataframe(spark, rows, feed.schema.toDDL())


def _rows_to_dicts(columns: str, rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def messages(
    spark: SparkSession, columns: str = "", rows: Iterable[tuple] = ()
) -> DataFrame:
    """Build a raw messages DataFrame from values for the space-separated ``columns``."""
    return make_feed_df(spark, MESSAGES, _rows_to_dicts(columns, rows))


def statuses(
    spark: SparkSession, columns: str = "", rows: Iterable[tuple] = ()
) -> DataFrame:
    """Build a raw statuses DataFrame from values for the space-separated ``columns``."""
    return make_feed_df(spark, STATUSES, _rows_to_dicts(columns, rows))


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples in a deterministic order, optionally selecting ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the ``expected`` rows, including duplicates, in any order."""
    actual_rows = rows_of(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_reference_sql(
    query_name: str, data_dir: str | Path
) -> tuple[list[str], list[tuple]]:
    """Run the named reference query in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            conn.sql(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(load_specification(query_name))
        return result.columns, result.fetchall()


def get_reference_records(query_name: str, data_dir: str | Path) -> list[dict]:
    """Return the rows of the named reference query as dicts keyed by column name."""
    columns, rows = run_reference_sql(query_name, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_reference(
    df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that ``df`` has the same columns and rows as the named reference query."""
    columns, expected = run_reference_sql(query_name, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def read_json_lines(export_dir: str | Path) -> list[str]:
    """Return the sorted, non-empty lines from all part files of a JSON export."""
    texts = (
        part.read_text(encoding="utf-8") for part in Path(export_dir).glob("part-*")
    )
    return sorted(line for text in texts for line in text.split("\n") if line)


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage the block ran."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(owner: object, method: str, on_call: int, after: bool) -> Iterator[None]:
    """Inject and expect a crash just before or ``after`` the ``on_call``-th call to ``method``."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_crash(*args: object) -> object:
        if next(call_counter) != on_call:
            return original(*args)
        if after:
            original(*args)
        raise SimulatedCrash("simulated crash")

    with mock.patch.object(owner, method, inject_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield
