"""Publish results as Parquet tables in a Spark catalog database.

Table replacement is atomic: data is written to a new directory under ``<table>.versions``, an empty
marker file commits the version, and only then is the catalog pointed at the new location.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticktrail.session import run_concurrently
from ticktrail.workspace import (
    COMPRESSION,
    create_marker,
    list_names,
    read_text_file,
    write_text_file,
)

logger = logging.getLogger(__name__)

_WRITE_MODES = ("replace", "append")

# Each version stores its schema, which cannot be inferred from empty or null partitions.
_LAYOUT_FILE = "_layout.json"


class PublishError(RuntimeError):
    """The database or one of its tables is unavailable."""


class TableOutcome(NamedTuple):
    """The result of publishing one table."""

    table_name: str
    ok: bool
    row_count: int | None
    error: str | None


@contextmanager
def _wrap_spark_errors(action: str) -> Iterator[None]:
    """Re-raise Spark errors as :class:`PublishError`, naming the failed ``action``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        text = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        reason = text.strip().partition("\n")[0]
        raise PublishError(f"Cannot {action}: {reason}") from error


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Database:
    """A database in the session catalog, stored at ``location`` or in the default warehouse.

    Methods raise :class:`PublishError` if a catalog or storage operation fails.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    def create(self) -> Database:
        """Create the database if it does not exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)}"
        with _wrap_spark_errors(f"create database {self.name}"):
            if self.location:
                self.spark.sql(
                    f"{statement} LOCATION :folder", args={"folder": self.location}
                )
            else:
                self.spark.sql(statement)
        return self

    @cached_property
    def _folder(self) -> str:
        return unquote(
            self.spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of ``table`` for use in SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def _markers(self, table: str) -> str:
        return f"{self._folder}/{table}.versions/_complete"

    def versions(self, table: str) -> list[str]:
        """List version paths, oldest first. A retention policy may delete all but the latest."""
        names = list_names(self.spark, self._markers(table))
        return [f"{self._folder}/{table}.versions/{name}" for name in names]

    def _register(
        self, table: str, path: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Point ``table`` at ``path``, recreating it if it is partitioned or its schema changed."""
        name = self.qualified(table)
        sql = partial(self.spark.sql, args={"path": path})
        if not partition_by and self.spark.catalog.tableExists(name):
            partitioned = any(
                column.isPartition for column in self.spark.catalog.listColumns(name)
            )
            if not partitioned and self.spark.table(name).schema == schema:
                sql(f"ALTER TABLE {name} SET LOCATION :path")
                return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :path"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _replace(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        version = f"{len(self.versions(table)):09d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._folder}/{table}.versions/{version}"
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=COMPRESSION
        )
        schema = df.schema.toNullable()
        layout = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        write_text_file(self.spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
        create_marker(self.spark, f"{self._markers(table)}/{version}")
        self._register(table, path, schema, partition_by)

    def _exists(self, table: str) -> bool:
        """Check whether ``table`` exists, re-registering it if an in-memory catalog lost it."""
        if self.spark.catalog.tableExists(self.qualified(table)):
            return True
        if versions := self.versions(table):
            layout = json.loads(
                read_text_file(self.spark, f"{versions[-1]}/{_LAYOUT_FILE}")
            )
            schema = StructType.fromJson(layout["schema"])
            self._register(table, versions[-1], schema, layout["partition_by"])
        return bool(versions)

    def table(self, table: str) -> DataFrame:
        """Read the current version of ``table``."""
        with _wrap_spark_errors(f"read table {table}"):
            if not self._exists(table):
                raise PublishError(
                    f"Cannot read table {table}: it has never been published."
                )
            return self.spark.table(self.qualified(table))

    def previous(self, table: str) -> DataFrame:
        """Read the previous version of ``table`` with the current schema; empty if none exists."""
        current_df = self.table(table)
        previous_versions = self.versions(table)[:-1]
        if not previous_versions:
            return current_df.filter(F.lit(False))
        with _wrap_spark_errors(f"read the previous version of table {table}"):
            return self.spark.read.schema(current_df.schema).parquet(
                previous_versions[-1]
            )

    def write(
        self,
        table: str,
        df: DataFrame,
        if_exists: str = "replace",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the data and schema of ``table``, or append by column name; return the table."""
        if if_exists not in _WRITE_MODES:
            raise ValueError(f"if_exists must be one of {_WRITE_MODES}: {if_exists!r}")
        name = self.qualified(table)
        with _wrap_spark_errors(f"write table {table}"):
            if if_exists == "append" and self._exists(table):
                df.write.saveAsTable(
                    name, "parquet", "append", list(partition_by) or None
                )
            else:
                self._replace(table, df, partition_by)
            return self.spark.table(name)

    def materialize(self, table: str, query: str) -> DataFrame:
        """Replace ``table`` with the result of a Spark SQL ``query``; return the table."""
        return self.write(table, self.spark.sql(query))

    def publish(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> list[TableOutcome]:
        """Replace ``tables`` concurrently. Tables that fail are reported and left unchanged."""
        actions = [
            partial(self._outcome, *item, partition_by) for item in tables.items()
        ]
        outcomes = run_concurrently(self.spark, actions)
        published_count = sum(outcome.ok for outcome in outcomes)
        logger.info(
            "Published %d of %d tables in %s", published_count, len(outcomes), self.name
        )
        return outcomes

    def _outcome(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> TableOutcome:
        try:
            published_df = self.write(table, df, partition_by=partition_by)
            with _wrap_spark_errors(f"read table {table}"):
                row_count = published_df.count()
        except PublishError as error:
            logger.warning("%s", error)
            return TableOutcome(table, False, None, str(error))
        logger.info("Table %s has %d rows", table, row_count)
        return TableOutcome(table, True, row_count, None)
