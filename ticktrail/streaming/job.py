"""Base class and helpers for streaming jobs: storage, checkpoints and exactly-once writes.

Statuses arrive weeks late and some are dated decades ahead, so a watermark would drop real data.
Jobs retain their state indefinitely instead. State has a fixed size per key and is stored in
RocksDB, and each micro-batch writes only the keys it updates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticktrail.schemas import Feed
from ticktrail.session import default_settings, shuffle_partitions
from ticktrail.sinks.commit_log import AppendLog
from ticktrail.workspace import normalize_file_uri

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BATCH_PREFIX = "batch-"

BatchWriter = Callable[[str, DataFrame], None]


class StreamQuerySpec(NamedTuple):
    """A streaming DataFrame and the function that writes each of its labelled micro-batches."""

    rows: DataFrame
    store: BatchWriter


def commit_batch(log: AppendLog, label: str, rows: DataFrame) -> None:
    """Commit a stateful query's micro-batch, or write it to the noop sink if already committed.

    Spark only updates its state for batches that are evaluated, so a replayed batch must still run.
    """
    if not log.commit(label, rows):
        rows.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store tables and checkpoints in ``folder``.

    A job reads one stream per entry in ``feeds``, or a stream of export files if that is empty.
    """

    feeds: ClassVar[tuple[Feed, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def flows(self, *streams: DataFrame) -> dict[str, StreamQuerySpec]:
        """Return the query specs for the input ``streams``, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the latest committed batch."""

    def start(
        self,
        *streams: DataFrame,
        every: timedelta | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every``, or with ``availableNow`` by default.

        ``state_partitions`` cannot change after the first start, so choose it for the eventual
        state size. It defaults to the session's number of shuffle partitions.
        """
        partition_conf = {
            _STATE_PARTITIONS_KEY: state_partitions or shuffle_partitions(self.spark)
        }
        queries = []
        with default_settings(
            self.spark, _STATE_SETTINGS, partition_conf
        ), ExitStack() as on_failure:
            for name, spec in self.flows(*streams).items():
                queries.append(self._start(name, spec, every))
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def _start(
        self, name: str, spec: StreamQuerySpec, every: timedelta | None
    ) -> StreamingQuery:
        writer = spec.rows.writeStream.outputMode("update")
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        writer = writer.foreachBatch(
            lambda rows, batch_id: spec.store(f"{_BATCH_PREFIX}{batch_id}", rows)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")

    def files_in_batch(self, name: str, label: str) -> DataFrame:
        """Return each ``file`` that the single-source query ``name`` read in batch ``label``.

        Uses the checkpoint's source log, which also lists empty files that produce no rows.
        """
        batch_id = int(label.removeprefix(_BATCH_PREFIX))
        log_glob = f"{self.folder}/checkpoints/{name}/sources/0/{{{batch_id},{batch_id}.compact}}"
        entries = self.spark.read.json(log_glob, "path string, batchId long").filter(
            f"batchId = {batch_id}"
        )
        return entries.select(normalize_file_uri("path").alias("file"))

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available data and block until the queries terminate."""
        queries = self.start(*streams, state_partitions=state_partitions)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
