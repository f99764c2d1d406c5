"""Streaming alerts that are raised as rows arrive and corrected by late data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.functions.times import timestamp_literal, micros_between, to_microseconds
from ticktrail.operators.clean import all_not_null, dated_messages
from ticktrail.operators.duplicates import DUPLICATE_WINDOW, has_text
from ticktrail.operators.status import earliest_times
from ticktrail.operators.timeline import SLOT, crowded_slots, number_runs
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.session import cached
from ticktrail.sinks.commit_log import KeyedLog
from ticktrail.streaming.job import StreamQuerySpec, StreamJob, commit_batch

_DUPLICATE_SEND_KEYS = ("masked_addressees", "content")


class DuplicateAlerts(StreamJob):
    """Detect bursts of identical messages to a user, each within ``window`` of the previous one.

    A stateful aggregation finds the time slots that contain duplicates, and only those are stored.
    Whenever a slot changes, the bursts for its user and text are recomputed from the stored slots,
    so a late row can extend a burst or merge two.
    """

    feeds = (MESSAGES,)

    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta = DUPLICATE_WINDOW
    ) -> None:
        super().__init__(spark, folder)
        self.window = window
        self.slots = KeyedLog(
            spark, f"{folder}/crowded_slots", [*_DUPLICATE_SEND_KEYS, SLOT]
        )
        self.alerts = KeyedLog(spark, f"{folder}/alerts", _DUPLICATE_SEND_KEYS)

    def flows(self, messages: DataFrame) -> dict[str, StreamQuerySpec]:
        outbound = messages.filter("direction = 'outbound'")
        sends = dated_messages(
            outbound.filter(all_not_null("masked_addressees") & has_text())
        )
        duplicate_slots = crowded_slots(
            sends, _DUPLICATE_SEND_KEYS, "inserted_at", self.window
        )
        return {"crowded_slots": StreamQuerySpec(duplicate_slots, self._store)}

    def _store(self, label: str, batch_df: DataFrame) -> None:
        commit_batch(self.slots, label, batch_df.distinct())
        slots = self.slots.rows_for(
            self.slots.rows_of(label).select(*_DUPLICATE_SEND_KEYS)
        )
        runs = number_runs(slots, _DUPLICATE_SEND_KEYS, self.window).groupBy(
            *_DUPLICATE_SEND_KEYS, "run"
        )
        bursts = runs.agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("rows").alias("messages"),
        )
        self.alerts.commit(label, bursts.drop("run"))

    def read(self) -> DataFrame:
        return self.alerts.read()


class UndeliveredAlerts(StreamJob):
    """Detect messages that were sent but neither delivered nor read within ``timeout``.

    The table stores messages flagged as ``late``, plus a retraction for any that turn out to have
    arrived on time. A deadline can pass without a new row arriving, so deadlines are checked at
    read time against ``as_of``, which defaults to the current time.
    """

    feeds = (STATUSES,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(hours=1),
        as_of: datetime | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.patience = timeout
        self.as_of = as_of
        self.table = KeyedLog(spark, f"{folder}/alerts", ["message_uuid"])

    def flows(self, statuses: DataFrame) -> dict[str, StreamQuerySpec]:
        status_times = earliest_times(statuses, ["sent", "delivered", "read", "failed"])
        sent = status_times.filter(all_not_null("sent_at")).select(
            "message_uuid",
            "sent_at",
            F.least("delivered_at", "read_at").alias("arrived_at"),
            all_not_null("failed_at").alias("has_failed"),
        )
        timed_out = micros_between("sent_at", "arrived_at") > to_microseconds(
            self.patience
        )
        flagged = sent.withColumn("late", F.isnull("arrived_at") | timed_out)
        return {"alerts": StreamQuerySpec(flagged, self._store)}

    def _store(self, label: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            changes, on_time = batch_df.filter("late"), batch_df.filter("NOT late")
            if self.table.last_label():
                open_alerts = self.table.rows_for(
                    on_time.select("message_uuid")
                ).filter("late")
                changes = changes.union(
                    on_time.join(open_alerts, "message_uuid", "left_semi")
                )
            commit_batch(self.table, label, changes)

    def read(self) -> DataFrame:
        now = timestamp_literal(self.as_of) if self.as_of else F.current_timestamp()
        deadline_passed = micros_between("sent_at", now) >= to_microseconds(
            self.patience
        )
        return self.table.read().filter(F.col("late") & deadline_passed).drop("late")
