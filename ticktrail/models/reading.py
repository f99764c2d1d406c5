"""Predict, as of send time, the probability that an outbound message will be read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktrail.analytics.traffic import USER, get_inbound_messages
from ticktrail.functions.times import (
    timestamp_literal,
    parse_time,
    to_utc_ntz,
    to_utc_date,
)
from ticktrail.models.classifier import fit_and_score
from ticktrail.operators.clean import (
    all_not_null,
    dated_messages,
    keyed_statuses,
    known_statuses,
)
from ticktrail.operators.joins import skew_join, union_by_name
from ticktrail.workspace import materialize

_CATEGORICAL_FEATURES = (
    "message_type",
    "author_type",
    "source_type",
    "template",
    "hour",
)
_HISTORY_FEATURES = ("read_odds", "wrote_ever", "wrote_last_week")


def _outbound_messages(
    messages: DataFrame, statuses: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return one row per outbound uuid, with ``read_known_at`` for reads known before ``cutoff``."""
    outbound = dated_messages(
        messages.filter("direction = 'outbound' AND uuid IS NOT NULL")
    )
    send_record = F.struct(
        F.col("inserted_at").alias("sent_at"),
        F.col("masked_addressees").alias(USER),
        "message_type",
        "author_type",
        "source_type",
        F.xxhash64("content").alias("template"),
    )
    sends = (
        outbound.groupBy("uuid")
        .agg(F.min(send_record).alias("first"))
        .select("uuid", "first.*")
    )
    reads = (
        known_statuses(keyed_statuses(statuses), ["read"])
        .groupBy(F.col("message_uuid").alias("uuid"))
        .agg(
            F.lit(True).alias("was_read"),
            F.min(parse_time("inserted_at")).alias("logged_at"),
        )
    )
    # Clamp to the send time in case the read was logged before its message was sent.
    known_at = F.when(F.isnotnull("logged_at"), F.greatest("logged_at", "sent_at"))
    return (
        skew_join(sends, reads, ["uuid"])
        .fillna(False, "was_read")
        .withColumn(
            "read_known_at", F.when(known_at < timestamp_literal(cutoff), known_at)
        )
        .drop("logged_at")
    )


def _user_history_features(
    sends: DataFrame, messages: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute point-in-time features per user and day, as of the start of that day.

    Reads are known only up to ``cutoff``, so later sends must not count as unread.
    """
    outbound_events = sends.filter(all_not_null(USER)).unpivot(
        USER, ["sent_at", "read_known_at"], "event", "time"
    )
    inbound_events = get_inbound_messages(messages).selectExpr(
        USER, "'wrote' AS event", "inserted_at AS time"
    )
    events = union_by_name(
        [outbound_events.filter(all_not_null("time")), inbound_events]
    )
    event_type = F.col("event")
    daily_counts = events.groupBy(USER, to_utc_date("time").alias("day")).agg(
        F.count_if(
            (event_type == "sent_at") & (F.col("time") < timestamp_literal(cutoff))
        ).alias("sent"),
        F.count_if(event_type == "read_known_at").alias("read"),
        F.count_if(event_type == "wrote").alias("wrote"),
    )
    user_window = Window.partitionBy(USER).orderBy(F.unix_date("day"))

    def sum_prior_days(column: str, start: int = Window.unboundedPreceding) -> Column:
        return F.coalesce(
            F.sum(column).over(user_window.rangeBetween(start, -1)), F.lit(0)
        )

    sent_count = sum_prior_days("sent")
    read_count = sum_prior_days("read")
    return daily_counts.select(
        USER,
        "day",
        F.log((read_count + 1) / (sent_count - read_count + 1)).alias("read_odds"),
        F.log1p(sum_prior_days("wrote")).alias("wrote_ever"),
        F.log1p(sum_prior_days("wrote", start=-7)).alias("wrote_last_week"),
    )


def predict_reads(
    messages: DataFrame, statuses: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on messages sent before ``cutoff`` and predict a ``read_probability`` for the rest.

    The features are the kind of message, its text, the send hour, and the recipient's history
    through the previous day. ``was_read`` is the actual outcome, included for model evaluation.
    """
    sends = materialize(_outbound_messages(messages, statuses, cutoff), "sends")
    dated_sends = sends.withColumns(
        {"day": to_utc_date("sent_at"), "hour": F.hour(to_utc_ntz("sent_at"))}
    )
    history = _user_history_features(sends, messages, cutoff)
    examples = skew_join(dated_sends, history, [USER, "day"]).fillna(
        0.0, _HISTORY_FEATURES
    )
    examples = materialize(examples, "read-examples")
    before_cutoff = F.col("sent_at") < timestamp_literal(cutoff)
    training_df = examples.filter(before_cutoff).withColumn(
        "known_read", F.isnotnull("read_known_at")
    )
    predictions = fit_and_score(
        training_df,
        examples.filter(~before_cutoff),
        "known_read",
        _HISTORY_FEATURES,
        _CATEGORICAL_FEATURES,
    )
    return predictions.selectExpr(
        "uuid", "sent_at", "was_read", "score AS read_probability"
    )
