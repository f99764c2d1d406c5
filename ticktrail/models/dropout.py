"""Dropout (churn) prediction for recently active users."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.analytics.traffic import USER, get_user_messages
from ticktrail.functions.times import timestamp_literal, micros_between, to_microseconds
from ticktrail.models.classifier import fit_and_score
from ticktrail.operators.clean import (
    all_not_null,
    keyed_statuses,
    known_statuses,
    filter_parseable_times,
)
from ticktrail.operators.joins import skew_join
from ticktrail.workspace import materialize

# A user who wrote within the last RECENT_DAYS has dropped out after INACTIVITY_DAYS of not writing.
RECENT_DAYS = 28
INACTIVITY_DAYS = 14

# Training observation dates, as day offsets from the cutoff. Each label window ends by the
# cutoff.
_TRAINING_DAY_OFFSETS = tuple(-INACTIVITY_DAYS - 7 * weeks for weeks in range(4))


def _aggregate_daily_events(
    messages: DataFrame, statuses: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count messages written, received and read per user and ``day`` (offset from ``cutoff``)."""
    reads = (
        filter_parseable_times(
            known_statuses(keyed_statuses(statuses), ["read"]), "inserted_at"
        )
        .groupBy(F.col("message_uuid").alias("uuid"))
        .agg(F.min("inserted_at").alias("logged_at"))
    )
    user_messages = get_user_messages(messages).select(
        USER, "uuid", "inserted_at", "is_inbound"
    )
    event_times = skew_join(user_messages, reads, ["uuid"]).selectExpr(
        USER,
        "if(is_inbound, inserted_at, NULL) AS wrote",
        "if(is_inbound, NULL, inserted_at) AS received",
        "if(is_inbound OR logged_at IS NULL, NULL, greatest(logged_at, inserted_at)) AS read",
    )
    event_types = event_times.columns[1:]
    day = F.floor(
        micros_between(timestamp_literal(cutoff), "time")
        / to_microseconds(timedelta(days=1))
    )
    return (
        event_times.unpivot(USER, event_types, "event", "time")
        .filter(all_not_null("time"))
        .groupBy(USER, day.alias("day"))
        .agg(
            *(
                F.count_if(F.col("event") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
    )


def _sum_trailing_days(event_type: str, days: int) -> Column:
    return F.expr(f"sum(if(age BETWEEN 1 AND {days}, {event_type}, 0))")


def _build_features() -> dict[str, Column]:
    """Build feature aggregations over a user's daily counts. A positive ``age`` marks a past day."""
    active_filter = "FILTER (WHERE wrote > 0 AND age > 0)"
    return {
        "days_silent": F.expr(f"log(min(age) {active_filter})"),
        "days_known": F.expr("log(max(age))"),
        "days_active": F.expr(f"log1p(count_if(age <= {RECENT_DAYS}) {active_filter})"),
        "days_active_earlier": F.expr(
            f"log1p(count_if(age > {RECENT_DAYS}) {active_filter})"
        ),
        "wrote_last_week": F.log1p(_sum_trailing_days("wrote", 7)),
        "received_last_week": F.log1p(_sum_trailing_days("received", 7)),
        "read_last_week": F.log1p(_sum_trailing_days("read", 7)),
        "received_recently": F.log1p(_sum_trailing_days("received", RECENT_DAYS)),
        "read_recently": F.log1p(_sum_trailing_days("read", RECENT_DAYS)),
    }


def predict_dropout(
    messages: DataFrame, statuses: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict a ``dropout_probability`` for each user who wrote shortly before ``cutoff``.

    Training and scoring only use rows stored before the cutoff. Later rows only affect
    ``dropped_out``, the actual outcome, which is included for model evaluation.
    """
    observed_on = F.explode(F.lit([0, *_TRAINING_DAY_OFFSETS]))
    features = _build_features()
    examples = (
        _aggregate_daily_events(messages, statuses, cutoff)
        .withColumn("observed_on", observed_on)
        .withColumn("age", F.expr("observed_on - day"))
        .groupBy(USER, "observed_on")
        .agg(
            _sum_trailing_days("wrote", RECENT_DAYS).alias("recent_inbound"),
            F.expr(
                f"sum(if(age BETWEEN {1 - INACTIVITY_DAYS} AND 0, wrote, 0)) = 0 AS dropped_out"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("recent_inbound > 0")
    )
    examples = materialize(examples, "dropout-examples")
    training_df = examples.filter("observed_on < 0")
    scoring_df = examples.filter("observed_on = 0")
    predictions = fit_and_score(training_df, scoring_df, "dropped_out", list(features))
    return predictions.selectExpr(
        USER, "recent_inbound", "dropped_out", "score AS dropout_probability"
    )
