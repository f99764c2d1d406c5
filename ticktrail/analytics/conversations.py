"""Conversation reports: sessions, response times, template effectiveness and top phrases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktrail.analytics.traffic import (
    USER,
    get_inbound_messages,
    get_outbound_messages,
    get_user_messages,
)
from ticktrail.functions.text import trim
from ticktrail.functions.times import seconds_between, week_start
from ticktrail.operators.clean import all_not_null, dated_messages
from ticktrail.operators.duplicates import has_text
from ticktrail.operators.status import with_status_flags
from ticktrail.operators.timeline import (
    gap_slot,
    number_runs,
    with_follow_up,
    with_next_event,
)

TEMPLATE_TYPES = ("template", "hsm")


def sessionize_messages(
    messages: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Aggregate each user's messages into sessions, split at gaps longer than ``max_gap``."""
    message_time = F.col("inserted_at")
    time_buckets = (
        get_user_messages(messages)
        .groupBy(USER, gap_slot("inserted_at", max_gap).alias("slot"))
        .agg(
            F.min(message_time).alias("first"),
            F.max(message_time).alias("last"),
            F.min(F.when(F.col("is_inbound"), message_time)).alias("first_inbound"),
            F.expr("count_if(is_inbound) AS inbound"),
            F.expr("count_if(NOT is_inbound) AS outbound"),
        )
    )
    return (
        number_runs(time_buckets, [USER], max_gap)
        .groupBy(USER, "run")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("inbound").alias("inbound"),
            F.sum("outbound").alias("outbound"),
            F.equal_null(F.min("first_inbound"), F.min("first")).alias(
                "user_initiated"
            ),
        )
        .drop("run")
    )


def compute_response_times(messages: DataFrame) -> DataFrame:
    """Match each inbound message to the next one sent to its user and compute the response time."""
    inbound = get_inbound_messages(messages).select("id", USER, "inserted_at")
    with_responses = with_next_event(
        inbound,
        get_outbound_messages(messages),
        [USER],
        "inserted_at",
        ["id", "author_type"],
    )
    return with_responses.selectExpr(
        "id",
        USER,
        "inserted_at AS received_at",
        "next.id AS response_id",
        "next.author_type AS response_author_type",
        "next.inserted_at AS responded_at",
    ).withColumn("wait_seconds", seconds_between("received_at", "responded_at"))


def compute_template_effectiveness(
    messages: DataFrame,
    statuses: DataFrame,
    reply_window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute read and reply rates per template text, counting replies within ``reply_window``."""
    templates = messages.filter(
        F.col("message_type").isin(*TEMPLATE_TYPES) & all_not_null("content")
    )
    sends = get_outbound_messages(templates).select(
        "content", USER, "uuid", "inserted_at"
    )
    sends = with_status_flags(sends, statuses, ["read"])
    sends = with_follow_up(
        sends, get_inbound_messages(messages), [USER], "inserted_at", reply_window
    )
    return (
        sends.groupBy("content")
        .agg(
            F.count("*").alias("sends"),
            F.count_distinct(USER).alias("recipients"),
            F.count_if("was_read").alias("read"),
            F.count_if("followed").alias("replied"),
        )
        .selectExpr("*", "read / sends AS read_rate", "replied / sends AS reply_rate")
    )


def get_top_phrases(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent inbound texts per week, after trimming and lowercasing."""
    inbound = dated_messages(
        messages.filter("direction = 'inbound'").filter(has_text())
    )
    phrase_counts = inbound.groupBy(
        week_start("inserted_at").alias("week_start"),
        F.lower(trim("content")).alias("phrase"),
    ).agg(
        F.count("*").alias("messages"),
        F.count_distinct("masked_from_addr").alias("users"),
    )
    # Spark also applies the limit before the shuffle, so a week's task gets only top-N candidates.
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("messages"), "phrase")
    return phrase_counts.select(
        "week_start",
        F.row_number().over(rank_window).alias("position"),
        "phrase",
        "messages",
        "users",
    ).filter(F.col("position") <= top_n)
