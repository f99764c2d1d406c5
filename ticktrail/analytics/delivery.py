"""Delivery and failure metrics for outbound messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktrail.analytics.traffic import USER, get_outbound_messages
from ticktrail.functions.times import (
    micros_between,
    to_microseconds,
    seconds_between,
    to_utc_date,
)
from ticktrail.operators.clean import (
    all_not_null,
    clean_messages,
    clean_statuses,
    dated_messages,
    known_statuses,
    passes_cleaning,
    filter_parseable_times,
)
from ticktrail.operators.joins import skew_join, union_by_name
from ticktrail.operators.status import (
    count_per_status,
    earliest_times,
    with_status_flags,
)
from ticktrail.operators.timeline import with_next_event
from ticktrail.schemas import KNOWN_STATUSES

_OUTCOMES = ("sent", "delivered", "read", "failed")


def _with_delivery_flags(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``arrived`` (delivered or read) and ``lost`` (failed and never arrived)."""
    flagged = with_status_flags(messages, statuses, ["delivered", "read", "failed"])
    return flagged.selectExpr(
        *messages.columns,
        "was_delivered OR was_read AS arrived",
        "was_failed AND NOT (was_delivered OR was_read) AS lost",
    )


def compute_daily_performance(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute outcome counts, shares and mean read latency per day and outbound message type."""
    events = clean_statuses(known_statuses(statuses, _OUTCOMES))
    last_sent, last_read = (
        F.max(F.when(F.col("status") == status, F.col("timestamp")))
        for status in ("sent", "read")
    )
    message_stats = events.groupBy(F.col("message_uuid").alias("uuid")).agg(
        *count_per_status(), seconds_between(last_sent, last_read).alias("wait")
    )
    outbound = clean_messages(messages.filter("direction = 'outbound'")).select(
        "uuid", to_utc_date("inserted_at").alias("day"), "message_type"
    )
    return (
        skew_join(outbound, message_stats, ["uuid"])
        .groupBy("day", "message_type")
        .agg(
            F.count("*").alias("messages"),
            *(F.expr(f"count_if({outcome} > 0) AS {outcome}") for outcome in _OUTCOMES),
            *(F.expr(f"count_if({o} > 0) / count(*) AS {o}_share") for o in _OUTCOMES),
            F.avg(F.when(F.col("wait") >= 0, F.col("wait"))).alias(
                "mean_seconds_to_read"
            ),
        )
    )


def compute_delivery_funnel(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count outbound messages at each delivery stage, rolled up by author type and message type.

    A later stage implies the earlier ones, so a missing status event cannot widen the funnel.
    """
    outbound = messages.filter(passes_cleaning()).filter("direction = 'outbound'")
    stage_counts = (
        with_status_flags(outbound, statuses, _OUTCOMES)
        .withColumn("arrived", F.expr("was_delivered OR was_read"))
        .groupBy("author_type", "message_type")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(was_sent OR arrived) AS reached_sent"),
            F.expr("count_if(arrived) AS reached_delivered"),
            F.expr("count_if(was_read) AS reached_read"),
            F.expr("count_if(was_failed AND NOT arrived) AS failed_undelivered"),
        )
    )
    count_cols = stage_counts.columns[2:]
    # A rollup of empty input has no grand total, so add a row with null counts to guarantee one.
    placeholder = messages.sparkSession.range(1, numPartitions=1).select()
    level = (
        F.when(F.grouping("author_type") == 1, "total")
        .when(F.grouping("message_type") == 1, "author")
        .otherwise("detail")
    )
    return (
        union_by_name([stage_counts, placeholder])
        .rollup("author_type", "message_type")
        .agg(
            level.alias("level"),
            *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in count_cols),
        )
        .filter("messages > 0 OR level = 'total'")
        .select("level", *stage_counts.columns)
        .withColumn("read_rate", F.try_divide("reached_read", "reached_delivered"))
    )


def detect_failure_spikes(
    statuses: DataFrame, baseline_days: int = 7, factor: int = 3, min_failures: int = 3
) -> DataFrame:
    """Compute daily failure rates per sending number and flag those over ``factor`` x baseline."""
    outcomes = known_statuses(
        statuses.filter(all_not_null("number_id")), ["delivered", "failed"]
    )
    daily_counts = (
        filter_parseable_times(outcomes, "timestamp")
        .groupBy("number_id", to_utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("outcomes"),
            F.expr("count_if(status = 'failed') AS failed"),
        )
    )
    baseline_window = (
        Window.partitionBy("number_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    past_failed = F.sum("failed").over(baseline_window)
    past_outcomes = F.sum("outcomes").over(baseline_window)
    # Cross-multiply as decimals to compare the two rates exactly and without overflow.
    failed, total = (
        F.col(name).cast("decimal(19, 0)") for name in ("failed", "outcomes")
    )
    is_spike = (failed >= min_failures) & (
        failed * past_outcomes > total * past_failed * factor
    )
    return daily_counts.select(
        "*",
        F.expr("failed / outcomes AS failure_rate"),
        (past_failed / past_outcomes).alias("baseline_rate"),
        F.coalesce(is_spike, F.lit(False)).alias("spike"),
    )


def compute_daily_backlog(statuses: DataFrame) -> DataFrame:
    """Count messages sent, resolved by any other status, and still pending at each day's end."""
    sent = earliest_times(statuses, KNOWN_STATUSES).filter(all_not_null("sent_at"))
    first_outcome_at = F.least(
        *(f"{status}_at" for status in KNOWN_STATUSES if status != "sent")
    )
    closed_at = F.when(
        first_outcome_at.isNotNull(), F.greatest(first_outcome_at, "sent_at")
    )
    intervals = sent.select(
        to_utc_date("sent_at").alias("opens"), to_utc_date(closed_at).alias("closes")
    )
    daily_counts = (
        intervals.unpivot([], ["opens", "closes"], "change", "day")
        .filter(all_not_null("day"))
        .groupBy("day")
        .agg(
            F.expr("count_if(change = 'opens') AS opened"),
            F.expr("count_if(change = 'closes') AS closed"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per day.
    running_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_counts.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
    )


def find_unreachable_users(
    messages: DataFrame, statuses: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Return users with at least ``min_failures`` failed messages since their last delivery."""
    sends = get_outbound_messages(messages.filter(all_not_null("uuid"))).select(
        USER, "uuid", "inserted_at"
    )
    outcomes = _with_delivery_flags(sends, statuses)
    last_successes = (
        outcomes.filter("arrived")
        .groupBy(USER)
        .agg(F.max("inserted_at").alias("last_success_at"))
    )
    return (
        skew_join(outcomes.filter("lost"), last_successes, [USER])
        .filter("last_success_at IS NULL OR inserted_at > last_success_at")
        .groupBy(USER)
        .agg(
            F.count_distinct("uuid").alias("failed_messages"),
            F.min("inserted_at").alias("failing_since"),
            F.max("last_success_at").alias("last_success_at"),
        )
        .filter(F.col("failed_messages") >= min_failures)
    )


def compute_resend_outcomes(
    messages: DataFrame,
    statuses: DataFrame,
    resend_window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Match each failed, undelivered message to its resend, if any.

    A resend is the next message with the same recipient and content within ``resend_window``.
    """
    resend_keys = ["masked_addressees", "content"]
    outbound = messages.filter(all_not_null("uuid", *resend_keys)).filter(
        "direction = 'outbound'"
    )
    outbound = outbound.withColumn("thread", F.xxhash64(*resend_keys))
    # Few (recipient, content) pairs ever fail. Prefiltering by hash keeps the other rows, and the
    # message text, out of later shuffles; a hash collision only adds a harmless extra row.
    failed_hashes = (
        _with_delivery_flags(outbound, statuses)
        .filter("lost")
        .select("thread")
        .distinct()
    )
    sends = (
        dated_messages(skew_join(outbound, failed_hashes, ["thread"], "left_semi"))
        .groupBy("uuid", *resend_keys)
        .agg(F.min("inserted_at").alias("sent_at"))
    )
    sends = _with_delivery_flags(sends, statuses)
    with_resends = with_next_event(
        sends.filter("lost"), sends, resend_keys, "sent_at", ["uuid", "arrived"]
    )
    within_window = micros_between("sent_at", "next.sent_at") <= to_microseconds(
        resend_window
    )
    return with_resends.withColumn(
        "next", F.when(within_window, F.col("next"))
    ).selectExpr(
        "uuid",
        *resend_keys,
        "sent_at",
        "next.uuid AS resend_uuid",
        "next.sent_at AS resend_at",
        "next.arrived AS resend_arrived",
    )
