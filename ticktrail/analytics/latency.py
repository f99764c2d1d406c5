"""Status transition latency and ingestion lag reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.times import (
    seconds_between,
    to_utc_ntz,
    to_utc_date,
    week_start,
)
from ticktrail.operators.clean import (
    all_not_null,
    dated_statuses,
    known_statuses,
    filter_parseable_times,
)
from ticktrail.operators.reconcile import DELIVERY_STAGES
from ticktrail.operators.status import earliest_times
from ticktrail.operators.timeline import Running, minute_of, with_running
from ticktrail.schemas import KNOWN_STATUSES

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def compute_ingestion_lag(statuses: DataFrame) -> DataFrame:
    """Summarise the lag from event time to ingestion time per event day and status.

    ``arrived_later_day`` counts late-arriving events that an end-of-day run would have missed.
    """
    events = filter_parseable_times(
        filter_parseable_times(known_statuses(statuses), "timestamp"), "inserted_at"
    )
    lags = events.select(
        to_utc_date("timestamp").alias("day"),
        "status",
        to_utc_date("inserted_at").alias("arrival_day"),
        seconds_between("timestamp", "inserted_at").alias("seconds"),
    )
    return lags.groupBy("day", "status").agg(
        F.count("*").alias("events"),
        F.expr("count_if(seconds < 0) AS negative_lags"),
        F.expr("count_if(seconds > 3600) AS over_one_hour"),
        F.expr("count_if(arrival_day > day) AS arrived_later_day"),
        F.expr("avg(seconds) FILTER (WHERE seconds >= 0) AS mean_lag_seconds"),
        F.expr("max(seconds) FILTER (WHERE seconds >= 0) AS max_lag_seconds"),
    )


def transitions(statuses: DataFrame) -> DataFrame:
    """Compute the frequency and mean latency of transitions between consecutive message statuses.

    Events are deduplicated, and timestamp ties are broken by lifecycle order.
    """
    status_order = F.lit(list(KNOWN_STATUSES))
    events = dated_statuses(known_statuses(statuses)).select(
        "message_uuid",
        "timestamp",
        F.array_position(status_order, F.col("status")).alias("step"),
    )
    with_previous = with_running(
        events.distinct(),
        keys=["message_uuid"],
        order=["timestamp", "step"],
        segment=minute_of("timestamp"),
        measures={"previous": Running(F.max, F.struct("timestamp", "step"))},
    )
    by_transition = with_previous.filter(all_not_null("previous")).groupBy(
        status_order[F.expr("int(previous.step - 1)")].alias("from_status"),
        status_order[F.expr("int(step - 1)")].alias("to_status"),
    )
    stats = by_transition.agg(
        F.count("*").alias("transitions"),
        F.avg(seconds_between("previous.timestamp", "timestamp")).alias("mean_seconds"),
    )
    share_expr = (
        "transitions / sum(transitions) OVER (PARTITION BY from_status) AS share"
    )
    return stats.selectExpr(
        "from_status", "to_status", "transitions", share_expr, "mean_seconds"
    )


def compute_read_rates_by_send_time(
    statuses: DataFrame, read_window: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compute the read rate and median read latency per UTC send weekday and hour.

    Only reads within ``read_window`` count. The median is exact and is computed from a latency
    histogram, which avoids shuffling all latencies for a large campaign's hour to a single task.
    """
    sent = earliest_times(statuses, ["sent", "read"]).filter(all_not_null("sent_at"))
    latency = seconds_between("sent_at", "read_at")
    histogram = sent.groupBy(
        (F.weekday(to_utc_date("sent_at")) + 1).alias("weekday"),
        F.hour(to_utc_ntz("sent_at")).alias("hour"),
        F.when(latency.between(0, read_window.total_seconds()), latency).alias("wait"),
    ).agg(F.count("*").alias("messages"))
    histogram = histogram.withColumn("reads", F.expr("if(wait IS NULL, 0, messages)"))
    cumulative_counts = with_running(
        histogram,
        keys=["weekday", "hour"],
        order=["wait"],
        segment=F.floor(F.col("wait") / 10),
        measures={
            "below": Running(F.sum, F.col("reads")),
            "above": Running(F.sum, F.col("reads"), ahead=True),
        },
    ).fillna(0, ["below", "above"])
    # A latency is a median value if at most half of the reads fall on either side of it.
    return cumulative_counts.groupBy("weekday", "hour").agg(
        F.sum("messages").alias("messages"),
        F.sum("reads").alias("read_in_day"),
        F.expr("sum(reads) / sum(messages) AS read_rate"),
        F.expr(
            "avg(wait) FILTER (WHERE abs(below - above) <= reads) AS median_wait_seconds"
        ),
    )


def compute_weekly_percentiles(
    statuses: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate latency percentiles, in seconds, per delivery stage and the week it started."""
    stage_structs = [
        F.struct(
            week_start(f"{start}_at").alias("week_start"),
            F.lit(f"{start}_to_{end}").alias("stage"),
            seconds_between(f"{start}_at", f"{end}_at").alias("seconds"),
        )
        for start, end in pairwise(DELIVERY_STAGES)
    ]
    latencies = earliest_times(statuses, DELIVERY_STAGES).select(
        F.inline(F.array(*stage_structs))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summary = (
        latencies.filter("seconds >= 0")
        .groupBy("week_start", "stage")
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("seconds", fractions, _PERCENTILE_ACCURACY).alias(
                "points"
            ),
        )
    )
    percentile_cols = {
        f"p{percentile}": F.col("points")[i] for i, percentile in enumerate(percentiles)
    }
    return summary.withColumns(percentile_cols).drop("points")
