"""User activity, engagement and retention reports.

Every report first aggregates messages to one row per user and day or week. Windows partitioned by
user run after that step, so even the most active user has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktrail.analytics.traffic import USER, get_inbound_messages, get_user_messages
from ticktrail.functions.times import to_utc_date, week_start
from ticktrail.operators.status import with_status_flags

_ROLLING_WINDOW_DAYS = (1, 7, 28)


def compute_weekly_engagement(messages: DataFrame) -> DataFrame:
    """Compute weekly total users, active users (those who sent a message) and engagement rate."""
    user_weeks = (
        get_user_messages(messages)
        .groupBy(week_start("inserted_at").alias("week_start"), USER)
        .agg(F.bool_or("is_inbound").alias("wrote"))
    )
    return (
        user_weeks.groupBy("week_start")
        .agg(F.count("*").alias("users"), F.count_if("wrote").alias("active_users"))
        .withColumn("engagement_rate", F.expr("active_users / users"))
    )


def build_user_profiles(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Summarise each user's inbound, outbound and read counts, active days and longest streak."""
    user_messages = get_user_messages(messages).select(
        USER, "uuid", "inserted_at", "is_inbound"
    )
    user_days = (
        with_status_flags(user_messages, statuses, ["read"])
        .groupBy(USER, F.unix_date(to_utc_date("inserted_at")).alias("day"))
        .agg(
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
            F.expr("count_if(is_inbound) AS inbound"),
            F.expr("count_if(NOT is_inbound) AS outbound"),
            F.expr("count_if(NOT is_inbound AND was_read) AS outbound_read"),
        )
        .withColumn("active_day", F.expr("if(inbound > 0, day, NULL)"))
    )
    user_window = Window.partitionBy(USER).orderBy("day")
    prev_day_active = F.lag("active_day").over(user_window).eqNullSafe(F.col("day") - 1)
    with_starts = user_days.withColumn(
        "opening", F.when(~prev_day_active, F.col("active_day"))
    )
    streaks = with_starts.withColumn(
        "streak", F.col("active_day") - F.max("opening").over(user_window) + 1
    )
    return streaks.groupBy(USER).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(F.sum(name).alias(name) for name in ("inbound", "outbound", "outbound_read")),
        F.count("active_day").alias("active_days"),
        F.expr("bigint(coalesce(max(streak), 0)) AS longest_streak"),
    )


def compute_rolling_active_users(messages: DataFrame) -> DataFrame:
    """Compute exact active user counts over trailing 1-, 7- and 28-day windows.

    Each user is counted once per day, via their most recent active day. Aggregating active days by
    how long they remain the most recent avoids duplicating user rows for each window.
    """
    max_days = max(_ROLLING_WINDOW_DAYS)
    user_days = (
        get_inbound_messages(messages)
        .select(USER, to_utc_date("inserted_at").alias("day"))
        .distinct()
    )
    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy(USER).orderBy("day")), "day"
    )
    spans = user_days.select(
        "day", F.least(days_to_next, F.lit(max_days)).alias("span")
    )
    span_counts = spans.groupBy("day", "span").agg(F.count("*").alias("users"))
    exploded = span_counts.withColumn("age", F.expr("explode(sequence(0, span - 1))"))
    return (
        exploded.groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *(
                F.expr(f"sum(if(age < {n}, users, 0)) AS active_{n}d")
                for n in _ROLLING_WINDOW_DAYS
            )
        )
        .filter("active_1d > 0")
        .withColumn("stickiness", F.col("active_1d") / F.col(f"active_{max_days}d"))
    )


def compute_retention_cohorts(messages: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by each user's first inbound message."""
    user_weeks = (
        get_inbound_messages(messages)
        .select(USER, week_start("inserted_at").alias("week"))
        .distinct()
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy(USER))
    )
    cohort_counts = with_cohort.groupBy(
        "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
    ).agg(F.count("*").alias("active_users"))
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    return cohort_counts.selectExpr(
        "cohort_week",
        "weeks_since",
        "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_users",
        "active_users",
    ).withColumn("retention", F.expr("active_users / cohort_users"))
