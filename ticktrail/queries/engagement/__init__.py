"""User engagement queries: activity, retention, conversations and message content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktrail.analytics import conversations, engagement, sketches
from ticktrail.queries.support import open_database
from ticktrail.sources.tables import read_feeds, read_messages


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly total users, active users (who sent a message) and the engagement rate."""
    return engagement.compute_weekly_engagement(read_messages(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's inbound, outbound and read counts, active days and longest streak."""
    return engagement.build_user_profiles(*read_feeds(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per day and over trailing 7-day and 28-day windows."""
    return engagement.compute_rolling_active_users(read_messages(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with cohorts based on each user's first inbound message."""
    return engagement.compute_retention_cohorts(read_messages(spark, data_dir))


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's messages, ending a session at a gap of more than 30 minutes."""
    return conversations.sessionize_messages(read_messages(spark, data_dir))


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each inbound message to the next outbound message to that user."""
    return conversations.compute_response_times(read_messages(spark, data_dir))


def template_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the read rate and 24-hour reply rate for each template."""
    return conversations.compute_template_effectiveness(*read_feeds(spark, data_dir))


def top_inbound_content_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent inbound message texts per week."""
    return conversations.get_top_phrases(read_messages(spark, data_dir))


def approx_user_reach(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly reach."""
    daily_sketches = sketches.daily_user_sketches(read_messages(spark, data_dir))
    stored_df = open_database(spark, database).write(
        "daily_user_sketches", daily_sketches
    )
    return sketches.estimate_reach_from_sketches(stored_df)


def approx_frequent_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters behind most duplicates: texts with a frequency of at least 0.5%."""
    return sketches.find_frequent_texts(read_messages(spark, data_dir))
