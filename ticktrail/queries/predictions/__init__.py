"""Prediction and clustering models trained on message traffic, with model metrics logging."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ticktrail.models.classifier import evaluate
from ticktrail.models.dropout import predict_dropout
from ticktrail.models.reading import predict_reads
from ticktrail.models.segments import describe_segments, segment_users
from ticktrail.models.topics import assign_topics, weekly_topic_volume
from ticktrail.sources.tables import read_feeds, read_messages

logger = logging.getLogger(__name__)

# Default cutoffs between the training and scoring periods.
READ_CUTOFF = datetime(2024, 12, 1, tzinfo=timezone.utc)
DROPOUT_CUTOFF = datetime(2024, 12, 9, tzinfo=timezone.utc)


def _log_summary(title: str, summary: DataFrame) -> None:
    """Log each row of ``summary``, which has one row per model or segment."""
    for row in summary.collect():
        logger.info("%s: %s", title, row.asDict())


def predict_message_read(
    spark: SparkSession, data_dir: str, cutoff: datetime = READ_CUTOFF
) -> DataFrame:
    """Return the read probability and actual outcome of messages sent at or after ``cutoff``."""
    scored_df = predict_reads(*read_feeds(spark, data_dir), cutoff)
    _log_summary(
        "Read model on later messages",
        evaluate(scored_df, "was_read", "read_probability"),
    )
    return scored_df


def predict_user_dropout(
    spark: SparkSession, data_dir: str, cutoff: datetime = DROPOUT_CUTOFF
) -> DataFrame:
    """Return the dropout (churn) probability and actual outcome of users active at ``cutoff``."""
    scored_df = predict_dropout(*read_feeds(spark, data_dir), cutoff)
    _log_summary(
        "Dropout model on later weeks",
        evaluate(scored_df, "dropped_out", "dropout_probability"),
    )
    return scored_df


def user_engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their inbound, outbound and read activity."""
    segmented_df = segment_users(*read_feeds(spark, data_dir))
    _log_summary("Engagement segment", describe_segments(segmented_df))
    return segmented_df


def inbound_message_topics(
    spark: SparkSession, data_dir: str, topics: int = 8
) -> DataFrame:
    """Extract topics from inbound free text and return their top terms and weekly volume."""
    return weekly_topic_volume(assign_topics(read_messages(spark, data_dir), topics))
