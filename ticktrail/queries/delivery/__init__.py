"""Delivery rate, read rate and latency metrics for outbound messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktrail.analytics import delivery, latency
from ticktrail.sources.tables import read_feeds, read_statuses


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sent, delivered, read and failed rates and time to read, by day and message type."""
    return delivery.compute_daily_performance(*read_feeds(spark, data_dir))


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel drop-off from sent to read, by author and type, with totals."""
    return delivery.compute_delivery_funnel(*read_feeds(spark, data_dir))


def number_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sending number's daily failure rate with its previous week and flag outages."""
    return delivery.detect_failure_spikes(read_statuses(spark, data_dir))


def undelivered_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent messages that are still pending at the end of each day."""
    return delivery.compute_daily_backlog(read_statuses(spark, data_dir))


def unreachable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with repeated delivery failures who should be contacted on another channel."""
    return delivery.find_unreachable_users(*read_feeds(spark, data_dir))


def resend_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed message was resent within a day and then delivered."""
    return delivery.compute_resend_outcomes(*read_feeds(spark, data_dir))


def status_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure status ingestion lag and how many late-arriving events a daily run would miss."""
    return latency.compute_ingestion_lag(read_statuses(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of status transitions within messages."""
    return latency.transitions(read_statuses(spark, data_dir))


def send_time_read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read rates and time to read by the weekday and hour that messages were sent."""
    return latency.compute_read_rates_by_send_time(read_statuses(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly percentiles of delivery and read latency."""
    return latency.compute_weekly_percentiles(read_statuses(spark, data_dir))
