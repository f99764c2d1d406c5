"""Daily message and status volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.times import to_utc_date
from ticktrail.operators.clean import clean_messages, clean_statuses
from ticktrail.operators.joins import union_by_name
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.sources.conventions import DEFAULT_PARSING_OPTIONS, ParsingOptions


def compute_daily_volume(
    raw_messages: DataFrame,
    raw_statuses: DataFrame,
    options: ParsingOptions = DEFAULT_PARSING_OPTIONS,
) -> DataFrame:
    """Compute the cleaned row count and earliest and latest timestamps per feed and UTC day.

    Messages are grouped by insertion time and statuses by event time. Rows with unparseable
    timestamps are grouped under a null day.
    """
    messages = clean_messages(raw_messages, options.time_formats)
    statuses = clean_statuses(raw_statuses, options.time_formats)
    timestamps = union_by_name(
        [
            messages.select(
                F.lit(MESSAGES.name).alias("tab"), F.col("inserted_at").alias("time")
            ),
            statuses.select(
                F.lit(STATUSES.name).alias("tab"), F.col("timestamp").alias("time")
            ),
        ]
    )
    return timestamps.groupBy("tab", to_utc_date("time").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
