"""Sketch-based reports that accept a bounded error to keep shuffle size independent of input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktrail.analytics.traffic import USER, get_user_messages
from ticktrail.functions.times import to_utc_date
from ticktrail.operators.clean import all_not_null, passes_cleaning
from ticktrail.operators.duplicates import has_text

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Input partitions are sketched in this many groups, so no single task merges all sketches. Groups
# times candidates per group bounds the broadcast size: 25,600 hashes at the default min_share.
_SCAN_GROUPS = 64


def daily_user_sketches(messages: DataFrame) -> DataFrame:
    """Compute the message count and a HyperLogLog sketch of users per day and direction."""
    grouped = get_user_messages(messages).groupBy(
        to_utc_date("inserted_at").alias("day"), "direction"
    )
    # Hash the address first because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64(USER), _REGISTER_BITS)
    return grouped.agg(F.count("*").alias("messages"), user_sketch.alias("users"))


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Count messages and estimate users by day, week and month from :func:`daily_user_sketches`."""
    periods = sketches.withColumns(
        {grain: F.trunc("day", grain) for grain in ("week", "month")}
    )
    return (
        periods.unpivot(
            ["direction", "messages", "users"],
            ["day", "week", "month"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "direction")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def find_frequent_texts(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return counts for texts that make up at least ``min_share`` of all messages with text.

    A frequent-items sketch of text hashes selects candidates, and a second scan counts only
    those. The long tail of texts that occur once is never shuffled.
    """
    texts = messages.filter(passes_cleaning() & has_text()).select(
        "content", F.xxhash64("content").alias("hash")
    )
    # A frequent text reaches min_share in at least one group. The sketch error is below
    # 3.5 / max_tracked of the group's rows, so only texts above min_share / 2 can outrank it there.
    top_k = math.ceil(2 / min_share)
    max_tracked = 8 * top_k
    candidates = (
        texts.withColumn("scan_group", F.spark_partition_id() % _SCAN_GROUPS)
        .groupBy("scan_group")
        .agg(F.expr(f"approx_top_k(hash, {top_k}, {max_tracked}) AS top"))
        .selectExpr("explode(top.item) AS hash", "true AS nominated")
        .distinct()
    )
    counts = (
        texts.join(F.broadcast(candidates), "hash", "left")
        .groupBy(F.expr("if(nominated, content, NULL) AS content"))
        .agg(F.count("*").alias("approx_count"))
    )
    # An unpartitioned window is safe here: one row per candidate, plus one for all other texts.
    with_total = counts.withColumn(
        "total_messages", F.sum("approx_count").over(Window.partitionBy())
    )
    is_frequent = F.expr("approx_count / total_messages") >= min_share
    return with_total.filter(all_not_null("content") & is_frequent)
