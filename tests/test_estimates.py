"""Test that approximate reports match exact results within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, get_reference_records
from ticktrail.analytics import sketches
from ticktrail.queries.delivery import approx_latency_percentiles
from ticktrail.queries.engagement import approx_frequent_content, approx_user_reach


@pytest.fixture(params=["large_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_week_start(ts):
    return ts.date() - timedelta(days=ts.weekday())


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    latencies = defaultdict(list)
    for times in get_reference_records("first_times", data_dir):
        for from_status, to_status in (("sent", "delivered"), ("delivered", "read")):
            start = times[f"{from_status}_at"]
            end = times[f"{to_status}_at"]
            if start and end and start <= end:
                latencies[
                    get_week_start(start), f"{from_status}_to_{to_status}"
                ].append((end - start).total_seconds())

    rows = approx_latency_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in latencies.items()
    )
    for week, stage, count, *estimates in rows:
        sorted_latencies = sorted(latencies[week, stage])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


def test_reach_is_within_five_percent(spark, data_dir):
    users = defaultdict(list)
    for row in get_reference_records("dated_messages", data_dir):
        day = row["inserted_at"].date()
        periods = {
            "day": day,
            "week": get_week_start(row["inserted_at"]),
            "month": day.replace(day=1),
        }
        if row["user_addr"] is not None:
            for period in periods.items():
                users[(*period, row["direction"])].append(row["user_addr"])

    rows = approx_user_reach(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(v)) for key, v in users.items()
    )
    for row in rows:
        assert row.approx_users == pytest.approx(
            len(set(users[row[:3]])), rel=0.05, abs=2
        )


def test_frequent_texts_match_exact_counts(spark, data_dir):
    contents = (
        row["content"] for row in get_reference_records("clean_messages", data_dir)
    )
    counts = Counter(content for content in contents if content and content.strip())
    total = counts.total()
    expected = [
        (text, count, total) for text, count in counts.items() if count * 200 >= total
    ]
    assert_rows_equal(approx_frequent_content(spark, data_dir), expected)


def test_finds_text_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    content_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 250 = 1 THEN 'out' ELSE string(id) END"
    messages = spark.range(400_000, numPartitions=3).withColumns(
        {"content": F.expr(content_expr), "inserted_at": F.lit("2024-12-01")}
    )
    assert_rows_equal(sketches.find_frequent_texts(messages), [("in", 2000, 400_000)])
