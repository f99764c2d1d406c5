"""Tests for the models: scoring coverage, performance on held-out outcomes, and data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import helpers
from tests.helpers import assert_rows_equal, rows_of, get_reference_records
from ticktrail.functions.times import timestamp_literal, parse_time
from ticktrail.models.classifier import evaluate
from ticktrail.models.dropout import predict_dropout
from ticktrail.models.reading import predict_reads
from ticktrail.models.segments import segment_users
from ticktrail.models.topics import assign_topics, weekly_topic_volume
from ticktrail.queries import predictions
from ticktrail.session import create_local_dataframe
from ticktrail.sources.tables import read_messages, read_statuses

READ_CUTOFF = datetime(2024, 12, 1)
DROPOUT_CUTOFF = datetime(2024, 12, 9)


def exact_auc(rows):
    """Compute the exact ROC AUC by pairwise comparison. Each row ends with a label and a score."""
    positives, negatives = (
        np.array([row[-1] for row in rows if row[-2] is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def filter_inserted_before(df, cutoff):
    return df.filter(parse_time("inserted_at") < timestamp_literal(cutoff))


def get_read_message_uuids(data_dir):
    statuses = get_reference_records("filter_keyed_statuses", data_dir)
    return {row["message_uuid"] for row in statuses if row["status"] == "read"}


def test_evaluation(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    scored = create_local_dataframe(spark, rows, "outcome boolean, chance double")
    assert_rows_equal(
        evaluate(scored, "outcome", "chance"), [(4, 0.5, exact_auc(rows), 0.13)]
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "empty_data"])
def test_every_message_from_cutoff_onward_is_scored(spark, request, data):
    data_dir = request.getfixturevalue(data)
    send_times = defaultdict(list)
    read_uuids = get_read_message_uuids(data_dir)
    for row in get_reference_records("dated_messages", data_dir):
        if row["direction"] == "outbound" and row["uuid"] is not None:
            send_times[row["uuid"]].append(row["inserted_at"])

    scored = predictions.predict_message_read(spark, data_dir)
    expected = [
        (uuid, min(times), uuid in read_uuids) for uuid, times in send_times.items()
    ]
    assert_rows_equal(
        scored.drop("read_probability"),
        [row for row in expected if row[1] >= READ_CUTOFF],
    )
    assert all(0 <= row.read_probability <= 1 for row in scored.collect())


def test_read_prediction_does_not_leak_future_statuses(spark, large_data):
    messages = read_messages(spark, large_data)
    statuses = read_statuses(spark, large_data)
    scored = predict_reads(messages, statuses, READ_CUTOFF)
    assert exact_auc(scored.collect()) >= 0.7

    leaky_columns = ("last_status", "last_status_timestamp", "is_deleted", "updated_at")
    point_in_time_feeds = messages.drop(*leaky_columns), filter_inserted_before(
        statuses, READ_CUTOFF
    )
    rescored = predict_reads(*point_in_time_feeds, READ_CUTOFF)
    assert rows_of(rescored, "uuid", "read_probability") == rows_of(
        scored, "uuid", "read_probability"
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "empty_data"])
def test_every_recently_active_user_is_scored(spark, request, data):
    data_dir = request.getfixturevalue(data)
    recent_counts, retained_users = Counter(), set()
    for row in get_reference_records("dated_messages", data_dir):
        if row["direction"] == "inbound" and row["user_addr"] is not None:
            days = (row["inserted_at"] - DROPOUT_CUTOFF) // timedelta(days=1)
            if -28 <= days < 0:
                recent_counts[row["user_addr"]] += 1
            elif 0 <= days < 14:
                retained_users.add(row["user_addr"])

    scored = predictions.predict_user_dropout(spark, data_dir)
    expected = [
        (user, count, user not in retained_users)
        for user, count in recent_counts.items()
    ]
    assert_rows_equal(scored.drop("dropout_probability"), expected)
    assert all(0 <= row.dropout_probability <= 1 for row in scored.collect())


def test_dropout_prediction_does_not_leak_future_rows(spark, large_data):
    feeds = read_messages(spark, large_data), read_statuses(spark, large_data)
    scored = predict_dropout(*feeds, DROPOUT_CUTOFF)
    assert exact_auc(scored.collect()) >= 0.68

    point_in_time_feeds = [
        filter_inserted_before(feed, DROPOUT_CUTOFF) for feed in feeds
    ]
    rescored = predict_dropout(*point_in_time_feeds, DROPOUT_CUTOFF)
    assert rows_of(rescored.drop("dropped_out")) == rows_of(scored.drop("dropped_out"))


@pytest.mark.parametrize("data", ["large_data", "odd_data"])
def test_segments_are_compact_and_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_by_user = defaultdict(Counter)
    read_uuids = get_read_message_uuids(data_dir)
    for row in get_reference_records("flagged_messages", data_dir):
        if row["user_addr"] is not None:
            was_read = row["direction"] == "outbound" and row["uuid"] in read_uuids
            counts_by_user[row["user_addr"]].update(
                {row["direction"]: 1, "read": was_read}
            )

    segmented = predictions.user_engagement_segments(spark, data_dir)
    expected = [
        (
            user,
            counts["inbound"],
            counts["outbound"],
            counts["read"] / max(counts["outbound"], 1),
        )
        for user, counts in counts_by_user.items()
    ]
    assert_rows_equal(segmented.drop("segment"), expected)

    rows = rows_of(segmented)
    points = np.array([(np.log1p(row[1]), np.log1p(row[2]), row[3]) for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()
    assert rows_of(predictions.user_engagement_segments(spark, data_dir)) == rows


@pytest.mark.parametrize("kinds", [0, 1, 2, 4])
def test_few_distinct_user_profiles_get_one_segment_each(spark, kinds):
    senders = [
        f"user-{profile}-{i}"
        for profile in range(kinds)
        for i in range(50 // (profile + 1))
    ]
    rows = [
        (1, "x", "inbound", user) for user in senders for _ in range(int(user[5]) + 1)
    ]
    messages = helpers.messages(
        spark, "id inserted_at direction masked_from_addr", rows
    )
    assignments = set(
        rows_of(segment_users(messages, helpers.statuses(spark)), "inbound", "segment")
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_recovers_synthetic_topics_and_tracks_weekly_volume(spark):
    # Synthetic chat messages, each sampled from the vocabulary of one topic.
    vocabularies = {
        "medicine": "tablet dose refill pharmacy syrup bottle label".split(),
        "visits": "clinic appointment book slot queue nurse transport".split(),
        "sleep": "sleep tired nap pillow awake dream bedtime".split(),
    }
    volumes = {"2024-12-02": (60, 60, 60), "2024-12-09": (20, 60, 100)}
    rng = random.Random(1)
    rows = [
        (
            1,
            topic,
            "inbound",
            day,
            "Is my {} about the {}, or {}?".format(*rng.sample(words, 3)),
        )
        for day, counts in volumes.items()
        for (topic, words), count in zip(vocabularies.items(), counts)
        for _ in range(count)
    ]
    rows += [
        (1, "other", "inbound", "2024-12-02", text)
        for text in (None, " ", "is it?", "12 34")
    ]
    messages = helpers.messages(spark, "id uuid direction inserted_at content", rows)

    assigned = assign_topics(messages, topics=3)
    found_topics = set(rows_of(assigned.filter("is_main"), "uuid", "top_words"))
    found_topics.remove(("other", None))
    assert len(found_topics) == len(vocabularies)
    assert all(
        set(words.split(", ")) <= set(vocabularies[topic])
        for topic, words in found_topics
    )
    second_week = weekly_topic_volume(assigned).filter(
        F.col("week_start") == date(2024, 12, 9)
    )
    assert_rows_equal(
        second_week.select("messages", "weekly_change"), [(20, -40), (60, 0), (100, 40)]
    )


def test_topic_volume_includes_short_and_unspaced_messages(spark):
    # Synthetic chat messages.
    with_tokens = ["STOP", "ok", "我的药吃完了", "ยาหมดแล้ว", "refill please"]
    without_tokens = ["1", "?", "the"]
    rows = [
        (1, text, "inbound", "2024-12-02", text)
        for text in (*with_tokens, *without_tokens, None, " ")
    ]
    messages = helpers.messages(spark, "id uuid direction inserted_at content", rows)
    assigned = assign_topics(messages, topics=2)
    assert {row.uuid for row in assigned.filter("topic IS NULL").collect()} == set(
        without_tokens
    )
    assert weekly_topic_volume(assigned).groupBy().sum("messages").first() == (8,)


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "empty_data"])
def test_topic_shares_sum_to_one_and_are_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    volume = predictions.inbound_message_topics(spark, data_dir)
    shares = volume.groupBy("week_start").agg(F.sum("share")).collect()
    assert all(total == pytest.approx(1) for _, total in shares)
    assert_rows_equal(
        predictions.inbound_message_topics(spark, data_dir), volume.collect()
    )
