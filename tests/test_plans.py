"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import recorded_stages
from ticktrail.operators.duplicates import duplicate_messages
from ticktrail.operators.normalize import conform_to_schema
from ticktrail.operators.status import flatten_raw
from ticktrail.operators.unify import unify
from ticktrail.queries import cleaning, delivery, engagement, reconciliation
from ticktrail.queries.index import all_queries
from ticktrail.schemas import MESSAGES, STATUSES
from ticktrail.sources.tables import read_statuses
from ticktrail.workspace import get_shared_root

REPORT_MODULES = {
    module.__name__ for module in (cleaning, delivery, engagement, reconciliation)
}
REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in REPORT_MODULES
}


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session that simulates large inputs with no auto-broadcast and low AQE thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


def make_skewed_messages(session, hot_key):
    key_expr = f"if(id % 3 = 0, {hot_key}, string(id))"
    df = session.range(60_000, numPartitions=8).selectExpr(
        "id",
        f"{key_expr} AS uuid",
        f"{key_expr} AS content",
        "md5(string(id)) AS external_id",
    )
    return conform_to_schema(df, MESSAGES.schema)


@pytest.mark.parametrize("hot_key", ["'1'", "NULL"])
def test_unify_uses_skew_join_for_hot_uuid(cramped, plan_of, hot_key):
    events = cramped.range(60_000).selectExpr(
        "id", "'sent' AS status", "id AS message_uuid"
    )
    flat_statuses = flatten_raw(conform_to_schema(events, STATUSES.schema))
    unified = unify(make_skewed_messages(cramped, hot_key), flat_statuses)
    assert len(unified.collect()) == 60_000
    assert "skew=true" in plan_of(unified)


def test_duplicate_lookup_uses_skew_join_even_before_grouping_by_join_key(
    cramped, plan_of
):
    duplicates = duplicate_messages(make_skewed_messages(cramped, "'template'"))
    grouped = duplicates.groupBy("content").agg(F.count("*"), F.max("external_id"))
    assert [row[:2] for row in grouped.collect()] == [("template", 20_000)]
    assert "skew=true" in plan_of(grouped)


def test_status_flattening_partially_aggregates_before_single_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(flatten_raw(read_statuses(spark, sample_data)))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_max" in plan


def test_status_flattening_sorts_before_adding_columns(spark, odd_data, plan_of):
    plan = plan_of(flatten_raw(read_statuses(spark, odd_data)))
    column_count = re.search(r"^\(\d+\) Sort\nInput \[(\d+)\]", plan, re.MULTILINE)[1]
    assert int(column_count) == len(STATUSES.columns)


def test_filters_and_projections_are_pushed_down(spark, sample_data, plan_of):
    plan = plan_of(engagement.rolling_active_users(spark, sample_data))
    assert "EqualTo(direction,inbound)" in plan
    assert (
        "struct<id:bigint,direction:string,masked_from_addr:string,inserted_at:string>"
        in plan
    )


def test_as_of_join_reuses_timeline_exchange(cramped, sample_data, plan_of):
    responses = engagement.response_times(cramped, sample_data)
    responses.collect()
    assert "ReusedExchange" in plan_of(responses)


def test_weekly_top_phrases_apply_group_limit_before_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(engagement.top_inbound_content_weekly(spark, sample_data))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_collect_aggregates(
    spark, sample_data, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, sample_data))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|collect_list|collect_set", plan
    )


def test_shared_root_has_no_local_fallback_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
