"""User segmentation by k-means clustering on message counts and read rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktrail.analytics.traffic import USER, with_user
from ticktrail.operators.clean import known_statuses, passes_cleaning
from ticktrail.operators.joins import skew_join
from ticktrail.session import cached, run_concurrently
from ticktrail.workspace import materialize

_FEATURE_COLUMNS = ("inbound", "outbound", "read_share")

# K-means can converge to a poor local optimum, so try several fixed seeds and keep the best model.
_SEEDS = (1, 2, 3)

# Round aggregates to remove floating-point noise caused by row order.
_ROUNDING_DIGITS = 9


def user_measures(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute each user's ``inbound`` and ``outbound`` message counts and outbound ``read_share``."""
    user_messages = with_user(messages.filter(passes_cleaning())).select(
        USER, "uuid", "is_inbound"
    )
    reads = known_statuses(statuses, ["read"]).selectExpr(
        "message_uuid AS uuid", "true AS was_read"
    )
    return (
        skew_join(user_messages, reads.distinct(), ["uuid"])
        .groupBy(USER)
        .agg(
            F.expr("count_if(is_inbound) AS inbound"),
            F.expr("count_if(NOT is_inbound) AS outbound"),
            F.expr("count_if(NOT is_inbound AND was_read) AS read"),
        )
        .selectExpr(
            USER, "inbound", "outbound", "read / greatest(outbound, 1) AS read_share"
        )
    )


def _standardised_features(users: DataFrame) -> Column:
    features = [F.log1p("inbound"), F.log1p("outbound"), F.col("read_share")]
    stats = [
        F.array(
            *(
                F.round(agg_fn(feature), _ROUNDING_DIGITS)
                for agg_fn in (F.avg, F.stddev_pop)
            )
        )
        for feature in features
    ]
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, users.agg(*stats).first())
    ]
    return array_to_vector(F.array(*scaled))


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    make_estimator = partial(
        KMeans, k=num_segments, initSteps=num_segments, maxIter=100, weightCol="users"
    )
    fit_jobs = [partial(make_estimator(seed=seed).fit, points) for seed in _SEEDS]
    models = run_concurrently(points.sparkSession, fit_jobs)
    min_cost = min(model.summary.trainingCost for model in models)
    return next(
        model for model in models if model.summary.trainingCost <= min_cost * (1 + 1e-6)
    )


def segment_users(
    messages: DataFrame,
    statuses: DataFrame,
    num_segments: int = 4,
    num_partitions: int = 8,
) -> DataFrame:
    """Return :func:`user_measures` with a ``segment`` id from k-means on the standardised measures.

    Counts are log-transformed. Users with identical measures are clustered as one weighted point.
    The points, far fewer than the users, are distributed across ``num_partitions`` partitions.
    """
    users = materialize(user_measures(messages, statuses), "user-measures")
    # Initial centroids are sampled per partition, so fix the data layout for reproducibility.
    points = (
        users.groupBy(*_FEATURE_COLUMNS)
        .agg(F.count("*").alias("users"))
        .repartition(num_partitions, *_FEATURE_COLUMNS)
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    with cached(points):
        if points.count() <= num_segments:
            segment_id = F.row_number().over(Window.orderBy(*_FEATURE_COLUMNS)) - 1
            return skew_join(
                users,
                points.select(*_FEATURE_COLUMNS, segment_id.alias("segment")),
                _FEATURE_COLUMNS,
            )
        feature_vector = _standardised_features(users)
        model = _fit_best_kmeans(
            points.withColumn("features", feature_vector), num_segments
        )
    predictions = model.transform(users.withColumn("features", feature_vector))
    return predictions.selectExpr(*users.columns, "prediction AS segment")


def describe_segments(segmented_users: DataFrame) -> DataFrame:
    """Return the user count and the mean of each measure per segment."""
    means = [F.avg(name).alias(f"mean_{name}") for name in _FEATURE_COLUMNS]
    return segmented_users.groupBy("segment").agg(F.count("*").alias("users"), *means)
