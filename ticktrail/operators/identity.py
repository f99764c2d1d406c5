"""Entity resolution for records that represent the same message under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.functions.text import is_blank
from ticktrail.operators.clean import all_not_null
from ticktrail.operators.joins import skew_join
from ticktrail.workspace import materialize

_TEXT_KEYS = ("uuid", "external_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = skew_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return degrees.filter("degree > 1 AND lowest < node").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    ``edges`` has two columns of the same orderable type. This is the alternating star contraction
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the iteration count
    grows logarithmically with the longest path, the edge count never increases, and a node's
    neighbours are only aggregated, so a high-degree node does not overload one task.
    """
    endpoints = edges.columns
    ordered = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(ordered.filter("high != low").distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(edges.select("high", "low"))


def _node(
    kind: int, number: Column | None = None, text: Column | None = None
) -> Column:
    fields = F.struct(F.lit(kind), F.lit(number), F.lit(text))
    return fields.cast("struct<kind: int, id: bigint, text: string>")


def identity_clusters(messages: DataFrame) -> DataFrame:
    """Assign each message id to a cluster of rows transitively linked by id, uuid or external id.

    Returns the cluster's minimum id, distinct id count and row count. Null and blank keys never
    match, but a row without an id can still link other rows.
    """
    # A row's node is its first available key. Ids sort first, so they become the component labels.
    id_node = F.when(all_not_null("id"), _node(0, number=F.col("id")))
    text_nodes = [
        F.when(~is_blank(name), _node(kind, text=F.col(name)))
        for kind, name in enumerate(_TEXT_KEYS, start=1)
    ]
    message_nodes = messages.withColumn("node", F.coalesce(id_node, *text_nodes))

    # Only text keys shared by several rows can create edges. Prefiltering by hash keeps the graph,
    # and all but one of the shuffles on full keys, far smaller than the table.
    node_keys = message_nodes.select(
        "node", F.explode(F.array(*text_nodes)).alias("key")
    )
    node_keys = node_keys.filter(all_not_null("key")).withColumn(
        "hash", F.xxhash64("key")
    )
    duplicate_hashes = node_keys.groupBy("hash").count().filter("count > 1")
    shared_keys = (
        skew_join(node_keys, duplicate_hashes, ["hash"], "left_semi")
        .select("key", "node")
        .distinct()
    )
    hubs = shared_keys.groupBy("key").agg(F.min("node").alias("hub"))
    components = connected_components(
        skew_join(shared_keys, hubs, ["key"]).select("node", "hub")
    )

    # The node and id join keys are unique on both sides, so those joins cannot be skewed.
    node_counts = message_nodes.groupBy("node").count()
    clusters = (
        components.join(node_counts, "node")
        .groupBy("component")
        .agg(F.count("node.id").alias("ids"), F.sum("count").alias("rows"))
    )
    id_clusters = skew_join(
        components.selectExpr("node.id", "component"), clusters, ["component"]
    )
    id_counts = messages.filter(all_not_null("id")).groupBy("id").count()
    return id_counts.join(id_clusters, "id", "left").selectExpr(
        "id",
        "coalesce(component.id, id) AS cluster_id",
        "coalesce(ids, 1) AS cluster_ids",
        "coalesce(rows, count) AS cluster_rows",
    )
