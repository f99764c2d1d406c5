"""Tests for connected components and the identity clusters built on them."""

from __future__ import annotations

import random
from itertools import pairwise

from tests import helpers
from tests.helpers import assert_rows_equal
from ticktrail.operators.identity import connected_components, identity_clusters
from ticktrail.session import create_local_dataframe


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1999, leaf) for leaf in range(1000, 1500)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(180)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)

    components = connected_components(
        create_local_dataframe(spark, edges * 2, "a long, b long")
    )
    assert_rows_equal(
        components,
        [(node, min(members)) for node, members in component_by_node.items()],
    )


def test_clusters_link_through_null_id_rows_but_not_blank_keys(spark):
    rows = [
        (9, "a", None),
        (None, "a", "x"),
        (None, "b", "x"),
        (None, None, "x"),
        (4, "b", " "),
        (5, "x", " "),
        (5, None, None),
        (None, None, None),
    ]
    clusters = identity_clusters(helpers.messages(spark, "id uuid external_id", rows))
    assert_rows_equal(clusters, [(9, 4, 2, 5), (4, 4, 2, 5), (5, 5, 1, 2)])
