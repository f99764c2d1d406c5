"""Connected components of a graph given as edges between integer node IDs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticktrail.llm.batches import batch_by_size
from ticktrail.llm.staging import stage
from ticktrail.operators.identity import connected_components

_LINKS_AT_A_TIME = 1 << 19


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each block of edges so every node points to the lowest ID in its local component."""
    for block in batch_by_size(batches, len, _LINKS_AT_A_TIME):
        columns = [column.to_numpy() for column in pa.Table.from_batches(block).columns]
        nodes, endpoints = np.unique(np.concatenate(columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        yield pa.record_batch({"node": nodes, "lowest": nodes[parents]})


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the lowest reachable ID, omitting self-mappings.

    Each block of edges is contracted locally first, which avoids most passes over the full graph.
    """
    edges = stage(edges, "links")
    if not (edge_count := edges.count()):
        return edges.toDF("node", "component")
    coalesced_edges = edges.coalesce(math.ceil(edge_count / _LINKS_AT_A_TIME))
    star_edges = coalesced_edges.mapInArrow(
        _contract_to_stars, "node long, lowest long"
    )
    return connected_components(star_edges).filter("node != component")
