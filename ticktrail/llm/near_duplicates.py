"""Near-duplicate document clustering by the similarity of word shingle bags (multisets).

1. Documents with identical words are first deduplicated to a single representative.
2. The representatives' BagMinHash signatures are split into LSH bands. The document with the
   fewest shingles in a band's bucket is its *pivot*, and all documents in a pivot's buckets form
   its *candidate group*.
3. Each group is verified by exact multiset overlap, in *tiles* of bounded weight. A tile emits only
   enough edges to connect similar documents, never all pairs.
4. A group that spans several tiles may still have undetected edges between them. Documents are
   pruned if their cluster shares too few shingles with other clusters to have such an edge, which
   handles groups that only share boilerplate. The rest are compared tile by tile, skipping pairs
   within the group's largest cluster, which handles large groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.bag_minhash import compute_band_keys, signatures
from ticktrail.llm.batches import map_rows, batch_text_rows, encode_utf8
from ticktrail.llm.components import find_connected_components
from ticktrail.llm.hashing import word_shingles
from ticktrail.llm.staging import scratch_name, stage
from ticktrail.operators.joins import skew_join
from ticktrail.session import shuffle_partitions

# Per-document overhead added to the shingle count; caps the number of short documents in a tile.
_DOCUMENT_WEIGHT = 256
_PREFILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at ``threshold`` shares no band with probability
    ``(1 - threshold ** band_slots) ** bands``, which is 5e-8 by default. ``tile_weight`` is the
    number of shingles that are verified together.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4
    tile_weight: int = 1 << 17


def _compute_signatures(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    for batch in batch_text_rows(rows):
        doc_ids, bodies = zip(*batch)
        doc_shingles = word_shingles(bodies, similarity.shingle_words, keep_short=True)
        bags = [np.unique(shingles, return_counts=True) for shingles in doc_shingles]
        minhashes = signatures(bags, similarity.bands * similarity.band_slots)
        band_keys = compute_band_keys(minhashes, similarity.bands)
        for doc_id, body, shingles, keys in zip(
            doc_ids, bodies, doc_shingles, band_keys
        ):
            content_hash = blake2b(shingles.tobytes() or body, digest_size=16).digest()
            yield doc_id, content_hash, len(shingles), keys if len(shingles) else None


def _with_numbered_shingles(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Replace the text in each row's last field with its shingles, numbered by occurrence.

    Numbering makes repeated shingles distinct, so multiset overlap reduces to set intersection.
    """
    for batch in batch_text_rows(rows):
        bodies = [row[-1] for row in batch]
        doc_shingles = word_shingles(bodies, similarity.shingle_words, keep_short=True)
        for row, shingles in zip(batch, doc_shingles):
            shingles = np.sort(shingles.view(np.int64))
            yield *row[:-1], shingles + np.arange(
                len(shingles)
            ) - shingles.searchsorted(shingles)


def _cluster_similar_bags(
    bags: Sequence[np.ndarray], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield (index, root) edges linking similar bags to the first in their connected component."""
    weights = np.array([len(bag) for bag in bags])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(bags), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    bag_ids = np.repeat(np.arange(len(bags)), weights)[is_shared]
    shared_weights = np.bincount(bag_ids, minlength=len(bags))
    shingles_by_bag = np.split(shingle_ids, shared_weights.cumsum())
    unvisited = shared_weights / weights >= threshold
    for root in range(len(bags)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier and unvisited.any():
            current = frontier.pop()
            remaining = unvisited[bag_ids]
            shingle_ids = shingle_ids[remaining]
            bag_ids = bag_ids[remaining]
            in_current_bag = np.zeros(len(doc_freqs), bool)
            in_current_bag[shingles_by_bag[current]] = True
            overlaps = np.bincount(
                bag_ids[in_current_bag[shingle_ids]], minlength=len(bags)
            )
            neighbours = np.flatnonzero(
                overlaps / (weights + weights[current] - overlaps) >= threshold
            )
            unvisited[neighbours] = False
            frontier.extend(neighbours)
            yield from ((neighbour, root) for neighbour in neighbours)


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare documents within each tile and return the connected components of the matches.

    ``assignments`` has columns (pivot, tile, doc, node), where ``node`` is the graph node that
    ``doc`` represents: either the document itself or its cluster.
    """

    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(
            _with_numbered_shingles(rows, similarity), itemgetter(0, 1)
        ):
            _, _, nodes, bags = zip(*tile)
            for index, root in _cluster_similar_bags(bags, similarity.threshold):
                if nodes[index] != nodes[root]:
                    yield nodes[index], nodes[root]

    tiles = skew_join(assignments, texts, ["doc"], "inner").select(
        "pivot", "tile", "node", "body"
    )
    tiles = tiles.repartition(shuffle_partitions(texts.sparkSession), "pivot", "tile")
    tiles = tiles.sortWithinPartitions("pivot", "tile", "node")
    return find_connected_components(
        map_rows(tiles, find_edges, "node long, root long")
    )


def _sum_member_weights(similarity: SimilarityConfig) -> Column:
    """Sum member weights, capping each at half a tile so that any two documents fit in one."""
    return F.sum(
        F.least(F.col("weight") + _DOCUMENT_WEIGHT, F.lit(similarity.tile_weight // 2))
    )


def _build_candidate_groups(doc_signatures: DataFrame) -> DataFrame:
    """Return the members (pivot, doc, weight) of each candidate group, including its pivot."""
    representatives = doc_signatures.groupBy("wording").agg(
        F.min("doc").alias("doc"),
        F.first("weight").alias("weight"),
        F.first("keys").alias("keys"),
    )
    band_keys = representatives.select("doc", "weight", F.explode("keys").alias("key"))
    pivots = band_keys.groupBy("key").agg(
        F.min(F.struct("weight", "doc"))["doc"].alias("pivot"),
        F.count("*").alias("members"),
    )
    members = skew_join(band_keys, pivots.filter("members > 1"), ["key"], "inner")
    return members.select("pivot", "doc", "weight").distinct()


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``texts`` to ``members``. A fixed-size bitmap drops most other rows pre-shuffle."""
    word_expr = f"pmod(xxhash64(doc), {_PREFILTER_WORDS}) AS word"
    bit_expr = "shiftleft(1L, hash(doc) & 63)"
    bitmap = members.groupBy(F.expr(word_expr)).agg(
        F.expr(f"bit_or({bit_expr}) AS bits")
    )
    texts_with_bits = texts.selectExpr("*", word_expr).join(F.broadcast(bitmap), "word")
    prefiltered = texts_with_bits.filter(f"bits & {bit_expr} != 0").select(
        texts.columns
    )
    # Use an inner join: the optimizer would push a semi join below the bitmap prefilter.
    return prefiltered.join(members.select("doc").distinct(), "doc").distinct()


def _with_cluster_id(
    df: DataFrame, node_column: str, components: DataFrame
) -> DataFrame:
    """Set ``class_id`` to the component of ``node_column``, falling back to the node id."""
    joined = skew_join(
        df, components.withColumnRenamed("node", node_column), [node_column]
    )
    return joined.withColumn("class_id", F.coalesce("component", node_column)).drop(
        "component"
    )


def _filter_cross_cluster_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep ``members`` whose cluster shares enough shingles to allow a cross-cluster match."""
    num_partitions = shuffle_partitions(texts.sparkSession)
    clusters = (
        members.select("doc", "class_id").repartition(num_partitions, "doc").distinct()
    )
    bodies = clusters.join(texts, "doc").drop("doc")
    bags = map_rows(
        bodies,
        partial(_with_numbered_shingles, similarity=similarity),
        "class_id long, units array<long>",
    )
    cluster_shingles = bags.select(
        "class_id", F.explode("units").alias("unit")
    ).distinct()
    shingle_freqs = cluster_shingles.groupBy("unit").agg(
        F.min("class_id").alias("class_id"), F.count("*").alias("n")
    )
    exclusive_shingles = shingle_freqs.filter("n = 1").selectExpr(
        "class_id", "-1 AS units"
    )
    shared_counts = cluster_shingles.selectExpr("class_id", "1 AS units").union(
        exclusive_shingles
    )
    shared_counts = shared_counts.groupBy("class_id").agg(
        F.sum("units").alias("shared")
    )
    members = skew_join(members, shared_counts, ["class_id"], "inner")
    return members.filter(
        F.col("shared") / F.col("weight") >= similarity.threshold
    ).drop("shared")


def _build_cross_cluster_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles covering all pairs of a group's ``members``, except within its largest cluster.

    The largest cluster is hashed into ``inner`` blocks and the rest into ``outer`` blocks, which
    are numbered first. A tile is a pair of blocks, the first of which is always an outer block.
    """
    cluster_weights = members.groupBy("pivot", "class_id").agg(
        _sum_member_weights(similarity).alias("load")
    )
    block_counts = cluster_weights.groupBy("pivot").agg(
        F.max(F.struct("load", "class_id"))["class_id"].alias("largest"),
        F.ceil(F.max("load") / similarity.tile_weight).alias("inner"),
        F.ceil((F.sum("load") - F.max("load")) / similarity.tile_weight).alias("outer"),
    )
    in_largest = F.col("class_id") == F.col("largest")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    doc_hash = F.xxhash64("pivot", "doc")
    block = F.when(in_largest, num_outer + F.pmod(doc_hash, num_inner)).otherwise(
        F.pmod(doc_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    block_pairs = skew_join(
        members, block_counts.filter(num_outer > 0), ["pivot"], "inner"
    ).select(
        "pivot",
        "doc",
        "class_id",
        block.alias("own"),
        F.explode(paired_blocks).alias("other"),
    )
    tile_expr = "shiftleft(least(own, other), 32) + greatest(own, other) AS tile"
    return block_pairs.selectExpr("pivot", tile_expr, "doc", "class_id AS node")


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``class_id``, the smallest id in its connected component.

    Two texts are connected if the weighted Jaccard similarity of their shingle counts meets the
    threshold. Case and punctuation are ignored, and a text shorter than a shingle counts as one
    shingle. A text without words only matches byte-identical texts, so null and empty texts form
    one cluster.

    Rows with a null id are not compared and get a null ``class_id``. Duplicate rows each produce
    an output row, and different texts with the same id share their edges. Empty input returns no
    rows.
    """
    texts = documents.select(
        F.col(id_column).cast("long"), encode_utf8(text_column)
    ).toDF("doc", "body")
    schema = "doc long, wording binary, weight long, keys array<long>"
    rows = stage(
        map_rows(texts, partial(_compute_signatures, similarity=similarity), schema),
        "signatures",
    )
    doc_signatures = rows.filter("doc IS NOT NULL")
    members = stage(_build_candidate_groups(doc_signatures), "groups")
    texts = stage(_get_member_texts(members, texts), "candidates")

    num_tiles = F.ceil(_sum_member_weights(similarity) / similarity.tile_weight).alias(
        "tiles"
    )
    multi_tile_groups = stage(
        members.groupBy("pivot").agg(num_tiles).filter("tiles > 1"), "crowded-groups"
    )
    tile_ids_expr = "if(doc = pivot, sequence(0, tiles - 1), array(pmod(xxhash64(pivot, doc), tiles)))"
    assignments = skew_join(members, multi_tile_groups, ["pivot"]).fillna({"tiles": 1})
    assignments = assignments.selectExpr(
        "pivot", f"explode({tile_ids_expr}) AS tile", "doc", "doc AS node"
    )
    components = _verify_candidates(assignments, texts, similarity)

    representatives = doc_signatures.groupBy("wording").agg(
        F.min("doc").alias("original")
    )
    clusters = skew_join(rows.select("doc", "wording"), representatives, ["wording"])
    clusters = _with_cluster_id(clusters, "original", components)

    if not multi_tile_groups.isEmpty():
        members = _with_cluster_id(
            skew_join(members, multi_tile_groups, ["pivot"], "left_semi"),
            "doc",
            components,
        )
        members = stage(
            _filter_cross_cluster_candidates(members, texts, similarity), "unsettled"
        )
        merged_components = _verify_candidates(
            _build_cross_cluster_tiles(members, similarity), texts, similarity
        )
        clusters = _with_cluster_id(clusters, "class_id", merged_components)
    cluster_id = F.when(F.col("doc").isNotNull(), F.col("class_id"))
    return clusters.select(F.col("doc").alias(id_column), cluster_id.alias("class_id"))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows are also deduplicated on id and text, which is the only check applied to null-id rows.
    """
    clusters = cluster_near_duplicates(documents, similarity, id_column, text_column)
    join_key = scratch_name("copy")
    duplicate_ids = clusters.groupBy(F.col(id_column).alias(join_key)).agg(
        F.max("class_id").alias("class_id")
    )
    duplicate_ids = duplicate_ids.filter(F.col("class_id") < F.col(join_key)).select(
        join_key
    )
    deduplicated = documents.join(
        duplicate_ids, F.col(id_column) == F.col(join_key), "left_anti"
    )
    return deduplicated.dropDuplicates([id_column, text_column])
