"""Test BagMinHash against exact weighted Jaccard similarity, and clustering against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.support import make_corpus_df, generate_random_words, prose, shingles
from ticktrail.llm import components, queries
from ticktrail.llm.bag_minhash import signatures
from ticktrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ticktrail.session import create_local_dataframe
from ticktrail.sources.tables import read_table


def brute_force_clusters(rows):
    bags = {doc_id: Counter(shingles(text) or [text or ""]) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in bags}
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    for left, right in candidate_pairs:
        overlap = (bags[left] & bags[right]).total()
        if 5 * overlap >= 4 * (bags[left].total() + bags[right].total() - overlap):
            min_id, max_id = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


@pytest.mark.parametrize(
    "ours, theirs",
    [
        ([1] * 200, [1] * 150 + [0] * 50),
        ([1] * 50, [3] * 50),
        ([5, 6, 7, 1], [7, 6, 3, 2]),
        ([1_000_000, 10], [700_001, 200_000]),
        ([2], [3]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(ours, theirs):
    ours, theirs, rng = np.array(ours), np.array(theirs), np.random.default_rng(0)
    samples = [
        rng.integers(1 << 63, size=len(ours)).astype(np.uint64) for _ in range(300)
    ]
    left, right = (
        signatures([(elements, weights) for elements in samples], 128)
        for weights in (ours, theirs)
    )
    estimates = (left == right).mean(axis=1)
    jaccard = np.minimum(ours, theirs).sum() / np.maximum(ours, theirs).sum()
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.var() == pytest.approx(jaccard * (1 - jaccard) / 128, rel=0.3)


def test_signature_equals_elementwise_min_of_partial_signatures():
    elements = np.arange(1, 41, dtype=np.uint64) << 40
    weights = np.arange(1, 41)
    parts = [(elements[:3], weights[:3]), (elements[3:], weights[3:])]
    assert (
        signatures(parts, 64).min(axis=0) == signatures([(elements, weights)], 64)
    ).all()


def test_handles_threshold_shingle_counts_transitivity_and_edge_cases(spark):
    words = generate_random_words(400, 1)
    line = prose(20, 2)
    long_text = prose(60_000, 3)
    rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[:68])),
        (4, " ".join(words[200:304])),
        (5, " ".join(words[200:283])),
        (6, f"{line} " * 10),
        (7, f"{line} " * 9),
        (8, f"{line} " * 3),
        (9, None),
        (10, ""),
        (11, "?!"),
        (12, "Two words"),
        (13, "two, WORDS."),
        (14, "two others"),
        (15, long_text),
        (-16, f"{long_text} and more"),
    ]
    clusters = dict(cluster_near_duplicates(make_corpus_df(spark, rows)).collect())
    assert clusters == brute_force_clusters(rows)
    assert [clusters[doc_id] for doc_id in (3, 5, 7, 8, 10, 11, 13, 15)] == [
        1,
        5,
        6,
        8,
        9,
        11,
        12,
        -16,
    ]


def test_clusters_match_brute_force_for_large_candidate_groups(spark):
    rng = random.Random(4)
    boilerplate = prose(80, 4)
    base_words = generate_random_words(120, 5)
    texts = [f"{boilerplate} {prose(25, 100 + n // 2)} end{n}" for n in range(40)]
    texts += [f"{boilerplate} {prose(rng.randint(8, 60), 200 + n)}" for n in range(40)]
    for n in range(60):
        edit_indices = rng.sample(range(len(base_words)), rng.randint(1, 3))
        texts.append(
            " ".join(
                f"edit{n}" if i in edit_indices else word
                for i, word in enumerate(base_words)
            )
        )
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, rows), SimilarityConfig(tile_weight=700)
    )
    assert dict(clusters_df.collect()) == brute_force_clusters(rows)


@pytest.mark.parametrize("block", [50, 1000])
def test_connected_components_resolve_long_chains_within_and_across_blocks(
    spark, monkeypatch, block
):
    monkeypatch.setattr(components, "_LINKS_AT_A_TIME", block)
    chains = [random.Random(5).sample(range(start, 200, 2), 100) for start in (0, 1)]
    edges_df = create_local_dataframe(
        spark, [edge for chain in chains for edge in pairwise(chain)], "a long, b long"
    )
    component_ids = dict(
        components.find_connected_components(edges_df.repartition(4)).collect()
    )
    assert component_ids == {node: node % 2 for node in range(2, 200)}


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other_text = prose(100, 6), prose(100, 7)
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, other_text),
        (None, other_text),
    ]
    docs_df = make_corpus_df(spark, rows).selectExpr("*", "7 AS class_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "class_id").collect())
    ) == Counter([(1, 7), (3, 7), (None, 7)])


def test_empty_table(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_query_on_a_realistic_corpus(spark, sample_data):
    rows = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    expected = {
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_clusters(rows).items()
    }
    assert (
        set(map(tuple, queries.near_duplicates(spark, sample_data).collect()))
        == expected
    )
