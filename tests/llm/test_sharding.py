"""Tests for jump consistent hashing guarantees and shard assignment."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import make_corpus_df
from ticktrail.llm import queries
from ticktrail.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    compute_shard,
)
from ticktrail.sources.tables import read_table

KEYS = np.random.default_rng(0).integers(1 << 64, size=60_000, dtype=np.uint64)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    def scalar_jump_hash(key):
        shard, next_shard = -1, 0
        while next_shard < shards:
            shard = next_shard
            key = (key * 2862933555777941757 + 1) % 2**64
            next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    assert jump_hash(KEYS[:500], shards).tolist() == list(
        map(scalar_jump_hash, KEYS[:500].tolist())
    )


@pytest.mark.parametrize("shards", [1, 2, 8, 20])
def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard(shards):
    before = jump_hash(KEYS, shards)
    after = jump_hash(KEYS, shards + 1)
    assert set(after[before != after]) == {shards}
    assert np.allclose(np.bincount(after), len(KEYS) / (shards + 1), rtol=0.07)


def test_skewed_null_and_duplicate_keys_get_contiguous_slots(spark):
    rows = (
        [(doc_id, "text") for doc_id in range(300)]
        + [(7, None)] * 200
        + [(None, "")] * 50
    )
    documents = make_corpus_df(spark, [*rows, (-1, "long " * 200_000)]).selectExpr(
        "*", "'own' AS slot"
    )
    sharded_rows = assign_shards(documents, 4).collect()
    assert len(sharded_rows) == len(rows) + 1 and {row.key for row in sharded_rows} == {
        "key"
    }
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 302
    assert_contiguous_slots(sharded_rows)
    assert {row.new_shard for row in find_shard_moves(documents, 4, 6).collect()} == {
        4,
        5,
    }


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(make_corpus_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        compute_shard("doc_id", 0)


def test_document_shards_query_on_sample_data(spark, sample_data):
    documents = read_table(spark, sample_data, "documents").collect()
    result = queries.document_shards(spark, sample_data).collect()
    assert {row[:3] for row in result} == {
        (row.doc_id, len(row.text.encode()) + 1, zlib.crc32(row.text.encode()))
        for row in documents
    }
    assert {row.shard for row in result} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in result)
    assert_contiguous_slots(result)
