"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, so no lookup table is needed. Adding
a shard moves an even share of keys from the existing shards to the new one. No other keys move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.staging import with_row_index, scratch_name
from ticktrail.operators.joins import skew_join

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the zero-based shard id for each unsigned 64-bit key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        targets = np.floor(
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1.0))
        )
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def compute_shard(key: Column | str, num_shards: int) -> Column:
    """Return the shard id for a ``key`` of any type. Nulls are hashed like any other key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return F.arrow_udf(jump_hash_batch, "int")(F.xxhash64(key))


def assign_shards(
    df: DataFrame, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based index within the shard in key order.

    No single task has to process a whole shard. Null keys sort first. Rows with the same key share
    a shard and are ordered by row hash, and duplicate rows get separate slots. Empty input produces
    empty output.
    """
    df = df.drop("shard", "slot")
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    tiebreaker = scratch_name("tie")
    offset_column = scratch_name("first")
    sharded = df.withColumn(tiebreaker, row_hash).withColumn(
        "shard", compute_shard(key_column, num_shards)
    )
    indexed = with_row_index(sharded, ["shard", key_column, tiebreaker], "slot")
    shard_offsets = indexed.groupBy("shard").agg(F.min("slot").alias(offset_column))
    joined = skew_join(indexed, shard_offsets, ["shard"], "inner")
    return joined.withColumn("slot", F.col("slot") - F.col(offset_column)).drop(
        tiebreaker, offset_column
    )


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": compute_shard(key_column, num_shards),
        "new_shard": compute_shard(key_column, new_num_shards),
    }
    return df.withColumns(shard_columns).filter("shard != new_shard")
