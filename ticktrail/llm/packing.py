"""Pack document pieces into training sequences using best-fit vector bin packing.

Each piece consumes three resources: tokens, one document slot, and attention (its length squared).
Pieces are assigned longest first to the best-fitting sequence with enough capacity in all three,
using the heuristics from Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ticktrail.llm.staging import scratch_name, stage
from ticktrail.session import shuffle_partitions


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and best-fit heuristic settings.

    ``max_attention`` defaults to the cost of one full-length piece. ``weights`` apply to tokens,
    documents and attention, each normalized by its capacity. The ``norm`` measure picks the
    sequence with the smallest residual capacity; ``dot`` minimizes the dot product of remaining
    capacity and the piece's demand. ``pool_pieces`` is the approximate number of pieces that one
    task packs together.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    measure: Literal["norm", "dot"] = "norm"
    pool_pieces: int = 8192

    def __post_init__(self):
        if self.measure not in ("norm", "dot"):
            raise ValueError(f"Unknown measure {self.measure!r}.")

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The token, document and attention capacity of an empty sequence."""
        return (
            self.max_tokens,
            self.max_documents,
            self.max_attention or self.max_tokens**2,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.max_tokens, math.isqrt(self.capacity[2]))


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence ids and token offsets."""
    capacity = np.array(config.capacity, float)
    scale = np.array(config.weights) / capacity**2
    remaining = np.tile(capacity[:, None], len(lengths))
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1.0], [length * length]])
        candidates = (remaining[:, :num_sequences] >= demand).all(axis=0).nonzero()[0]
        if not len(candidates):
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        elif config.measure == "norm":
            sequence_id = candidates[
                (scale @ (remaining.take(candidates, axis=1) - demand) ** 2).argmin()
            ]
        else:
            sequence_id = candidates[
                (scale @ (remaining.take(candidates, axis=1) * demand)).argmin()
            ]
        sequence_ids[index], offsets[index] = (
            sequence_id,
            capacity[0] - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand[:, 0]
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokens.tokenize_into_pieces``.

    Pieces are hash-partitioned into pools, so each pool follows the corpus's length distribution
    and leaves about one sequence partially filled. Sequence ids are unique but not consecutive.
    Ties are broken by the smaller id and the earlier sequence, so the result is independent of row
    order. Null ids and duplicate rows are packed like any others, and empty input returns no rows.
    Raises ``ValueError`` if a piece is too long for an empty sequence.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    num_pieces, max_length = pieces.agg(F.count("*"), F.max("length")).first()
    if num_pieces and max_length > config.longest_piece:
        raise ValueError(f"Pieces may have at most {config.longest_piece} tokens.")
    num_pools = max(math.ceil(num_pieces / config.pool_pieces), 1)
    key_columns = [id_column, "piece", "ids_crc32"]
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in key_columns),
    ]
    pool_column = scratch_name("pool")

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(table["length"].to_numpy(), config)
        table = table.append_column(
            "sequence_id", [sequence_ids * num_pools + table[pool_column].to_numpy()]
        )
        return table.append_column("offset", [offsets]).drop_columns(pool_column)

    schema = (
        StructType([*pieces.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    pooled = pieces.withColumn(
        pool_column, F.pmod(F.xxhash64(*key_columns), F.lit(num_pools))
    )
    num_partitions = min(num_pools, shuffle_partitions(pieces.sparkSession))
    return (
        pooled.repartition(num_partitions, pool_column)
        .groupBy(pool_column)
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(
    packed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``documents`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", id_column, "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces[id_column].alias("documents"),
        sorted_pieces["offset"].alias("offsets"),
    )
