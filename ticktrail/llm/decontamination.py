"""Detect short benchmark items that have leaked into long documents.

An item's *containment* in a document is the fraction of its distinct word shingles found in the
document. MinHash estimates Jaccard similarity instead, which for a given containment depends on
both set sizes. Following Zhu et al., "LSH Ensemble" (2016), items are partitioned by size, and each
partition converts the containment threshold into its own Jaccard threshold, which determines its
signature length. Document signatures are computed per segment, sized to the partition's largest
item, so long documents do not dilute a match. Candidates are verified against the whole document.
An item with fewer words than the shingle width is treated as a single shingle of its own width.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.batches import batch_by_size, map_rows, batch_text_rows, encode_utf8
from ticktrail.llm.hashing import mix, word_shingles
from ticktrail.llm.staging import scratch_name, stage
from ticktrail.operators.joins import union_by_name
from ticktrail.session import create_local_dataframe

_LEAK_SCHEMA = "doc long, text_crc32 long, item_id long, containment double"
_PREFILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class Containment:
    """Containment threshold and search settings for leak detection.

    ``miss_rate`` bounds the probability that candidate generation misses an item at the threshold.
    ``block_bytes`` is the approximate size of the item shingles searched per pass over the documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 8 << 20

    def signature_length(self, min_item_size: int, segment: int) -> int:
        """Return the signature length needed for items of at least ``min_item_size`` shingles.

        An item's MinHash value matches a segment's if a shared shingle has the minimum hash of
        their union, regardless of how the shared shingles are distributed across segments.
        Identical single shingles match on every value, so they need only one.
        """
        if segment == 1:
            return 1
        jaccard = self.threshold * min_item_size / (min_item_size + segment)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-jaccard))


def _min_hashes(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute ``length`` rows of MinHash values, with one column per slice offset in ``starts``."""
    seeds = (
        mix(np.arange(1, length + 1, dtype=np.uint64)).view(np.uint32).reshape(-1, 2)
    )
    truncated = shingles.astype(np.uint32)
    return np.stack(
        [np.minimum.reduceat((truncated ^ a) * (b | 1), starts) for a, b in seeds]
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the offsets within each run."""
    indexes = np.repeat(np.arange(len(counts)), counts)
    return indexes, np.arange(len(indexes)) - (counts.cumsum() - counts)[indexes]


class _IndexPartition:
    """LSH index of items with equal shingle width and similar size, one MinHash value per band."""

    def __init__(
        self,
        items: Sequence[tuple[int, np.ndarray]],
        width: int,
        containment: Containment,
    ):
        self.width = width
        self.item_ids, shingles = zip(*items)
        sizes = np.array([len(item_shingles) for item_shingles in shingles])
        self.shingles = np.concatenate(shingles)
        self.bounds = np.cumsum([0, *sizes])
        self.segment = sizes.max()
        self.threshold = containment.threshold
        self.length = containment.signature_length(sizes.min(), self.segment)

        signatures = _min_hashes(self.shingles, self.bounds[:-1], self.length)
        self.sieve = np.zeros(_PREFILTER_SIZE, bool)
        self.sieve[signatures % _PREFILTER_SIZE] = True
        keys = (np.arange(self.length)[:, None] << 32 | signatures).ravel()
        order = keys.argsort()
        self.keys = keys[order]
        self.holders = (order % len(items)).astype(np.int32)

    def to_bytes(self) -> bytes:
        """Serialize only the fields, since tasks may be unable to import the class."""
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, fields: bytes) -> _IndexPartition:
        """Deserialize a partition from the output of :meth:`to_bytes`."""
        partition = cls.__new__(cls)
        vars(partition).update(pickle.loads(fields))
        return partition

    def candidates(
        self, doc_shingles: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indexes) for documents sharing a MinHash value with items."""
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        doc_indexes, segment_numbers = _expand_counts(-(-sizes // self.segment))
        starts = (sizes.cumsum() - sizes)[doc_indexes] + segment_numbers * self.segment
        signatures = _min_hashes(np.concatenate(doc_shingles), starts, self.length)
        bands, segments = np.nonzero(
            self.sieve.take(signatures & (_PREFILTER_SIZE - 1))
        )
        keys = bands << 32 | signatures[bands, segments]
        key_positions = self.keys.searchsorted(keys)
        is_match = self.keys.take(key_positions, mode="clip") == keys
        doc_indexes = doc_indexes[segments[is_match]]
        key_positions = key_positions[is_match]
        for doc_index in np.unique(doc_indexes):
            bucket_starts = np.unique(key_positions[doc_indexes == doc_index])
            buckets, offsets = _expand_counts(
                self.keys.searchsorted(self.keys[bucket_starts], "right")
                - bucket_starts
            )
            yield doc_index, np.unique(self.holders[bucket_starts[buckets] + offsets])

    def search(
        self, doc_shingles: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (document index, item id, exact containment) for candidates meeting the threshold."""
        for doc_index, item_indexes in self.candidates(doc_shingles):
            sizes = self.bounds[item_indexes + 1] - self.bounds[item_indexes]
            candidate_indexes, offsets = _expand_counts(sizes)
            item_shingles = self.shingles[
                self.bounds[item_indexes][candidate_indexes] + offsets
            ]
            sorted_shingles = np.sort(doc_shingles[doc_index])
            is_shared = (
                sorted_shingles.take(
                    sorted_shingles.searchsorted(item_shingles), mode="clip"
                )
                == item_shingles
            )
            scores = np.bincount(candidate_indexes, is_shared) / sizes
            for leak_index in np.flatnonzero(scores >= self.threshold):
                yield doc_index, self.item_ids[item_indexes[leak_index]], scores[
                    leak_index
                ]


def _shingle_items(rows: Iterable[tuple], shingle_words: int) -> Iterator[tuple]:
    """Yield (width, size class, id, distinct shingles) for each (id, text) row that has words."""
    for batch in batch_text_rows(rows):
        item_ids, bodies = zip(*batch)
        word_hashes = word_shingles(bodies, 1, keep_short=False)
        item_shingles = word_shingles(bodies, shingle_words, keep_short=True)
        for item_id, word_count, shingles in zip(
            item_ids, map(len, word_hashes), map(np.unique, item_shingles)
        ):
            if word_count:
                yield min(word_count, shingle_words), (
                    len(shingles) - 1
                ).bit_length(), item_id, shingles.tobytes()


def _build_index_partitions(
    rows: Iterator[tuple], containment: Containment
) -> Iterator[tuple]:
    """Build a serialized index partition per piece from sorted (piece, width, id, shingles) rows."""
    for (partition_id, width), group in groupby(rows, itemgetter(0, 1)):
        items = [
            (item_id, np.frombuffer(shingles, np.uint64))
            for _, _, item_id, shingles in group
        ]
        yield partition_id, _IndexPartition(items, width, containment).to_bytes()


def _build_index_blocks(
    benchmark: DataFrame, containment: Containment
) -> Iterator[list[bytes]]:
    """Yield the index of the distinct items in blocks of about ``block_bytes`` of shingles.

    Items are grouped by shingle width and power-of-two size class, then hash-partitioned so that
    each partition fits in a block. Each partition's signatures are computed in a separate task.
    """
    texts = benchmark.select(
        F.col("item_id").cast("long"), encode_utf8("text").alias("body")
    ).distinct()
    shingle_items = partial(_shingle_items, shingle_words=containment.shingle_words)
    items = map_rows(
        texts, shingle_items, "width int, size_class int, item_id long, shingles binary"
    )
    items = stage(items, "items")
    group_keys = ["width", "size_class"]

    layout, partition_sizes = [], []
    group_sizes = items.groupBy(group_keys).agg(F.sum(F.length("shingles") + 64))
    for width, size_class, group_bytes in sorted(group_sizes.collect()):
        num_partitions = -(-group_bytes // containment.block_bytes)
        layout.append((width, size_class, len(partition_sizes), num_partitions))
        partition_sizes += [group_bytes // num_partitions] * num_partitions
    if not partition_sizes:
        return
    schema = "width int, size_class int, first int, pieces int"
    items = items.join(
        F.broadcast(create_local_dataframe(benchmark.sparkSession, layout, schema)),
        group_keys,
    )
    partition_id = F.col("first") + F.pmod(F.hash("item_id", "shingles"), "pieces")
    partitioned = items.select(
        partition_id.alias("piece"), "width", "item_id", "shingles"
    )
    partitioned = partitioned.repartitionById(
        len(partition_sizes), "piece"
    ).sortWithinPartitions("piece")
    build_partitions = partial(_build_index_partitions, containment=containment)
    index = stage(
        map_rows(partitioned, build_partitions, "piece int, signed binary"), "index"
    )
    for block in batch_by_size(
        enumerate(partition_sizes), itemgetter(1), containment.block_bytes
    ):
        if rows := index.filter(
            F.col("piece").between(block[0][0], block[-1][0])
        ).collect():
            yield [row.signed for row in rows]


def _search_index_block(
    rows: Iterator[tuple], block: Sequence[bytes]
) -> Iterator[tuple]:
    partitions = [_IndexPartition.from_bytes(serialized) for serialized in block]
    widths = {partition.width for partition in partitions}
    for batch in batch_text_rows(rows):
        doc_ids, bodies = zip(*batch)
        shingles_by_width = {
            width: word_shingles(bodies, width, keep_short=False) for width in widths
        }
        for partition in partitions:
            for doc_index, item_id, score in partition.search(
                shingles_by_width[partition.width]
            ):
                yield doc_ids[doc_index], crc32(bodies[doc_index]), item_id, score


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: Containment = Containment(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``text_crc32``, ``item_id`` and ``containment`` of every leak.

    ``benchmark`` has the columns ``item_id`` and ``text``. Its index is built on the executors and
    sent to the tasks that scan the documents, so the documents are not shuffled. An index too
    large to send at once is sent one block at a time.

    Matching ignores case and punctuation. An item shorter than a shingle matches if all its words
    appear consecutively; an item with no words, including null or empty text, never matches. Null
    ids are preserved, duplicate rows produce a single leak, and the checksum distinguishes
    different texts with the same id. An empty input produces no leaks.
    """
    texts = documents.select(F.col(id_column).cast("long"), encode_utf8(text_column))
    leaks = [create_local_dataframe(documents.sparkSession, [], _LEAK_SCHEMA)]
    for block in _build_index_blocks(benchmark, containment):
        search = partial(_search_index_block, block=block)
        leaks.append(
            stage(map_rows(texts.toDF("doc", "body"), search, _LEAK_SCHEMA), "leaks")
        )
    return union_by_name(leaks).distinct().withColumnRenamed("doc", id_column)


def _with_leaks(
    documents: DataFrame, leaks: DataFrame, name: str, id_column: str, text_column: str
) -> DataFrame:
    """Add a struct column ``name`` of leak statistics (items, highest), null for clean documents."""
    leak_stats = leaks.groupBy(id_column, "text_crc32").agg(
        F.count("*").alias("items"), F.max("containment").alias("highest")
    )
    # Compute the checksum before the join so the text is shuffled only if the caller selects it.
    checksum_column = scratch_name("checksum")
    stats = F.col(name)
    with_checksum = documents.withColumn(
        checksum_column, F.crc32(encode_utf8(text_column))
    )
    join_condition = F.col(id_column).eqNullSafe(stats[id_column]) & (
        F.col(checksum_column) == stats["text_crc32"]
    )
    return with_checksum.join(
        leak_stats.select(F.struct("*").alias(name)), join_condition, "left"
    ).drop(checksum_column)


def mark_contaminated(
    documents: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the maximum ``containment`` (0 if there are no leaks)."""
    stats_column = scratch_name("leaks")
    stats = F.col(stats_column)
    output_columns = {
        "contaminated": stats.isNotNull(),
        "n_items": F.coalesce(stats["items"], F.lit(0)),
        "containment": F.coalesce(stats["highest"], F.lit(0.0)),
    }
    joined = _with_leaks(documents, leaks, stats_column, id_column, text_column)
    return joined.withColumns(output_columns).drop(stats_column)


def drop_contaminated(
    documents: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that appear in ``leaks``, the output of :func:`find_leaks`."""
    stats_column = scratch_name("leaks")
    joined = _with_leaks(documents, leaks, stats_column, id_column, text_column)
    return joined.filter(F.col(stats_column).isNull()).drop(stats_column)
