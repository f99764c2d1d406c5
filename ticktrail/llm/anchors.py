"""Find candidate duplicate windows in a corpus and assign routing keys for comparing them.

A window's *anchor* is its minimizer: the smallest hash among its shorter substrings. Identical
windows therefore have the same anchor. A *run* is a sequence of consecutive windows that share an
anchor. There is one run every few dozen bytes, so runs are shuffled as packed arrays, bucketed by
anchor.

All runs of a repeated anchor get the same *route*, a key derived from one region containing the
anchor. Adjacent anchors usually get the same route, which keeps a duplicated passage together. A
*common* anchor, one that is frequent within some task, is used as its own route instead. Its runs
need not be co-located: one is sent to the anchor's bucket to flag the anchor as common, and the
rest are salted across all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.batches import batch_by_size, map_rows, iter_rows
from ticktrail.llm.hashing import mix, hash_windows
from ticktrail.session import shuffle_partitions

# Long texts are processed in chunks of this many windows.
CHUNK_SIZE = 1 << 14

_POSITION_MASK = np.uint64(2 * CHUNK_SIZE - 1)
_REGION_BYTES = 4096
_COMMON_ANCHOR_THRESHOLD = 16
_TEXT_BYTES_PER_BUCKET = 2 << 20
_RUNS_PER_BATCH = 1 << 18
_RUN_DTYPE = np.dtype(
    {
        "names": ["anchor", "doc", "variant", "start", "windows", "common"],
        "formats": ["i8", "i8", "i8", "i4", "u2", "?"],
    }
)


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``, then the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def find_anchor_runs(
    body: bytes, length: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows sharing an anchor, as (anchor, occurrences, start, stop) arrays."""
    hashes_per_window = length - anchor_length + 1
    word_size = 8 if anchor_length >= 8 else 1
    for offset in range(0, len(body) - length + 1, CHUNK_SIZE):
        chunk_bytes = min(len(body) - offset, CHUNK_SIZE + length - 1)
        words = np.ndarray(
            chunk_bytes - word_size + 1, f"<u{word_size}", body, offset, strides=1
        )
        hashes = hash_windows(words, anchor_length, covered=word_size)
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minima_bounds = _find_run_boundaries(minima)
        anchors = hashes[minima[minima_bounds[:-1]] & _POSITION_MASK].view(np.int64)
        run_bounds = _find_run_boundaries(anchors)
        positions = minima_bounds[run_bounds] + offset
        yield anchors[run_bounds[:-1]], run_bounds[1:] - run_bounds[:-1], positions[
            :-1
        ], positions[1:]


def _collapse_common_anchors(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``runs`` by anchor and keep one per common anchor, returning (retained, surplus)."""
    runs = runs.take(runs["anchor"].argsort())
    bounds = _find_run_boundaries(runs["anchor"])
    run_counts = np.diff(bounds)
    is_common = (run_counts >= _COMMON_ANCHOR_THRESHOLD) | np.logical_or.reduceat(
        runs["common"], bounds[:-1]
    )
    runs["common"] = is_surplus = np.repeat(is_common, run_counts)
    is_surplus[bounds[:-1]] = False
    return runs.compress(~is_surplus), runs.compress(is_surplus)


def _bucket_anchor_runs(
    rows: Iterator[tuple], length: int, anchor_length: int, buckets: int
) -> Iterator[tuple]:
    run_chunks = (
        (doc, variant, *runs)
        for doc, variant, body in rows
        for runs in find_anchor_runs(body, length, anchor_length)
    )
    for batch in batch_by_size(
        run_chunks, lambda chunk: len(chunk[-1]) + 16, _RUNS_PER_BATCH
    ):
        docs, variants, *columns = zip(*batch)
        id_columns = (
            np.repeat(ids, [len(chunk) for chunk in columns[0]])
            for ids in (docs, variants)
        )
        anchors, occurrences, starts, stops = map(np.concatenate, columns)
        fields = [anchors, *id_columns, starts, stops - starts, occurrences > 1]
        retained, surplus = _collapse_common_anchors(
            np.rec.fromarrays(fields, _RUN_DTYPE).view(np.ndarray)
        )
        salted_anchors = surplus["anchor"] + np.arange(len(surplus))
        bucket_ids = np.concatenate([retained["anchor"], salted_anchors]) % buckets
        order = bucket_ids.argsort()
        runs, bucket_ids = (
            np.concatenate([retained, surplus]).take(order),
            bucket_ids[order],
        )
        for start, end in pairwise(_find_run_boundaries(bucket_ids).tolist()):
            yield bucket_ids[start], runs[start:end].tobytes()


def _build_routed_batch(runs: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
    columns = {name: runs[name].copy() for name in ("doc", "variant", "start")}
    columns |= {"stop": runs["start"] + runs["windows"], "route": routes.copy()}
    return pa.record_batch(columns)


def _route_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in iter_rows(batch.columns))
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        runs = np.empty(0, _RUN_DTYPE)
        for buffers in batch_by_size(
            map(itemgetter(1), bucket_rows), len, _RUNS_PER_BATCH * _RUN_DTYPE.itemsize
        ):
            runs, surplus = _collapse_common_anchors(
                np.frombuffer(b"".join([runs.tobytes(), *buffers]), _RUN_DTYPE)
            )
            yield _build_routed_batch(surplus, surplus["anchor"])
        bounds = _find_run_boundaries(runs["anchor"])
        run_counts = np.diff(bounds)
        doc_hashes = mix((runs["doc"] ^ runs["variant"]).view(np.uint64))
        region_hashes = mix(
            doc_hashes + (runs["start"] // _REGION_BYTES).astype(np.uint64)
        ).view(np.int64)
        routes = np.repeat(np.minimum.reduceat(region_hashes, bounds[:-1]), run_counts)
        is_repeated = runs["common"] | np.repeat(run_counts > 1, run_counts)
        yield _build_routed_batch(
            runs.compress(is_repeated),
            np.where(runs["common"], runs["anchor"], routes)[is_repeated],
        )


def find_candidate_ranges(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Find the ranges of windows with repeated anchors in ``texts`` (doc, variant, body).

    Return one row per document that has such ranges, with ``starts``, ``stops`` and ``routes``.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    (text_bytes,) = texts.agg(F.sum(F.length("body"))).first()
    buckets = max((text_bytes or 0) // _TEXT_BYTES_PER_BUCKET, 4 * num_partitions)
    assign_buckets = partial(
        _bucket_anchor_runs, length=length, anchor_length=anchor_length, buckets=buckets
    )
    # Sort the input so that a retried task assigns its runs to the same buckets.
    bucketed = map_rows(
        texts.sortWithinPartitions("doc", "variant"),
        assign_buckets,
        "bucket int, runs binary",
    )
    bucketed = bucketed.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    routed = bucketed.mapInArrow(
        _route_runs, "doc long, variant long, start int, stop int, route long"
    )

    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "stop", "route")))
    can_merge_sql = "{0}.stop <=> {1}.start AND {0}.route <=> {1}.route".format
    return (
        routed.repartition("doc", "variant")
        .groupBy("doc", "variant")
        .agg(sorted_runs.alias("runs"))
        .selectExpr(
            "*",
            f"filter(runs, (run, i) -> NOT ({can_merge_sql('get(runs, i - 1)', 'run')})) AS heads",
            f"filter(runs, (run, i) -> NOT ({can_merge_sql('run', 'get(runs, i + 1)')})) AS tails",
        )
        .select("doc", "variant", "heads.start", "tails.stop", "heads.route")
        .toDF("doc", "variant", "starts", "stops", "routes")
    )
