"""Exact substring deduplication across a corpus.

A *window* is the ``min_length`` bytes starting at a given position in a document. A suffix array
over the whole corpus would not fit in one task, so the windows are partitioned across many small
suffix arrays, with identical windows always colocated:

1. Identical windows have identical *anchors* (:mod:`ticktrail.llm.anchors`), so a window whose
   anchor occurs once in the corpus is unique and does not need to be indexed.
2. The remaining windows get a partition key, the *route*, based on their anchor. Adjacent windows
   with the same route are shuffled together as one *passage*.
3. Passages are deduplicated before indexing. A route that is still skewed, such as a footer that
   appears in millions of contexts, is split using longer anchors and finally whole windows.
4. Routes are batched into blocks, and :mod:`ticktrail.llm.burrows_wheeler` finds the first
   occurrence of each window in a block. Every other candidate window is a repeat.

Hashes are only used for partitioning. Windows are compared byte for byte, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.anchors import CHUNK_SIZE, find_anchor_runs, find_candidate_ranges
from ticktrail.llm.batches import batch_by_size, map_rows, map_values, encode_utf8
from ticktrail.llm.burrows_wheeler import MAX_BLOCK_BYTES, find_first_occurrences
from ticktrail.llm.staging import scratch_name, stage
from ticktrail.operators.joins import skew_join, union_by_name
from ticktrail.session import shuffle_partitions

_DOCUMENT_KEY = ["doc", "variant"]
_PASSAGE_SCHEMA = "route long, doc long, variant long, start int, passage binary"
_BLOCK_BYTES = 1 << 17
_MAX_SPLIT_TASKS = 50_000


def _extract_passages(rows: Iterator[tuple], length: int) -> Iterator[tuple]:
    for doc, variant, starts, stops, routes, body in rows:
        for range_start, stop, route in zip(starts, stops, routes):
            for start in range(range_start, stop, CHUNK_SIZE):
                end = min(start + CHUNK_SIZE, stop) + length - 1
                yield route, doc, variant, start, body[start:end]


def _split_passages(
    rows: Iterator[tuple], length: int, anchor_length: int
) -> Iterator[tuple]:
    for _, doc, variant, offset, passage in rows:
        # Deduplicate locally: periodic text splits into many parts, few of them distinct.
        first_by_part: dict[bytes, tuple] = {}
        for anchors, _, starts, stops in find_anchor_runs(
            passage, length, anchor_length
        ):
            for anchor, start, stop in zip(
                anchors.tolist(), starts.tolist(), stops.tolist()
            ):
                part = passage[start : stop + length - 1]
                first_by_part.setdefault(
                    part, (anchor, doc, variant, offset + start, part)
                )
        yield from first_by_part.values()


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("earliest")
    deduplicated = passages.groupBy("route", "passage").agg(earliest)
    return deduplicated.select("route", "earliest.*", "passage")


def _split_skewed_routes(
    passages: DataFrame, length: int, route_bytes: int
) -> DataFrame:
    """Deduplicate ``passages`` and split them until no route exceeds ``route_bytes``."""
    unskewed_dfs = []
    for anchor_length in (length * 3 // 4, length * 15 // 16, length):
        passages = stage(_deduplicate_passages(passages), "passages")
        route_sizes = passages.groupBy("route").agg(
            F.sum(F.length("passage")).alias("load")
        )
        skewed_routes = stage(
            route_sizes.filter(F.col("load") > route_bytes), "heavy-routes"
        )
        (skewed_bytes,) = skewed_routes.agg(F.sum("load")).first()
        if not skewed_bytes:
            return union_by_name([*unskewed_dfs, passages])
        unskewed_dfs.append(skew_join(passages, skewed_routes, ["route"], "left_anti"))
        # Repartition for parallelism: these similar passages compress into very few input splits.
        num_tasks = min(-(-skewed_bytes // _BLOCK_BYTES), _MAX_SPLIT_TASKS)
        passages = skew_join(
            passages, skewed_routes, ["route"], "left_semi"
        ).repartition(num_tasks)
        split_fn = partial(_split_passages, length=length, anchor_length=anchor_length)
        passages = map_rows(passages, split_fn, _PASSAGE_SCHEMA)
    return union_by_name([*unskewed_dfs, _deduplicate_passages(passages)])


def _find_first_occurrence_ranges(
    rows: Iterator[tuple], length: int
) -> Iterator[tuple]:
    """Yield the ranges of first-occurrence windows. Passages must be sorted by route."""
    routes = ([row[1:] for row in route] for _, route in groupby(rows, itemgetter(0)))
    for block in batch_by_size(
        routes, lambda route: sum(len(row[-1]) for row in route), _BLOCK_BYTES
    ):
        passages = sorted(row for route in block for row in route)
        bounds = np.cumsum([0, *(len(row[-1]) for row in passages)])
        is_full_window = np.ones(bounds[-1], bool)
        is_full_window[bounds[1:, None] - np.arange(1, length)] = False
        text = np.frombuffer(b"".join(row[-1] for row in passages), np.uint8)
        is_first = find_first_occurrences(text, is_full_window, length)
        ranges = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2)
        passage_indices = np.searchsorted(bounds, ranges[:, 0], "right") - 1
        for index, (start, stop) in zip(
            passage_indices.tolist(), (ranges - bounds[passage_indices, None]).tolist()
        ):
            doc, variant, offset, _ = passages[index]
            yield doc, variant, offset + start, offset + stop


def _merge_repeated_windows(rows: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Merge candidate windows, excluding first occurrences, into maximal byte spans per document."""
    for doc, variant, starts, stops, first_bounds in rows:
        # First occurrences are a subset of the candidates, so each bound toggles the repeat state.
        bounds = sorted([*starts, *stops, *(first_bounds or ())])
        spans = []
        for start, stop in zip(bounds[::2], bounds[1::2]):
            if start < stop:
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, stop + length - 1))
        if spans:
            yield doc, variant, spans


def _find_repeated_spans(texts: DataFrame, length: int, route_bytes: int) -> DataFrame:
    candidates = stage(
        find_candidate_ranges(texts, length, max(length * 8 // 25, 1)), "suspects"
    )
    extract_fn = partial(_extract_passages, length=length)
    passages = map_rows(
        candidates.join(texts, _DOCUMENT_KEY), extract_fn, _PASSAGE_SCHEMA
    )
    passages = _split_skewed_routes(passages, length, route_bytes)
    passages = passages.repartition(shuffle_partitions(texts.sparkSession), "route")
    first_ranges = map_rows(
        passages.sortWithinPartitions("route"),
        partial(_find_first_occurrence_ranges, length=length),
        "doc long, variant long, start int, stop int",
    )
    first_ranges = first_ranges.groupBy(*_DOCUMENT_KEY).agg(
        F.flatten(F.collect_list(F.array("start", "stop")))
    )
    spans = map_rows(
        candidates.drop("routes").join(first_ranges, _DOCUMENT_KEY, "left"),
        partial(_merge_repeated_windows, length=length),
        "doc long, variant long, spans array<struct<start: int, stop: int>>",
    )
    return stage(spans, "repeated-spans")


def _with_spans(
    documents: DataFrame,
    spans_column: str,
    length: int,
    route_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add each document's repeated spans as ``spans_column``."""
    if not 2 <= length <= CHUNK_SIZE or route_bytes > MAX_BLOCK_BYTES - _BLOCK_BYTES:
        raise ValueError("min_length or route_bytes is out of range.")
    body = encode_utf8(text_column)
    variant = F.xxhash64(body)
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1))
    texts = documents.select(
        doc.alias("doc"), variant.alias("variant"), body.alias("body")
    )
    spans = _find_repeated_spans(texts, length, route_bytes).select(
        F.struct("*").alias(spans_column)
    )
    span_record = F.col(spans_column)
    joined = documents.join(
        spans, (doc == span_record.doc) & (variant == span_record.variant), "left"
    )
    return joined.withColumn(spans_column, F.coalesce(span_record.spans, F.array()))


def _slice_outside_spans(
    body: bytes, starts: list[int], stops: list[int]
) -> list[bytes]:
    return [body[start:stop] for start, stop in zip([0, *stops], [*starts, len(body)])]


def mark_repeats(
    documents: DataFrame,
    min_length: int = 100,
    route_bytes: int = _BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``repeated_spans`` and ``kept_bytes`` (the text with those spans removed).

    The spans are the maximal ``[start, stop)`` ranges of a text's UTF-8 bytes covered by substrings
    of ``min_length`` bytes that also start earlier, either in a document with a smaller id or in
    the same document. Substrings may overlap, never cross documents, and are matched against the
    original input. ``route_bytes`` limits how much data must be indexed together and does not
    affect the result.

    All rows are preserved. Null, empty and short texts have no spans. Null ids sort last.
    Different texts with the same id are ordered by hash. Duplicate rows count as one document, and
    each row gets that document's spans. Empty input produces empty output.
    """
    spans_column = scratch_name("spans")
    spans = F.col(spans_column)
    marked = _with_spans(
        documents, spans_column, min_length, route_bytes, id_column, text_column
    )
    slice_args = encode_utf8(text_column), spans["start"], spans["stop"]
    kept_bytes = map_values(
        lambda *args: b"".join(_slice_outside_spans(*args)), "binary", *slice_args
    )
    return marked.withColumns({"repeated_spans": spans, "kept_bytes": kept_bytes}).drop(
        spans_column
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = 100,
    route_bytes: int = _BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans identified by :func:`mark_repeats` from each text.

    Characters partially covered by a span are removed entirely, so the output is valid UTF-8.
    Documents fully covered by a span are dropped. Texts without repeats, including nulls, are
    unchanged.
    """
    spans_column = scratch_name("spans")
    spans = F.col(spans_column)
    text = F.col(text_column)
    marked = _with_spans(
        documents, spans_column, min_length, route_bytes, id_column, text_column
    )
    is_fully_repeated = F.exists(
        spans, lambda span: span["stop"] - span["start"] == F.octet_length(text)
    )
    has_repeats = F.size(spans) > 0

    def remove_spans(*args: object) -> str:
        return "".join(
            part.decode(errors="ignore") for part in _slice_outside_spans(*args)
        )

    slice_args = encode_utf8(F.when(has_repeats, text)), spans["start"], spans["stop"]
    cleaned_text = F.when(
        has_repeats, map_values(remove_spans, "string", *slice_args)
    ).otherwise(text)
    deduplicated = marked.filter(~is_fully_repeated).withColumn(
        text_column, cleaned_text
    )
    return deduplicated.drop(spans_column)
