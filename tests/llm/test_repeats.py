"""Test byte-level substring deduplication against a brute-force, set-based reference."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import CONFLICTING_COLUMNS, make_corpus_df, prose
from ticktrail.llm import queries
from ticktrail.llm.burrows_wheeler import compute_lcp_array, build_suffix_array
from ticktrail.llm.repeats import mark_repeats, remove_repeats
from ticktrail.sources.tables import read_table


def brute_force_repeats(rows, length):
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        body = (text or "").encode()
        removed_mask = np.zeros(len(body), bool)
        for start in range(len(body) - length + 1):
            if body[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(body[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(body)), removed_mask.item)
            if is_removed
        ]
        kept_bytes = np.frombuffer(body, np.uint8)[~removed_mask].tobytes()
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def collect_repeat_results(df):
    return {
        r.doc_id: (list(map(tuple, r.repeated_spans)), r.kept_bytes)
        for r in df.collect()
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 25)
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(values, limit):
    block = np.array(values, np.uint8)
    suffix_array = build_suffix_array(block, limit)
    suffixes = [
        (bytes(values) * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert suffixes == sorted(suffixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:]))]
    assert compute_lcp_array(block[suffix_array - 1], limit).tolist() == expected


def test_handles_boundaries_overlaps_and_long_texts(spark):
    passage = prose(40, 1).replace("é", "e")
    long_text = prose(9000, 2)
    rows = [
        (-5, passage[:100]),
        (1, f"x{passage[:99]}#"),
        (2, f"x{passage[:100]}#"),
        (3, "a" * 100),
        (4, "b" * 101),
        (5, "xyz" * 20_000),
        (6, None),
        (7, ""),
        (8, long_text),
        (9, f"{long_text[:30_000]} changed {long_text[30_000:]}"),
        (10, passage[100:150]),
        (11, passage[150:200]),
        (12, passage[100:200]),
        (13, "\x00" * 300),
    ]
    assert collect_repeat_results(
        mark_repeats(make_corpus_df(spark, rows))
    ) == brute_force_repeats(rows, 100)


def test_splitting_passage_repeated_in_many_contexts_matches_reference(spark):
    rng, footer = random.Random(3), prose(10, 3)
    noise = ["".join(rng.choices("ab", k=25)) for _ in range(400)]
    rows = [(doc_id, noise[doc_id] + footer + noise[-doc_id]) for doc_id in range(200)]
    rows += [(doc_id, "abc" * doc_id) for doc_id in range(200, 205)]
    result = mark_repeats(make_corpus_df(spark, rows), min_length=32, route_bytes=100)
    assert collect_repeat_results(result) == brute_force_repeats(rows, 32)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    first, second = prose(30, 4), prose(30, 5)
    rows = [(None, first), (1, first), (1, first), (1, second), (2, second)]
    result = mark_repeats(
        make_corpus_df(spark, rows).selectExpr("*", "0 AS kept_bytes")
    ).collect()
    kept_texts = sorted((row.doc_id or 0, row.kept_bytes.decode()) for row in result)
    assert kept_texts == sorted([(0, ""), (1, first), (1, first), (1, second), (2, "")])
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)


def test_removal_respects_utf8_boundaries_and_drops_full_duplicates(spark):
    shared = prose(30, 6)
    rows = [
        (1, f"{shared}é"),
        (2, f"own {shared}è end"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    documents = make_corpus_df(spark, rows)
    result = remove_repeats(documents)
    assert result.columns == documents.columns
    expected = {1: f"{shared}é", 2: "own  end", 4: None, 5: ""}
    assert dict(result.select("doc_id", "text").collect()) == expected


def test_empty_table(spark):
    assert mark_repeats(make_corpus_df(spark, [])).collect() == []


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError):
        mark_repeats(make_corpus_df(spark, []), route_bytes=1 << 30)


def test_repeated_passages_query_on_sample_data(spark, sample_data):
    rows = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = {
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_repeats(rows, 100).items()
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, sample_data).collect()))
        == expected
    )
