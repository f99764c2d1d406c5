"""The containment search against the exact containment of every item in every document."""

from __future__ import annotations

import os
import random

import pytest

from tests.llm.support import make_corpus_df, generate_random_words, prose, shingles
from ticktrail.llm import decontamination, queries
from ticktrail.llm.decontamination import (
    Containment,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from ticktrail.session import create_local_dataframe
from ticktrail.sources.tables import read_table


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def brute_force_leaks(documents, items):
    wanted = [
        (item, {one for one in shingles(text) if len(one) == 5}) for item, text in items
    ]
    held = [(doc, set(shingles(text))) for doc, text in documents]
    shares = (
        (doc, item, len(own & has) / len(own))
        for doc, has in held
        for item, own in wanted
        if own
    )
    return {leak for leak in shares if leak[2] >= 0.8}


@pytest.mark.parametrize("block_bytes", [8 << 20, 6000])
def test_items_of_every_size_are_found_in_documents_of_every_size(spark, block_bytes):
    draw = random.Random(1)
    sizes = [5, 6, 9, 14, 20, 21, 37, 70, 300, 1500]
    items = [(n, generate_random_words(size, n)) for n, size in enumerate(sizes)]
    documents = [
        (-1, f"{prose(100_000, 50)} {' '.join(items[0][1])}"),
        (-2, None),
        (-3, ""),
    ]
    for doc in range(200):
        words = draw.choice(items)[1]
        part = words[: round(len(words) * draw.uniform(0.7, 1.1))]
        cut = draw.randrange(len(part))
        pieces = [
            " ".join(part[: cut + 4]).upper(),
            prose(draw.choice([0, 30, 2000]), doc + 99),
        ]
        documents.append((doc, ". ".join([*pieces, ", ".join(part[cut:])])))
    items = [(n, " ".join(words)) for n, words in items] + [
        (90, None),
        (91, ""),
        (92, "too short"),
    ]
    found = find_leaks(
        make_corpus_df(spark, documents),
        benchmark(spark, items),
        Containment(block_bytes=block_bytes),
    )
    expected = brute_force_leaks(documents, items)
    assert 60 < len(expected) < 190
    assert set(map(tuple, found.drop("text_crc32").collect())) == expected


def test_the_threshold_itself_counts(spark):
    words = generate_random_words(14, 2)
    documents = make_corpus_df(
        spark, [(1, " ".join(words[:12])), (2, " ".join(words[:11]))]
    )
    leaks = find_leaks(documents, benchmark(spark, [(7, " ".join(words))]))
    assert [tuple(leak) for leak in leaks.drop("text_crc32").collect()] == [(1, 7, 0.8)]


def test_items_shorter_than_a_shingle_are_matched_exactly(spark):
    items = [
        (1, "plum"),
        (2, "red fox"),
        (3, "one two three"),
        (4, "a b c d"),
        (5, "?!"),
        (6, ""),
    ]
    filler = " ".join(f"w{n}" for n in range(3000))
    documents = [
        (1, "Plum"),
        (2, f"{filler} RED, fox! {filler}"),
        (3, f"one two three {filler} a b c d"),
        (4, "plums, fox red, one two x three, a b c"),
        (5, "d"),
        (6, None),
    ]
    leaks = find_leaks(make_corpus_df(spark, documents), benchmark(spark, items)).drop(
        "text_crc32"
    )
    assert sorted(leaks.collect()) == [
        (1, 1, 1.0),
        (2, 2, 1.0),
        (3, 3, 1.0),
        (3, 4, 1.0),
    ]


def test_items_are_shingled_and_signed_in_tasks(spark, monkeypatch):
    caller = os.getpid()

    def only_in_tasks(function):
        def guarded(*args, **options):
            if os.getpid() == caller:
                raise RuntimeError(f"{function.__name__} ran outside a task")
            return function(*args, **options)

        return guarded

    for name in ("word_shingles", "_min_hashes"):
        monkeypatch.setattr(
            decontamination, name, only_in_tasks(getattr(decontamination, name))
        )
    rows = [(n, prose(20, n)) for n in range(60)]
    leaks = find_leaks(
        make_corpus_df(spark, rows),
        benchmark(spark, rows),
        Containment(block_bytes=4000),
    )
    assert sorted(leaks.drop("text_crc32").collect()) == [
        (n, n, 1.0) for n in range(60)
    ]


def test_odd_ids_and_clashing_columns(spark):
    item, clean = prose(20, 3), prose(20, 4)
    rows = [(1, item), (1, item), (1, clean), (None, item), (None, clean), (2, None)]
    documents = make_corpus_df(spark, rows).selectExpr(
        "*", "'own' AS item_id", "'own' AS containment"
    )
    leaks = find_leaks(
        documents, benchmark(spark, [(5, item), (5, item), (None, item)])
    )
    marked = mark_contaminated(documents, leaks).collect()
    assert len(marked) == len(rows)
    for row in marked:
        verdict = (True, 2, 1.0) if row.text == item else (False, 0, 0.0)
        assert (row.contaminated, row.n_items, row.containment) == verdict
    kept = drop_contaminated(documents, leaks)
    assert kept.columns == documents.columns
    assert {row[:2] for row in kept.collect()} == {(1, clean), (None, clean), (2, None)}


def test_empty_tables(spark):
    some = [(1, prose(20, 5))]
    assert find_leaks(make_corpus_df(spark, []), benchmark(spark, some)).collect() == []
    assert find_leaks(make_corpus_df(spark, some), benchmark(spark, [])).collect() == []


def test_query_on_a_realistic_corpus(spark, sample_data):
    documents = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    leaks = brute_force_leaks(
        documents, read_table(spark, sample_data, "benchmark").collect()
    )
    result = queries.benchmark_leaks(spark, sample_data).collect()
    assert len(result) == len(documents)
    assert leaks
    assert {row.doc_id for row in result if row.contaminated} == {
        doc for doc, _, _ in leaks
    }
