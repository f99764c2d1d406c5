"""Test tokenization against the reference tokenizer, and packing against its capacity limits."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_corpus_df, prose
from ticktrail.llm import queries
from ticktrail.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from ticktrail.llm.tokens import (
    CachingEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from ticktrail.sources.tables import read_table

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    " ",
    " ",
    "\n",
    "a",
    "é",
    "'s",
    "1",
    ".",
    "語",
    "😀",
    "\x00",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def both_ways(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(both_ways, texts):
    encoder, tokenizer = both_ways
    encoded = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_packing_respects_capacities_and_is_near_optimal(measure):
    rng = random.Random(1)
    lengths = np.array(sorted((rng.randint(1, 60) for _ in range(500)), reverse=True))
    config = PackingConfig(
        max_tokens=100, max_documents=4, max_attention=4500, measure=measure
    )
    sequence_ids, _ = pack_best_fit(lengths, config)
    demands = [lengths, np.ones_like(lengths), lengths**2]
    for demand, capacity in zip(demands, config.capacity):
        assert np.bincount(sequence_ids, demand).max() <= capacity
    lower_bound = max(
        demand.sum() / capacity for demand, capacity in zip(demands, config.capacity)
    )
    assert sequence_ids.max() + 1 <= 1.15 * lower_bound


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_weights_determine_sequence_assignment(measure):
    lengths = np.array([75, 35, 30, 10])
    by_tokens = PackingConfig(100, 3, weights=(1, 0, 0), measure=measure)
    by_documents = PackingConfig(100, 3, weights=(0, 1, 0), measure=measure)
    assert np.array_equal(
        pack_best_fit(lengths, by_tokens), [[0, 1, 1, 0], [0, 0, 35, 75]]
    )
    assert np.array_equal(
        pack_best_fit(lengths, by_documents), [[0, 1, 1, 1], [0, 0, 35, 65]]
    )


def test_documents_round_trip_through_packed_sequences(spark, path, ids_of):
    rows = [(doc_id, prose(doc_id * 3, doc_id)) for doc_id in range(1, 40)]
    rows += [
        (50, None),
        (51, ""),
        (52, " a" * 63),
        (53, " a" * 64),
        (None, prose(20_000, 1)),
    ]
    pieces_df = tokenize_into_pieces(make_corpus_df(spark, rows), path, max_tokens=64)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'own' AS offset"), PackingConfig(64, pool_pieces=300)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    reconstructed = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert reconstructed == {doc_id: ids_of(text) for doc_id, text in rows}


def test_duplicate_rows_get_distinct_offsets(spark):
    packed_df = queries.pack_documents(make_corpus_df(spark, [(1, "a"), (1, "a")]))
    assert sorted(packed_df.select("sequence_id", "offset").collect()) == [
        (0, 0),
        (0, 2),
    ]


def test_rejects_piece_exceeding_capacity(spark, path):
    with pytest.raises(ValueError, match="at most 10 tokens"):
        pieces_df = tokenize_into_pieces(
            make_corpus_df(spark, [(1, prose(20, 1))]), path
        )
        pack_pieces(pieces_df, PackingConfig(max_attention=100))


def test_empty_table(spark):
    assert queries.pack_documents(make_corpus_df(spark, [])).collect() == []


def test_query_on_a_realistic_corpus(spark, sample_data, ids_of):
    rows = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    tokens_by_doc = {doc_id: ids_of(text) for doc_id, text in rows}
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.packed_sequences(spark, sample_data).orderBy("offset").collect()
    ):
        expected_tokens = tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *expected_tokens)
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) <= 2048
    )
    assert len(sequence_lengths) <= 1.005 * math.ceil(total_tokens / 2048)
