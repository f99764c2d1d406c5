"""Tokenize documents and split long ones into pieces."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticktrail.llm.batches import batch_by_size, map_rows, encode_utf8

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 4 << 20
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_BATCH = 20_000
_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})


def _find_word_starts(text: np.ndarray) -> np.ndarray:
    """Return a mask of positions where byte-level BPE is guaranteed to start a new token.

    These are spaces and line feeds after non-whitespace, and periods and commas after an ASCII
    letter. Non-ASCII whitespace always has the lead byte C2 or E1 to E3. Any character with one of
    those lead bytes is treated as possible whitespace, which at worst leaves two words joined.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), text])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_nonspace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    is_space, is_punctuation = ((text == a) | (text == b) for a, b in (b" \n", b".,"))
    return is_space & after_nonspace | is_punctuation & after_letter


def _slice_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slice ``data`` at the given byte ``offsets`` without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class CachingEncoder:
    """A tokenizer that caches token ids per word when doing so cannot change the output.

    Plain byte-level BPE never merges across words, so a text's ids are the concatenated ids of its
    words. All other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _CACHE_SCHEMA.empty_table()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["rstrip"] or re.search(r"[\s.,]", token["content"])
                for token in config["added_tokens"]
            )
        )

    def _encode_each(self, bodies: Iterable[bytes]) -> pa.Array:
        texts = [body.decode(errors="replace") for body in bodies]
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(texts) + 1))
        return _slice_at_offsets(
            np.array(encoded.ids, _TOKEN_ID_DTYPE), offsets * _TOKEN_ID_DTYPE.itemsize
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words``, evicting all other words if the cache is full."""
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        batches = (
            misses.slice(start, _WORDS_PER_BATCH)
            for start in range(0, len(misses), _WORDS_PER_BATCH)
        )
        new_entries = [
            pa.table([batch, self._encode_each(batch.tolist())], _CACHE_SCHEMA.names)
            for batch in batches
        ]
        retained = hits if self._known.nbytes > _MAX_CACHE_BYTES else self._known
        self._known, lookup = (
            pa.concat_tables([table, *new_entries]) for table in (retained, hits)
        )
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def encode(self, bodies: Sequence[bytes]) -> Sequence[bytes]:
        """Return the token ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return [self._encode_each([body])[0].as_py() for body in bodies]
        text = b"".join(bodies)
        text_offsets = np.cumsum([0, *map(len, bodies)])
        is_boundary = np.append(_find_word_starts(np.frombuffer(text, np.uint8)), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _slice_at_offsets(text, word_offsets).dictionary_encode()
        _, id_offsets, ids = (
            self._recall(words.dictionary).take(words.indices).buffers()
        )
        output_offsets = np.frombuffer(id_offsets, np.int64)[
            word_offsets.searchsorted(text_offsets)
        ]
        return _slice_at_offsets(ids, output_offsets).to_numpy(False)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    keep_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it if it exceeds ``max_tokens``.

    The first piece holds the remainder and the others are full. Each output row has the document
    id, ``piece`` (zero-based), ``start`` (token offset), ``length``, ``ids_crc32`` (over
    little-endian 32-bit ids) and, if ``keep_ids`` is set, the ``ids``. ``tokenizer_path`` is a
    ``tokenizers`` library file and only needs to be readable on the driver.

    Null or empty text produces only ``eos_token_id``. Each row is a separate document regardless of
    its id, so duplicate rows produce duplicate pieces. Other columns are dropped. Empty input
    produces empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers retain broadcast values between tasks, so the encoder's word cache is reused too.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = np.array([eos_token_id], _TOKEN_ID_DTYPE).tobytes()

    def tokenize_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in batch_by_size(rows, lambda row: len(row[1]) + 64, _BATCH_BYTES):
            doc_ids, bodies = zip(*batch)
            for doc_id, encoded in zip(
                doc_ids, broadcast_state.value["encoder"].encode(bodies)
            ):
                ids = np.frombuffer(encoded + eos_bytes, _TOKEN_ID_DTYPE)
                start = 0
                stops = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
                for piece, stop in enumerate(stops):
                    piece_tokens = ids[start:stop]
                    output_ids = piece_tokens.view("<i4") if keep_ids else None
                    yield doc_id, piece, start, len(piece_tokens), crc32(
                        piece_tokens
                    ), output_ids
                    start = stop

    texts = documents.select(
        F.col(id_column).cast("long"), encode_utf8(text_column)
    ).toDF("doc", "body")
    schema = (
        "doc long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    )
    pieces = map_rows(texts, tokenize_rows, schema).withColumnRenamed("doc", id_column)
    return pieces if keep_ids else pieces.drop("ids")
