"""Vectorized 64-bit hashing of words, shingles and sliding windows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))

# Unicode has no letters or digits beyond its first four planes.
_CHARACTERS = np.arange(0x40000, dtype="<u4").view("<U1")
IS_LETTER = np.char.isalpha(_CHARACTERS)
_IS_WORD_CHAR = np.char.isalnum(_CHARACTERS)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit ``values``."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_windows(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given ``values`` for windows of size ``covered``."""
    hashes = values.astype(np.uint64)
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined *= _MULTIPLIERS[0] + np.uint64(2 * covered)
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return mix(hashes)


def decode_lowercase(body: bytes) -> str:
    """Decode and lowercase ``body``, replacing invalid UTF-8 with U+FFFD."""
    return body.decode(errors="replace").lower()


def to_code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_words(bodies: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes in ``bodies`` and the offsets delimiting each text."""
    texts = [decode_lowercase(body) for body in bodies]
    code_points = to_code_points(f" {' '.join(texts)} ")
    in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1

    # Compute one polynomial hash over all characters, then rescale each word's sum to position 0.
    terms = np.full(len(code_points), GOLDEN_RATIO_64).cumprod()
    terms *= code_points * in_word
    inverse_powers = np.full(len(code_points), _GOLDEN_RATIO_64_INVERSE).cumprod()[
        starts
    ]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return mix(np.add.reduceat(terms, starts) * inverse_powers), bounds


def word_shingles(
    bodies: Sequence[bytes], width: int, keep_short: bool
) -> list[np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, in order.

    Words are case-insensitive runs of letters and digits. A text with fewer than ``width`` words
    has no shingles, or a single one if ``keep_short`` is set and it has at least one word.
    """
    word_hashes, bounds = _hash_words(bodies)
    shingles = hash_windows(word_hashes, width)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return shingles[start : end - width + 1]
        return (
            hash_windows(word_hashes[start:end], end - start)
            if keep_short
            else shingles[:0]
        )

    return [
        get_shingles(start, end)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist())
    ]
