"""Find duplicate windows in a block of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built with the interval expansion of Beller, Gog, Ohlebusch
and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform"
(2013), stopping at the window length. The block is treated as cyclic, so no byte is reserved as a
sentinel.
"""

from __future__ import annotations

import numpy as np

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BLOCK_BYTES = 1 << _POSITION_BITS


def build_suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``block``, sorted by at least their first ``depth`` bytes."""
    if len(block) > MAX_BLOCK_BYTES:
        raise ValueError(f"A block holds at most {MAX_BLOCK_BYTES} bytes.")
    positions = np.arange(len(block))
    keys, prefix_length = np.zeros_like(positions), 5
    for shift in range(prefix_length):
        keys = keys << 8 | np.roll(block, -shift)
    while True:
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & (MAX_BLOCK_BYTES - 1)
        if prefix_length >= depth:
            return suffix_array
        keys >>= _POSITION_BITS
        ranks = np.zeros_like(positions)
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1])
        keys = ranks << _POSITION_BITS | np.roll(ranks, -prefix_length)
        prefix_length *= 2


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Suffixes with a common prefix form an interval. Each iteration extends the intervals' prefixes
    one byte to the left, using every byte that precedes them. When a new interval ends at a
    boundary not set by a shorter prefix, the LCP at that boundary is the number of completed
    iterations. Only those intervals are extended further. Boundaries still unset after ``max_lcp``
    iterations separate suffixes that share at least ``max_lcp`` bytes.
    """
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sorted_rows] = np.arange(size, dtype=np.int32)

    # The previous and next rows with the same byte identify its first and last occurrence in an
    # interval. LF-mapping those two rows gives the bounds of the interval extended by that byte.
    is_same_byte = bwt[sorted_rows[1:]] == bwt[sorted_rows[:-1]]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[sorted_rows[1:]] = np.where(is_same_byte, sorted_rows[:-1], -1)
    next_occurrence[sorted_rows[:-1]] = np.where(is_same_byte, sorted_rows[1:], size)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = np.repeat(ends - widths.cumsum(), widths) + np.arange(widths.sum())
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unset = lcp[ends] == max_lcp
        starts = starts.compress(is_unset)
        ends = ends.compress(is_unset)
        lcp[ends] = length
    return lcp[:size]


def find_first_occurrences(
    block: np.ndarray, eligible_mask: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the first eligible position of each distinct ``length``-byte substring."""
    suffix_array = build_suffix_array(block, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(block[suffix_array - 1], length) < length
    )
    sentinel = len(block)
    is_first = np.zeros(sentinel + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(eligible_mask[suffix_array], suffix_array, sentinel), group_starts
        )
    ] = True
    return is_first[:sentinel]
