"""BagMinHash signatures, whose slot collision probability is the weighted Jaccard similarity.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018), with integer
weight levels. Each (element, level) pair seeds a unit-rate Poisson process whose points are
assigned to random slots. Each slot stores the earliest arrival time over all levels up to each
element's weight. Only early points can affect the signature, so levels are not enumerated: a range
of levels is treated as one process with the sum of their rates, and is bisected only while its
first point falls within the time horizon.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from ticktrail.llm.hashing import GOLDEN_RATIO_64, mix


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample exponentially distributed times from the high bits of ``random_bits``."""
    return -np.log(((random_bits >> 20).view(np.int64) + 0.5) * 2.0**-44)


def _generate_random_bits(
    elements: np.ndarray, low: np.ndarray, width: int
) -> np.ndarray:
    """Generate the random bits for each element's process over levels ``(low, low + width]``."""
    return mix(elements + (2 * low + width).view(np.uint64) * GOLDEN_RATIO_64)


def _find_levels_before_horizon(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element index, time, random bits) for levels with a point before the horizon.

    Only levels up to each element's weight are considered. Each of the ranges (0, 1], (1, 2],
    (2, 4], (4, 8] and so on has its own tree. This keeps the search shallow for the typical small
    weights without imposing a maximum weight.
    """
    active_indices, base = np.arange(len(elements)), 0
    while len(active_indices):
        indices, low, width = (
            active_indices,
            np.full(len(active_indices), base),
            max(base, 1),
        )
        base += width
        random_bits = _generate_random_bits(elements[indices], low, width)
        times = _sample_exponential(random_bits) / width
        while True:
            candidates = np.flatnonzero(
                (times <= horizons[indices]) & (low < weights[indices])
            )
            indices, low, times, random_bits = (
                column[candidates] for column in (indices, low, times, random_bits)
            )
            if width == 1:
                break
            # A randomly chosen half inherits the first point; sample a later one for the other.
            width //= 2
            child_offset = (random_bits & 1).view(np.int64) * width
            indices, low = np.tile(indices, 2), np.concatenate(
                [low + child_offset, low + width - child_offset]
            )
            random_bits = _generate_random_bits(elements[indices], low, width)
            times = np.concatenate(
                [times, times + _sample_exponential(random_bits[len(times) :]) / width]
            )
        yield indices, times, random_bits
        active_indices = active_indices[weights[active_indices] > base]


def signatures(
    bags: Sequence[tuple[np.ndarray, np.ndarray]], num_slots: int
) -> np.ndarray:
    """Compute a row of ``num_slots`` values per bag of (distinct 64-bit elements, integer weights).

    Points are sampled up to a time horizon that is likely to fill every slot. Bags with unfilled
    slots are retried with a larger horizon, so the horizon does not affect the result. All empty
    bags have the same signature.
    """
    bag_ids = np.repeat(np.arange(len(bags)), [len(elements) for elements, _ in bags])
    elements, weights = (np.concatenate(column) for column in zip(*bags))
    total_weights = np.bincount(bag_ids, weights, len(bags))
    horizons = num_slots * (np.log(num_slots) + 2.5) / np.maximum(total_weights, 1)
    min_times = np.full((len(bags), num_slots), np.inf)
    while len(bag_ids):
        levels = zip(*_find_levels_before_horizon(elements, weights, horizons[bag_ids]))
        indices, times, random_bits = (np.concatenate(column) for column in levels)
        point_bag_ids = bag_ids[indices]
        while len(point_bag_ids):
            random_bits = mix(random_bits + GOLDEN_RATIO_64)
            slot_ids = ((random_bits & 0xFFFFF) * num_slots >> 20).view(np.int64)
            np.minimum.at(
                min_times.reshape(-1), point_bag_ids * num_slots + slot_ids, times
            )
            times = times + _sample_exponential(random_bits)
            in_horizon = np.flatnonzero(times <= horizons[point_bag_ids])
            point_bag_ids = point_bag_ids[in_horizon]
            times = times[in_horizon]
            random_bits = random_bits[in_horizon]
        needs_retry = np.isinf(min_times).any(axis=1)[bag_ids]
        bag_ids, elements, weights = (
            bag_ids[needs_retry],
            elements[needs_retry],
            weights[needs_retry],
        )
        horizons *= 2
    # Cast to float32 to hide platform differences in logarithm rounding.
    return min_times.astype(np.float32).view(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its band index."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for slot_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix(keys + slot_values)
    return keys.view(np.int64)
