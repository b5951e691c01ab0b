"""DartMinHash signatures of weighted sets (Christiani, 2020).

A text is represented as a weighted set of word shingles. Each shingle defines a region whose height
is its weight, and pseudorandom points ("darts") are generated over all regions in a fixed order.
For each coordinate, a signature stores the earliest dart inside the set's regions. Two signatures
agree in a coordinate with probability equal to the weighted Jaccard similarity, and a signature
costs about one hash per shingle instead of one per shingle and coordinate.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bandwatch.llm.words import normalize_unicode, hash_ngrams, mix64, split_words

# The state increment of the SplitMix64 pseudorandom number generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class WeightedSets(NamedTuple):
    """Set `i` has the distinct `elements[bounds[i]:bounds[i + 1]]`, with positive `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def part(self, start: int, stop: int) -> "WeightedSets":
        bounds = self.bounds[start : stop + 1]
        span = slice(bounds[0], bounds[-1])
        return WeightedSets(self.elements[span], self.weights[span], bounds - bounds[0])


def build_shingle_sets(texts: pa.StringArray, width: int) -> WeightedSets:
    """Hash each text's shingles of `width` normalized words and weight them by 1 + ln(count)."""
    words = split_words(normalize_unicode(texts))
    # Zero-pad each text so shingles never cross texts and a short text still fills one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    ngrams = hash_ngrams(padded, width)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = np.concatenate(
        [np.sort(ngrams[start : start + n]) for start, n in zip(starts, sizes)]
    )
    bounds = np.r_[0, np.cumsum(sizes)]
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = 1 + np.log(np.diff(run_starts))
    return WeightedSets(
        shingles[run_starts[:-1]], weights, np.searchsorted(run_starts, bounds)
    )


def compute_band_keys(sets: WeightedSets, bands: int, rows: int) -> pa.ListArray:
    """Return one LSH key per signature band for each set. Empty sets have no keys."""
    is_nonempty = np.diff(sets.bounds) > 0
    keys = (
        compute_dart_signatures(sets, bands * rows)[is_nonempty]
        .reshape(-1, rows)
        .sum(axis=1)
    )
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(is_nonempty)] * bands, keys.view(np.int64)
    )


def compute_dart_signatures(sets: WeightedSets, n_coordinates: int) -> np.ndarray:
    """Return the hash of the earliest dart hit per set and coordinate, or 0 for an empty set.

    An element's region is split into strips from height 2**k - 1 to 2**(k + 1) - 1. Darts arrive in
    a strip as a Poisson process seeded only by the element and the strip, so all sets share the
    same darts. Each set samples darts up to a time limit by which every coordinate has probably
    been hit, and the limit is extended until all of them have.
    """
    sizes = np.diff(sets.bounds)
    element_set_ids = np.repeat(np.arange(len(sizes)), sizes)
    n_strips = np.maximum(1, np.ceil(np.log2(sets.weights + 1))).astype(np.int64)
    element_indices = np.repeat(np.arange(len(n_strips)), n_strips)
    level = np.arange(len(element_indices)) - np.repeat(
        np.cumsum(n_strips) - n_strips, n_strips
    )
    height = np.exp2(level)
    coverage = (sets.weights[element_indices] - height + 1) / height
    strip_set_ids = element_set_ids[element_indices]
    rng_states = mix64(mix64(sets.elements[element_indices]) + level.astype(np.uint64))
    next_arrival = _sample_exponential(mix64(rng_states)) / height

    min_hit_times = np.full(len(sizes) * n_coordinates, np.inf)
    signatures = np.zeros(len(min_hit_times), np.uint64)
    total_weights = np.bincount(element_set_ids, sets.weights, len(sizes))[
        strip_set_ids
    ]
    expected_darts = n_coordinates * math.log(n_coordinates)
    is_incomplete = sizes > 0
    while is_incomplete.any():
        expected_darts += 2 * n_coordinates
        time_limit = expected_darts / total_weights
        active = np.flatnonzero(
            is_incomplete[strip_set_ids] & (next_arrival < time_limit)
        )
        while len(active):
            states = rng_states[active] + _GOLDEN_RATIO_64
            arrival = next_arrival[active]
            dart_hashes = mix64(states)
            hit_times = np.where(
                (dart_hashes >> 32) * 2.0**-32 < coverage[active], arrival, np.inf
            )
            coordinate = ((dart_hashes & 0xFFFFFFFF) * n_coordinates) >> 32
            slot = strip_set_ids[active] * n_coordinates + coordinate.view(np.int64)
            np.minimum.at(min_hit_times, slot, hit_times)
            earliest = np.flatnonzero(min_hit_times[slot] == arrival)
            signatures[slot[earliest]] = dart_hashes[earliest]
            rng_states[active] = states = states + _GOLDEN_RATIO_64
            next_arrival[active] = arrival = (
                arrival + _sample_exponential(mix64(states)) / height[active]
            )
            active = active[arrival < time_limit[active]]
        is_incomplete &= np.isinf(min_hit_times).reshape(-1, n_coordinates).any(axis=1)
    return signatures.reshape(-1, n_coordinates)


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52)
