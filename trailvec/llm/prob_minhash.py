"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures to estimate it.

See Moulton and Jiang (2018), "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions", and Ertl (2020), "ProbMinHash".
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailvec.functions.hashing import splitmix64
from trailvec.llm.batches import (
    combine_hashes,
    sizes_to_offsets,
    concat_ranges,
    split_on_whitespace,
)

# Number of hash bits in a shingle key. The remaining bits of the uint64 hold the text index.
_SHINGLE_BITS = np.uint64(48)


class Shingles(NamedTuple):
    """Shingles in CSR layout: text `i` has sorted, distinct `keys[offsets[i]:offsets[i+1]]`."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle keys and weights of one text."""
        text_slice = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        return self.keys[text_slice], self.weights[text_slice]


def weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Compute weighted shingles of `shingle_size` lowercased words for up to 65,536 texts.

    A shingle that occurs n times has weight 1 + ln n, so one repeated line cannot dominate a text.
    Weights are normalised to sum to 1 per text. A text with fewer than `shingle_size` words yields
    a single shingle.
    """
    words = split_on_whitespace(texts).lower()
    n_words = words.counts()
    padded_offsets = sizes_to_offsets(np.maximum(n_words, shingle_size))
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.maximum(n_words - shingle_size + 1, 1)
    window_hashes = combine_hashes(
        padded[shift : shift - shingle_size] for shift in range(shingle_size)
    )
    hashes = window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)] >> (
        np.uint64(64) - _SHINGLE_BITS
    )
    text_prefixes = np.arange(len(texts), dtype=np.uint64) << _SHINGLE_BITS
    packed_keys, counts = np.unique(
        np.repeat(text_prefixes, n_shingles) | hashes, return_counts=True
    )
    offsets = np.append(np.searchsorted(packed_keys, text_prefixes), len(packed_keys))
    sizes = np.diff(offsets)
    weights = 1 + np.log(counts)
    weights /= np.repeat(np.add.reduceat(weights, offsets[:-1]), sizes)
    return Shingles(packed_keys - np.repeat(text_prefixes, sizes), weights, offsets)


def signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures: the earliest-arriving shingle key per text and register.

    Each shingle generates arrivals at random registers from a Poisson process, with its weight as
    the rate and its key as the seed. Sampling stops once its arrival time passes the largest
    register minimum for its text. The probability that two texts collide in a register equals
    their probability Jaccard similarity.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signature_keys = np.zeros(n_texts * n_registers, np.uint64)
    text_ids = np.repeat(np.arange(n_texts), np.diff(shingles.offsets))
    keys, rates, last_times, n_draws = (
        shingles.keys,
        shingles.weights,
        np.zeros(len(text_ids)),
        0,
    )
    while len(keys):
        # Sample arrivals in growing batches for the shingles that are still active.
        draw_ids = np.arange(
            n_draws, n_draws := n_draws + 1 + n_draws // 4, dtype=np.uint64
        )
        bits = splitmix64(keys + splitmix64(draw_ids)[:, None])
        wait_times = -np.log(((bits >> np.uint64(24)) + 0.5) / 2.0**40) / rates
        wait_times[0] += last_times
        times = np.cumsum(wait_times, axis=0)
        flat_idx = text_ids * n_registers + (
            (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        )
        np.minimum.at(min_times, flat_idx.ravel(), times.ravel())
        is_min = min_times[flat_idx] == times
        signature_keys[flat_idx[is_min]] = np.broadcast_to(keys, is_min.shape)[is_min]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[text_ids]
        )
        text_ids, keys, rates, last_times = (
            arr[active] for arr in (text_ids, keys, rates, times[-1])
        )
    return signature_keys.reshape(-1, n_registers)


def probability_jaccard(shingles: Shingles, left_idx: int, right_idx: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts with weights x and y.

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). Sorting shingles
    by x / y reduces each inner sum to a prefix sum of y and a suffix sum of x.
    """
    (x_keys, x), (y_keys, y) = shingles.of(left_idx), shingles.of(right_idx)
    _, x_idx, y_idx = np.intersect1d(
        x_keys, y_keys, assume_unique=True, return_indices=True
    )
    order = np.argsort(x[x_idx] / y[y_idx])
    x, y = x[x_idx[order]], y[y_idx[order]]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bounds(
    shingles: Shingles, text_idx: int, candidates: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the similarity between one text and each candidate.

    The bound merges all shared shingles into one with weights a and b, which can only increase
    the similarity. It is exact if no shingle repeats.
    """
    keys, weights = shingles.of(text_idx)
    sizes = np.diff(shingles.offsets)[candidates]
    shingle_idx = concat_ranges(shingles.offsets[candidates], sizes)
    starts = sizes_to_offsets(sizes)[:-1]
    positions = np.searchsorted(keys[:-1], shingles.keys[shingle_idx])
    is_shared = keys[positions] == shingles.keys[shingle_idx]
    a = np.add.reduceat(weights[positions] * is_shared, starts)
    b = np.add.reduceat(shingles.weights[shingle_idx] * is_shared, starts)
    return a * b / np.maximum(a + b - a * b, 1e-300)
