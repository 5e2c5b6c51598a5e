"""Approximate passage search using the CGK embedding of edit distance into Hamming space.

See Chakraborty, Goldenberg and Koucky (2016), "Streaming Algorithms for Embedding and Computing
Edit Distance in the Low Distance Regime". A random walk over a string emits the current symbol,
then advances or stays based on a hash of that symbol and the step. Walks over two similar strings
resynchronize after each edit, so their outputs have a small Hamming distance. Each hash table is
keyed on a sample of output positions. Here, symbols are word hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trailvec.llm.batches import combine_hashes, sizes_to_offsets, concat_ranges

# Each item is covered by windows of the largest size that does not exceed its length. If the whole
# item matches, at least one of its windows matches with a similar edit rate.
WINDOW_WORDS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48)

TABLES_PER_WALK = 4
POSITIONS_PER_TABLE = 3
MAX_WALKS = 256
CALIBRATION_TRIALS = 1000

_BITMAP_BITS_PER_PAIR = 32
_WINDOWS_PER_BATCH = 16_384


class Match(NamedTuple):
    """An item's best match in a text. `end` is the exclusive end offset in the text, in words."""

    text: int
    item: int
    edits: int
    end: int


def compute_window_keys(
    symbols: np.ndarray, starts: np.ndarray, window_size: int, walk_idx: int
) -> np.ndarray:
    """Compute the hash keys of the windows at `starts` for each table of one random walk."""
    rng = np.random.default_rng([window_size, walk_idx])
    n_steps = max(2 * window_size, POSITIONS_PER_TABLE)
    multipliers = rng.integers(0, 2**64, n_steps, np.uint64) | np.uint64(1)
    sampled_steps = [
        rng.choice(n_steps, POSITIONS_PER_TABLE, False) for _ in range(TABLES_PER_WALK)
    ]
    embedding = dict.fromkeys(np.concatenate(sampled_steps).tolist())
    positions = starts.copy()
    last_positions = starts + window_size - 1
    for step in range(max(embedding) + 1):
        current = symbols[positions]
        if step in embedding:
            embedding[step] = current
        positions += (current * multipliers[step] >> np.uint64(63)).view(np.int64)
        np.minimum(positions, last_positions, out=positions)
    salts = rng.integers(0, 2**64, (TABLES_PER_WALK, 1), np.uint64)
    keys = [
        combine_hashes([salt, *map(embedding.get, steps)])
        for salt, steps in zip(salts, sampled_steps)
    ]
    return np.stack(keys).astype(np.uint32)


def calibrate_num_walks(window_size: int, n_edits: int, recall: float) -> int:
    """Estimate by simulation how many walks reach `recall` on windows with `n_edits` random edits."""
    rng = np.random.default_rng(window_size)
    originals = rng.integers(
        0, 2**64, (CALIBRATION_TRIALS, window_size + n_edits), np.uint64
    )
    edited, columns = originals, np.arange(window_size + n_edits)
    for _ in range(n_edits):
        edit_positions = rng.integers(0, window_size, (CALIBRATION_TRIALS, 1))
        shift = rng.integers(-1, 2, (CALIBRATION_TRIALS, 1))
        source_indices = np.clip(
            columns + shift * (columns >= edit_positions), 0, columns[-1]
        )
        new_symbols = rng.integers(0, 2**64, edit_positions.shape, np.uint64)
        is_new = (columns == edit_positions) & (shift < 1)
        edited = np.where(
            is_new, new_symbols, np.take_along_axis(edited, source_indices, axis=1)
        )
    starts = np.arange(CALIBRATION_TRIALS) * len(columns)
    has_collision = np.zeros(CALIBRATION_TRIALS, bool)
    for walk_idx in range(MAX_WALKS):
        original_keys, edited_keys = (
            compute_window_keys(s.ravel(), starts, window_size, walk_idx)
            for s in (originals, edited)
        )
        has_collision |= (original_keys == edited_keys).any(axis=0)
        if has_collision.mean() >= recall:
            return walk_idx + 1
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {recall}; allow fewer edits"
    )


def best_alignment(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` within `text`.

    Uses the bit-parallel approximate string matching algorithm of Myers (1999).
    """
    masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    edits = len(pattern)
    best = edits, 0
    for end, symbol in enumerate(text, 1):
        match_mask = masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & full_mask
        horiz_neg = vert_pos & diag_zero
        edits += (horiz_pos >> top_bit) - (horiz_neg >> top_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (edits, end))
    return best


class WindowIndex:
    """An LSH index of all item windows of one size, tolerating up to `max_edits` edits."""

    def __init__(self, windows: np.ndarray, max_edits: int, recall: float) -> None:
        self.size = windows.shape[1]
        self._edits = max_edits
        symbols = windows.ravel()
        starts = np.arange(len(windows)) * self.size
        self._shift = np.uint64(
            64 - (_BITMAP_BITS_PER_PAIR * len(symbols)).bit_length()
        )
        has_bigram = np.zeros(1 << 64 - int(self._shift), bool)
        has_bigram[hash_bigrams(symbols) >> self._shift] = True
        self._has_pair = np.packbits(has_bigram, bitorder="little")
        self._walks = []
        for walk_idx in range(
            calibrate_num_walks(self.size, min(self._edits, self.size // 2), recall)
        ):
            keys = compute_window_keys(symbols, starts, self.size, walk_idx).ravel()
            order = np.argsort(keys)
            self._walks.append((keys[order], (order % len(windows)).astype(np.int32)))

    def possible_starts(self, bigram_hashes: np.ndarray) -> np.ndarray:
        """Return window starts that pass the bigram count filter. Each edit breaks at most two bigrams."""
        slots = (bigram_hashes >> self._shift).view(np.int64)
        cumulative_hits = sizes_to_offsets(
            self._has_pair[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1
        )
        n_bigrams = self.size - 1
        n_starts = max(len(cumulative_hits) - n_bigrams, 0)
        return np.flatnonzero(
            cumulative_hits[n_bigrams:] - cumulative_hits[:n_starts]
            >= n_bigrams - 2 * self._edits
        )

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (start, item window) pairs that collide in any table."""
        packed_pairs = np.empty(0, np.int64)
        for walk_idx, (keys, window_indices) in enumerate(self._walks):
            query_keys = compute_window_keys(
                symbols, starts, self.size, walk_idx
            ).ravel()
            bucket_starts = np.searchsorted(keys, query_keys)
            bucket_sizes = np.searchsorted(keys, query_keys, "right") - bucket_starts
            query_starts = np.repeat(np.tile(starts, TABLES_PER_WALK), bucket_sizes)
            packed_pairs = np.union1d(
                packed_pairs,
                query_starts << 32
                | window_indices[concat_ranges(bucket_starts, bucket_sizes)],
            )
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent symbols. Use the high bits, which are the best mixed."""
    return symbols[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[1:]


def max_best_window_edits(
    lengths: np.ndarray, max_edits: np.ndarray, window_size: int
) -> np.ndarray:
    """Return an upper bound on the edits in each item's best window, given `max_edits` per item.

    Edits are divided among disjoint windows. Edits in the overlap of the last two windows count
    against both, but cost each window no more than replacing the whole overlap.
    """
    n_disjoint = lengths // window_size
    n_windows = -(-lengths // window_size)
    overlap = -lengths % window_size
    return np.minimum(max_edits // n_disjoint, (max_edits + overlap) // n_windows)


class PassageIndex:
    """An index of items, given as symbols and offsets, for approximate search in longer texts."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        max_edit_ratio: float,
        recall: float,
    ) -> None:
        self._symbols = symbols
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._allowed = np.floor(max_edit_ratio * self._lengths + 1e-9).astype(np.int64)
        self._margin = int(np.ceil(max_edit_ratio * WINDOW_WORDS[-1]))
        window_sizes = np.array(WINDOW_WORDS)[
            np.searchsorted(WINDOW_WORDS, self._lengths, "right") - 1
        ]
        self._indexes = []
        for window_size in np.unique(window_sizes).tolist():
            item_indices = np.flatnonzero(window_sizes == window_size)
            n_windows = -(-self._lengths[item_indices] // window_size)
            window_items = np.repeat(item_indices, n_windows)
            window_offsets = window_size * concat_ranges(
                np.zeros_like(n_windows), n_windows
            )
            window_offsets = np.minimum(
                window_offsets, self._lengths[window_items] - window_size
            )
            windows = symbols[
                (offsets[window_items] + window_offsets)[:, None]
                + np.arange(window_size)
            ]
            edit_bound = max_best_window_edits(
                self._lengths[item_indices], self._allowed[item_indices], window_size
            ).max()
            max_edits = (
                int(max(edit_bound, np.ceil(max_edit_ratio * window_size)))
                if edit_bound
                else 0
            )
            self._margin = max(self._margin, max_edits, 1)
            self._indexes.append(
                (WindowIndex(windows, max_edits, recall), window_items, window_offsets)
            )

    def search(self, symbols: np.ndarray, offsets: np.ndarray) -> list[Match]:
        """Return the best verified match of each item in each text, given as symbols and offsets."""
        # Zero-pad the texts so a window can overhang one that lacks an item's first or last words.
        padded = np.insert(symbols, np.repeat(offsets, self._margin), 0)
        text_starts = offsets[:-1] + self._margin * np.arange(1, len(offsets))
        best_matches: dict[tuple[int, int], Match] = {}
        for text_idx, item_idx, region_start, region_end in self._regions(
            padded, text_starts, text_starts + np.diff(offsets)
        ):
            pattern = self._symbols[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ]
            edits, end = best_alignment(
                pattern.tolist(), padded[region_start:region_end].tolist()
            )
            if edits <= self._allowed[item_idx]:
                match = Match(
                    text_idx,
                    item_idx,
                    edits,
                    region_start + end - int(text_starts[text_idx]),
                )
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        return list(best_matches.values())

    def _regions(
        self, symbols: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate (text index, item index, start, end) regions around hash collisions."""
        bigram_hashes = hash_bigrams(symbols)
        for index, window_items, window_offsets in self._indexes:
            candidate_starts = index.possible_starts(bigram_hashes)
            for batch_offset in range(0, len(candidate_starts), _WINDOWS_PER_BATCH):
                batch = candidate_starts[
                    batch_offset : batch_offset + _WINDOWS_PER_BATCH
                ]
                starts, window_indices = index.collisions(symbols, batch)
                text_idx = (
                    np.searchsorted(text_starts, starts + self._margin, "right") - 1
                )
                item_idx = window_items[window_indices]
                item_starts = starts - window_offsets[window_indices]
                slack = self._allowed[item_idx] + self._margin
                region_starts = np.maximum(item_starts - slack, text_starts[text_idx])
                region_ends = np.minimum(
                    item_starts + self._lengths[item_idx] + slack, text_ends[text_idx]
                )
                is_in_bounds = starts + index.size <= text_ends[text_idx] + self._margin
                yield from _merge_overlapping_regions(
                    np.column_stack([text_idx, item_idx, region_starts, region_ends])[
                        is_in_bounds
                    ]
                )


def _merge_overlapping_regions(regions: np.ndarray) -> list[list[int]]:
    """Merge overlapping (text index, item index, start, end) regions of the same text and item."""
    regions = np.unique(regions, axis=0)
    is_group_start = np.ones(len(regions), bool)
    is_new_pair = (regions[1:, :2] != regions[:-1, :2]).any(axis=1)
    is_group_start[1:] = is_new_pair | (regions[1:, 2] > regions[:-1, 3])
    return np.column_stack(
        [regions[is_group_start, :3], regions[np.roll(is_group_start, -1), 3]]
    ).tolist()
