"""Top-N dot product search between two matrices that fit in one task's memory."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Scores equal to this many decimal places are ties, broken by the lowest candidate index.
TIE_DECIMALS = 9

SCORES_PER_BATCH = 1 << 19
SCORES_PER_CACHE_BLOCK = 1 << 17
QUERIES_PER_PANEL = 64
MAX_STRIPE_SIZE = 32
DENSE_MATCH_THRESHOLD = 16


class Matches(NamedTuple):
    """Parallel arrays of query row indices, candidate row indices and scores."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray

    @classmethod
    def best_of(cls, parts: list["Matches"], n: int) -> "Matches":
        """Merge partial results, keeping the top `n` matches per query."""
        empty = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        query, candidate, score = map(np.concatenate, zip(empty, *parts))
        order = np.lexsort((candidate, -score.round(TIE_DECIMALS), query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_idx = order[rank < n]
        return cls(query[top_idx], candidate[top_idx], score[top_idx])


def top_matches_in_groups(
    queries: np.ndarray,
    candidates: np.ndarray,
    groups: Iterable[tuple[np.ndarray, np.ndarray]],
    n: int,
    floor: float,
) -> Matches:
    """Like `top_matches`, but compare only the query and candidate rows within each of `groups`.

    Matches are pruned incrementally, so memory use does not depend on how many groups a query
    is in. Once a query has `n` matches, later candidates must at least tie with the lowest one.
    """
    thresholds = np.full(len(queries), floor, np.float64)
    parts = []
    n_pending = 0
    for rows, columns in groups:
        if n_pending > n * len(queries):
            best = Matches.best_of(parts, n)
            is_nth = (
                np.arange(len(best.query)) - np.searchsorted(best.query, best.query)
                == n - 1
            )
            tolerance = 2 * 10.0**-TIE_DECIMALS * (1 + np.abs(best.score[is_nth]))
            thresholds[best.query[is_nth]] = np.fmax(
                floor, best.score[is_nth] - tolerance
            )
            parts, n_pending = [best], 0
        if len(rows) and len(columns):
            group_candidates = (
                candidates if len(columns) == len(candidates) else candidates[columns]
            )
            part = top_matches(queries[rows], group_candidates, n, thresholds[rows])
            parts.append(Matches(rows[part.query], columns[part.candidate], part.score))
            n_pending += len(part.query)
    return parts[0] if len(parts) == 1 else Matches.best_of(parts, n)


def top_matches(
    queries: np.ndarray, candidates: np.ndarray, n: int, floor: float | np.ndarray
) -> Matches:
    """Return each query's top `n` candidates scoring above `floor` (scalar or per query).

    Candidates must have an L2 norm of at most 1. All pairs are prefiltered in single precision,
    with a margin wider than the rounding error; the few that pass are rescored in double precision.
    """
    norms = np.hypot.reduce(queries, axis=1)
    norms[norms == 0] = 1
    unit_queries = (queries / norms[:, None]).astype(np.float32)
    stripes = _build_stripes(candidates, n)
    margins = (
        2 * (queries.shape[1] + 2) * np.finfo(np.float32).eps
        + 10.0**-TIE_DECIMALS / norms
    )
    thresholds = np.broadcast_to(floor, len(queries))
    parts = []
    for rows in _iter_panels(len(queries), max(len(stripes), n * stripes.shape[1])):
        panel = queries[rows]
        panel_thresholds = thresholds[rows]
        query, candidate, dense_rows = _screen(
            unit_queries[rows],
            stripes,
            n,
            panel_thresholds / norms[rows],
            margins[rows],
        )
        in_bounds = candidate < len(candidates)
        pairs = [(query[in_bounds], candidate[in_bounds])]
        for batch in _iter_slices(len(dense_rows), len(candidates)):
            dense_idx = dense_rows[batch]
            row, column = np.nonzero(
                _top_n_mask(
                    panel[dense_idx] @ candidates.T,
                    n,
                    panel_thresholds[dense_idx, None],
                )
            )
            pairs.append((dense_idx[row], column))
        query, candidate = map(np.concatenate, zip(*pairs))
        score = np.empty(len(query))
        for batch in _iter_slices(len(query), queries.shape[1]):
            score[batch] = np.einsum(
                "ij,ij->i", panel[query[batch]], candidates[candidate[batch]]
            )
        is_match = score > panel_thresholds[query]
        matches = Matches(
            query[is_match] + rows.start, candidate[is_match], score[is_match]
        )
        parts.append(Matches.best_of([matches], n))
    return Matches(*map(np.concatenate, zip(Matches.best_of([], n), *parts)))


def _iter_slices(
    n_rows: int, n_cols: int, max_elements: int = SCORES_PER_BATCH
) -> Iterator[slice]:
    """Yield row slices of up to `max_elements` values, with at least one row per slice."""
    step = max(1, max_elements // n_cols)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _iter_panels(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Like `_iter_slices`, but round to whole panels for faster matrix multiplication."""
    panel_size = QUERIES_PER_PANEL * n_cols
    return _iter_slices(
        n_rows,
        n_cols,
        round(SCORES_PER_BATCH / panel_size) * panel_size or SCORES_PER_BATCH,
    )


def _build_stripes(candidates: np.ndarray, n: int) -> np.ndarray:
    """Split candidates into equal-sized float32 stripes, padding with the last candidate."""
    n_candidates, dim = candidates.shape
    stripe_size = max(1, min(MAX_STRIPE_SIZE, math.isqrt(n_candidates // (8 * n))))
    padded = np.empty(
        (math.ceil(n_candidates / stripe_size) * stripe_size, dim), np.float32
    )
    padded[:n_candidates], padded[n_candidates:] = candidates, candidates[-1]
    return padded.reshape(-1, stripe_size, dim)


def _screen(
    unit_queries: np.ndarray,
    stripes: np.ndarray,
    n: int,
    thresholds: np.ndarray,
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row and candidate indices of possible top-`n` matches above threshold, and dense rows.

    Scores are reduced to per-stripe maxima while still in the CPU cache. A row's largest maxima
    give a cutoff that at least `n` candidates reach, and only the few stripes that meet it are
    scanned. A row with too many such stripes is reported as dense and gets no candidates here.
    """
    n_stripes, stripe_size, dim = stripes.shape
    queries_t = np.ascontiguousarray(unit_queries.T)
    maxima = np.empty((n_stripes, len(unit_queries)), np.float32)
    for block in _iter_slices(
        n_stripes, stripe_size * len(unit_queries), SCORES_PER_CACHE_BLOCK
    ):
        scores = stripes[block].reshape(-1, dim) @ queries_t
        scores.reshape(-1, stripe_size, len(unit_queries)).max(
            axis=1, out=maxima[block]
        )
        del scores
    cutoff = np.maximum(_top_n_lower_bound(maxima, n), thresholds) - margins
    stripe, row = np.divmod(
        np.flatnonzero(maxima >= cutoff.astype(np.float32)), len(unit_queries)
    )
    is_dense = np.bincount(row, minlength=len(unit_queries)) > DENSE_MATCH_THRESHOLD * n
    stripe = stripe[~is_dense[row]]
    row = row[~is_dense[row]]
    scores = np.empty((len(row), stripe_size), np.float32)
    for block in _iter_slices(len(row), stripe_size * dim, SCORES_PER_CACHE_BLOCK):
        scores[block] = np.einsum(
            "ikd,id->ik", stripes[stripe[block]], unit_queries[row[block]]
        )
    hit_idx, offset = np.nonzero(scores >= cutoff[row, None])
    return (
        row[hit_idx],
        stripe[hit_idx] * stripe_size + offset,
        np.flatnonzero(is_dense),
    )


def _top_n_lower_bound(maxima: np.ndarray, n: int) -> np.ndarray | float:
    """Return a close lower bound on the `n`-th largest value in each column."""
    if len(maxima) < n:
        return -np.inf
    while (half := len(maxima) // 2) >= DENSE_MATCH_THRESHOLD * n:
        maxima = np.maximum(maxima[:half], maxima[half : 2 * half])
    return np.partition(maxima.T, -n, axis=1)[:, -n]


def _top_n_mask(scores: np.ndarray, n: int, floor: np.ndarray) -> np.ndarray:
    """Return a mask of each row's top `n` entries, at a cost independent of the number of ties."""
    rounded = np.where(scores > floor, scores.round(TIE_DECIMALS), -np.inf)
    nth_score = np.partition(rounded, -n, axis=1)[:, [-n]]
    better = rounded > nth_score
    tied = rounded == nth_score
    return better | (
        tied & (tied.cumsum(axis=1) <= n - better.sum(axis=1, keepdims=True))
    )
