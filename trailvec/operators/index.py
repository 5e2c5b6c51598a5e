"""Approximate nearest-neighbour search with an inverted file (IVF) index.

A model is partitioned into cells around k-means centroids fitted to all of its vectors. The number
of centroids is the square root of the model size (about 32,000 for a billion tokens), and they are
the only part of the index that is broadcast. A query probes every cell whose centroid scores within
a margin of its best centroid, so queries near cluster boundaries probe more cells. The margin is
calibrated per query batch, and the stored index is independent of the queries. Scores are exact
cosine similarities.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.matrices import to_lists, to_matrix
from trailvec.functions.scoring import SCORES_PER_BATCH
from trailvec.functions.vectors import is_valid_vector
from trailvec.operators.neighbours import MAX_BLOCK_ROWS, RowIndexGroups, nearest
from trailvec.operators.vectors import to_nonzero_unit_vectors
from trailvec.rules import NUM_NEIGHBOURS, SIMILARITY_THRESHOLD
from trailvec.sources.scratch import materialize

KMEANS_ITERATIONS = 6
CALIBRATION_QUERIES = 200
DEFAULT_RECALL = 0.98

_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """IVF index holding `entries` (`token`, unit `vector`, `cell`), centroids and a shard count."""

    entries: DataFrame
    centres: np.ndarray
    shards: int


def build_index(model: DataFrame, seed: int = 0) -> VectorIndex:
    """Index one model with spherical k-means, initialized from a seeded sample of its tokens."""
    unit_vectors = materialize(to_nonzero_unit_vectors(model.select("token", "vector")))
    n_vectors = unit_vectors.count()
    if not n_vectors:
        return VectorIndex(
            unit_vectors.withColumn("cell", F.lit(0)), np.empty((0, 0)), 1
        )
    initial_centroids = unit_vectors.orderBy(F.xxhash64(F.lit(seed), "token")).limit(
        math.isqrt(n_vectors)
    )
    centroids = to_matrix(initial_centroids.toArrow()["vector"])
    for _ in range(KMEANS_ITERATIONS):
        centroids = _update_centroids(unit_vectors, centroids)
    entries = materialize(
        unit_vectors.withColumn(
            "cell", _select_probe_cells(unit_vectors, centroids, 0)[0]
        )
    )
    return VectorIndex(entries, centroids, math.ceil(n_vectors / MAX_BLOCK_ROWS))


def estimate_probe_margin(
    index: VectorIndex,
    queries: DataFrame,
    keys: Sequence[str],
    n: int,
    min_score: float | None,
    recall: float,
) -> float:
    """Estimate how far below a query's best centroid score to probe to reach the target `recall`.

    Calibrated by exact search on up to `CALIBRATION_QUERIES` of the unit vectors in `queries`.
    """
    sample_queries = materialize(
        queries.orderBy(F.xxhash64(*keys)).limit(CALIBRATION_QUERIES)
    )
    ground_truth = nearest(sample_queries, index.entries, keys, n, min_score).join(
        sample_queries, list(keys)
    )
    entry_cells = index.entries.selectExpr("token AS neighbour", "cell")
    matches = (
        entry_cells.join(F.broadcast(ground_truth), "neighbour")
        .select("vector", "cell")
        .toArrow()
    )
    if not len(matches):
        return math.inf
    query_vectors, query_indices = np.unique(
        to_matrix(matches["vector"]), axis=0, return_inverse=True
    )
    scores = query_vectors @ index.centres.T
    score_gaps = (
        scores.max(axis=1)[query_indices]
        - scores[query_indices, matches["cell"].to_numpy()]
    )
    return float(np.quantile(score_gaps, recall, method="higher")) + _ROUNDING_TOLERANCE


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    keys: Sequence[str],
    n: int = NUM_NEIGHBOURS,
    min_score: float | None = SIMILARITY_THRESHOLD,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Find each query's `n` approximate nearest neighbours at the target `recall`.

    The output schema matches `nearest`. Nearby cells share a shard, so each query is shuffled
    once per probed shard rather than once per cell.
    """
    if not len(index.centres):
        return nearest(queries.limit(0), index.entries, keys, n, min_score)
    scored_batches = _score_centroids(
        to_lists(index.centres), index.centres[: index.shards]
    )
    shard_ids = np.concatenate([scores.argmax(axis=1) for _, scores in scored_batches])
    cell_to_shard = F.expr(f"array({', '.join(map(str, shard_ids))})")
    unit_queries = to_nonzero_unit_vectors(
        queries.filter(is_valid_vector("vector", index.centres.shape[1]))
    )
    margin = estimate_probe_margin(index, unit_queries, keys, n, min_score, recall)
    query_probes = unit_queries.withColumn(
        "cells", _select_probe_cells(unit_queries, index.centres, margin)
    )
    query_probes = materialize(
        query_probes.withColumn(
            "shards", F.transform("cells", lambda cell: F.get(cell_to_shard, cell))
        )
    )
    shard_queries = query_probes.withColumn(
        "shard", F.expr("explode(array_distinct(shards))")
    ).withColumn("cells", F.expr("filter(cells, (cell, i) -> shards[i] = shard)"))
    entries = index.entries.withColumn("shard", F.get(cell_to_shard, "cell"))
    return nearest(
        shard_queries.drop("shards"),
        entries,
        keys,
        n,
        min_score,
        ["shard"],
        _group_by_probed_cell,
    )


def build_approximate_neighbour_table(
    model: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_score: float | None = SIMILARITY_THRESHOLD,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Find each token's `n` approximate nearest neighbours in one model at the target `recall`."""
    index = build_index(model)
    return search_index(
        index, index.entries.drop("cell"), ["token"], n, min_score, recall
    )


def _score_centroids(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded-size batches of vectors with their scores against all centroids."""
    batch_size = max(1, SCORES_PER_BATCH // len(centroids))
    for start in range(0, len(vectors), batch_size):
        batch = to_matrix(vectors.slice(start, batch_size))
        yield batch, batch @ centroids.T


def _update_centroids(unit_vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute the centroids as the normalized mean of each non-empty cell.

    Sums use fixed-point integers so that the result does not depend on summation order.
    """
    broadcast_centroids = unit_vectors.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(broadcast_centroids.value.shape, np.int64)
        for batch in batches:
            for vectors, scores in _score_centroids(
                batch["vector"], broadcast_centroids.value
            ):
                np.add.at(
                    sums, scores.argmax(axis=1), (vectors * 2**30).astype(np.int64)
                )
        yield pa.record_batch({"place": np.flatnonzero(sums), "sum": sums[sums != 0]})

    partial_sums = unit_vectors.select("vector").mapInArrow(
        compute_partial_sums, "place bigint, sum bigint"
    )
    flat_indices, totals = partial_sums.groupBy("place").sum("sum").toArrow().columns
    sums = np.bincount(
        flat_indices.to_numpy(), totals.to_numpy(), centroids.size
    ).reshape(centroids.shape)
    sums = sums[sums.any(axis=1)] if sums.any() else centroids
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _select_probe_cells(df: DataFrame, centroids: np.ndarray, margin: float) -> Column:
    """Return the cells whose centroids score within `margin` of the best for a row's `vector`."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def find_cells_within_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for _, scores in _score_centroids(vectors, broadcast_centroids.value):
                row_indices, cell_ids = np.nonzero(
                    scores >= scores.max(axis=1, keepdims=True) - margin
                )
                offsets = np.searchsorted(row_indices, np.arange(len(scores) + 1))
                yield pa.ListArray.from_arrays(offsets, cell_ids.astype(np.int32))

    return find_cells_within_margin("vector")


def _group_by_probed_cell(queries: pa.Table, entries: pa.Table) -> RowIndexGroups:
    """For each cell, yield the row indices of the queries that probe it and of its entries."""
    probes = queries["cells"].combine_chunks()
    query_indices = probes.value_parent_indices().to_numpy()
    probed_cells = probes.flatten().to_numpy()
    entry_cells = entries["cell"].to_numpy()
    for cell in np.unique(entry_cells):
        yield query_indices[probed_cells == cell], np.flatnonzero(entry_cells == cell)
