"""Approximate nearest neighbour search using multiprobe cross-polytope LSH and exact reranking.

Buckets are partitioned into size-bounded shards, and each query is sent once to every shard it
probes. Unprobed buckets are not shuffled. Skewed buckets are split into tiles on both the index and
query sides, so no candidate is dropped. The number of probes is calibrated for each query batch by
measuring recall against brute-force search.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.matrices import to_lists, to_matrix
from trailvec.functions.vectors import is_valid_vector, is_nonzero
from trailvec.llm.batches import sizes_to_offsets, concat_ranges
from trailvec.llm.cross_polytope import CrossPolytopeTables
from trailvec.llm.lookups import split_by_bloom_filter
from trailvec.operators.ranking import top_n_per_group
from trailvec.operators.skew import join_dimension
from trailvec.sources.scratch import materialize

# Target row counts per shard, and per side of each tile of a skewed bucket.
SHARD_ROWS = 32_768
TILE_ROWS = 2_048

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


class SearchSettings(NamedTuple):
    """Number of neighbours to return, and parameters for building and probing the index.

    `sample_rows` caps both the vectors used to estimate the centre and the queries used to measure
    recall.
    """

    k: int = 10
    recall: float = 0.97
    tables: int = 8
    bucket_rows: int = 16
    sample_rows: int = 256


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact
    Euclidean distance, ties go to the smaller id, and rows with the query's own id are excluded.
    A query returns fewer than `k` rows only if no more exist. Rows are dropped if their id is null
    or their vector is null, zero, has non-finite values or is not of the most common dimension.
    Rows with the same id are deduplicated by keeping the smallest vector.
    """
    dim_counts = (
        vectors.filter(_is_valid_embedding(F.size("embedding")))
        .groupBy(F.size("embedding"))
        .count()
    )
    dim, _ = min(
        dim_counts.collect(), key=lambda row: (-row[1], row[0]), default=(0, 0)
    )
    # Among identical vectors, only the k + 1 smallest ids matter (one may be the query itself).
    pruned = top_n_per_group(
        _clean_embeddings(vectors, dim), ["vector"], ["id"], settings.k + 1
    )
    corpus = materialize(pruned.drop("position"))
    valid_queries = materialize(_clean_embeddings(queries, dim))
    results = corpus.limit(0).selectExpr(
        "id query_id", "id vec_id", "0D score", "0 position"
    )
    if (n_rows := corpus.count()) and len(
        query_sample := _collect_sample(valid_queries, settings)
    ):
        centre = np.median(
            to_matrix(_collect_sample(corpus, settings)["vector"]).astype(float), axis=0
        )
        bits = max(1, (n_rows // settings.bucket_rows).bit_length())
        tables = CrossPolytopeTables(centre, settings.tables, bits)
        index = materialize(_with_buckets(corpus, tables, 1))
        n_probes = calibrate_num_probes(corpus, query_sample, tables, settings)
        for batch in _search_with_probe_expansion(
            index, valid_queries, tables, n_probes, settings.k
        ):
            results = results.union(batch)
    return results.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _search_with_probe_expansion(
    index: DataFrame,
    queries: DataFrame,
    tables: CrossPolytopeTables,
    n_probes: int,
    k: int,
) -> Iterator[DataFrame]:
    """Yield results in batches, retrying with more probes for queries with under `k` matches."""
    while not queries.isEmpty():
        hashed_queries = materialize(_with_buckets(queries, tables, n_probes))
        results = materialize(_search_index(index, hashed_queries, k))
        if n_probes >= 1 << tables.bits:
            yield results
            return
        completed_ids = results.filter(f"position = {k}").select("query_id")
        yield results.join(completed_ids, "query_id", "left_semi")
        queries = hashed_queries.drop("buckets").join(
            completed_ids.toDF("id"), "id", "left_anti"
        )
        n_probes *= 4


def calibrate_num_probes(
    corpus: DataFrame,
    sample: pa.Table,
    tables: CrossPolytopeTables,
    settings: SearchSettings,
) -> int:
    """Return the fewest probes per table that reach the target recall on a query sample."""
    query_ids = sample["id"].to_numpy()
    queries = to_matrix(sample["vector"]).astype(float)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cutoffs = np.full(len(query_ids), np.inf)
        for batch in batches:
            batch_ids = batch["id"].to_numpy()
            batch_vectors = to_matrix(batch["vector"])
            results = []
            for i, query in enumerate(queries):
                candidates = np.flatnonzero(batch_ids != query_ids[i])
                top_k, scores = _rerank(
                    query, batch_vectors, batch_ids, candidates, settings.k
                )
                results.append(
                    (top_k[scores <= cutoffs[i]], scores[scores <= cutoffs[i]])
                )
                if len(scores) == settings.k:
                    cutoffs[i] = min(cutoffs[i], scores[-1])
            query_indices, top_k, scores = _flatten_results(results)
            columns = (
                *batch.take(top_k).columns,
                pa.array(query_indices),
                pa.array(scores),
            )
            yield pa.record_batch(list(columns), ["id", "vector", "number", "score"])

    scored = corpus.mapInArrow(
        search_brute_force, f"{corpus.schema.toDDL()}, number long, score double"
    )
    ground_truth = top_n_per_group(
        scored, ["number"], ["score", "id"], settings.k
    ).toArrow()
    if not len(ground_truth):
        return 1
    true_buckets = tables.buckets(to_matrix(ground_truth["vector"]))
    query_indices = ground_truth["number"].to_numpy()
    max_probes = 4
    while True:
        depths = []
        for i, probed in enumerate(
            chain.from_iterable(tables.probes_in_steps(queries, max_probes))
        ):
            for buckets in true_buckets[query_indices == i]:
                is_hit = (probed.reshape(tables.n_tables, -1) == buckets[:, None]).any(
                    axis=0
                )
                depths.append(is_hit.argmax() if is_hit.any() else max_probes)
        if (
            depth := np.quantile(depths, settings.recall, method="inverted_cdf")
        ) < max_probes:
            return int(depth) + 1
        max_probes *= 4


def _is_valid_embedding(dim: Column | int) -> Column:
    is_vector = is_valid_vector("embedding", dim) & is_nonzero("embedding")
    return F.col("vec_id").isNotNull() & is_vector


def _clean_embeddings(vectors: DataFrame, dim: int) -> DataFrame:
    by_id = vectors.filter(_is_valid_embedding(dim)).groupBy(
        F.col("vec_id").cast("long").alias("id")
    )
    return by_id.agg(F.min("embedding").alias("vector"))


def _collect_sample(df: DataFrame, settings: SearchSettings) -> pa.Table:
    return df.orderBy(F.xxhash64("id")).limit(settings.sample_rows).toArrow()


def _with_buckets(
    df: DataFrame, tables: CrossPolytopeTables, n_probes: int
) -> DataFrame:
    def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield from map(
                to_lists, tables.probes_in_steps(to_matrix(vectors), n_probes)
            )

    return df.withColumn("buckets", F.arrow_udf(probe, "array<long>")("vector"))


def _search_index(index: DataFrame, hashed_queries: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest rows in each query's buckets, ranked by `position`."""
    entries, probes = (
        df.selectExpr("id", "explode(buckets) AS bucket", "vector")
        for df in (index, hashed_queries)
    )
    bucket_stats = materialize(
        entries.selectExpr("bucket", "1 AS n_rows", "0 AS n_queries")
        .union(probes.selectExpr("bucket", "0", "1"))
        .groupBy("bucket")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_queries").alias("n_queries"))
        .withColumn("pieces", F.expr(f"int(ceil(n_rows / {TILE_ROWS}))"))
        .withColumn("blocks", F.expr(f"int(ceil(n_queries / {TILE_ROWS}))"))
    )
    # Down-weight probes: each is shuffled as a bucket id, which is much smaller than a row.
    total_load = bucket_stats.agg(
        F.expr("sum(n_rows * blocks + n_queries * pieces DIV 4)")
    ).first()[0]
    n_shards = total_load // SHARD_ROWS + 1
    skewed = materialize(
        bucket_stats.filter("pieces > 1 OR blocks > 1").drop("n_rows", "n_queries")
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        joined = join_dimension(df, skewed, ["bucket"], "left").fillna(
            1, [salt_col, replica_col]
        )
        tiled = (
            joined.filter(f"{replica_col} > 0")
            .withColumn(salt_col, F.expr(f"pmod(hash(id), {salt_col})"))
            .withColumn(replica_col, F.expr(f"explode(sequence(0, {replica_col} - 1))"))
            .withColumn("tile", F.xxhash64("bucket", "pieces", "blocks"))
        )
        return tiled.withColumn("shard", F.pmod("tile", F.lit(n_shards)))

    probed, _ = split_by_bloom_filter(
        entries, bucket_stats.filter("n_queries > 0 AND n_rows > 0"), "bucket"
    )
    sharded_index = assign_tiles(probed, "pieces", "blocks").select(
        "shard", "tile", "id", "vector"
    )
    sharded_queries = (
        assign_tiles(probes.drop("vector"), "blocks", "pieces")
        .groupBy("id", "shard")
        .agg(F.collect_list("tile").alias("tiles"))
        .join(hashed_queries.select("id", "vector"), "id")
    )
    results = sharded_index.groupBy("shard").cogroup(sharded_queries.groupBy("shard"))
    results = results.applyInArrow(
        lambda rows, queries: _search_shard(rows, queries, k), _RESULT_SCHEMA
    )
    return top_n_per_group(results.distinct(), ["query_id"], ["score", "vec_id"], k)


def _search_shard(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    rows, results = rows.sort_by("tile"), []
    ids = rows["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    if len(rows) and len(queries):
        tiles = rows["tile"].to_numpy()
        vectors = to_matrix(rows["vector"])
        query_vectors = to_matrix(queries["vector"])
        query_tiles = queries["tiles"].combine_chunks()
        starts = np.searchsorted(tiles, query_tiles.flatten())
        sizes = np.searchsorted(tiles, query_tiles.flatten(), "right") - starts
        bounds = sizes_to_offsets(query_tiles.value_lengths().to_numpy())
        for query_id, query, span in zip(
            query_ids, query_vectors, map(slice, bounds, bounds[1:])
        ):
            candidates = concat_ranges(starts[span], sizes[span])
            candidates = candidates[ids[candidates] != query_id]
            candidates = candidates[np.unique(ids[candidates], return_index=True)[1]]
            results.append(_rerank(query.astype(float), vectors, ids, candidates, k))
    query_indices, top_k, scores = _flatten_results(results)
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": ids[top_k], "score": scores}
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` candidates nearest to the query vector and their exact distances."""
    scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
    if len(scores) > k:
        within_cutoff = scores <= np.partition(scores, k - 1)[k - 1]
        candidates = candidates[within_cutoff]
        scores = scores[within_cutoff]
    top_k = np.lexsort((ids[candidates], scores))[:k]
    return candidates[top_k], scores[top_k]


def _flatten_results(
    results: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Flatten per-query `_rerank` results into query indices, row indices and scores."""
    query_indices = np.repeat(
        np.arange(len(results)), [len(top_k) for top_k, _ in results]
    )
    top_k, scores = zip((np.empty(0, np.int64), np.empty(0)), *results)
    return query_indices, np.concatenate(top_k), np.concatenate(scores)
