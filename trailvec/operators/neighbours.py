"""Exact nearest-neighbour search for a DataFrame of queries.

Queries and candidates are each hashed into blocks of bounded size. A task holds one candidate block
in memory, streams a query block against it and emits only the top candidates per query, so the
cross join is never materialized and neither side has to fit on a single executor.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.matrices import coalesce_batches, to_matrix
from trailvec.functions.scoring import TIE_DECIMALS, top_matches_in_groups
from trailvec.functions.vectors import is_valid_vector
from trailvec.operators.ranking import top_n_per_group
from trailvec.operators.skew import (
    join_dimension,
    materialize_for_size_estimate,
    get_shuffle_partitions,
)
from trailvec.operators.vectors import to_unit_vectors
from trailvec.rules import NUM_NEIGHBOURS, SIMILARITY_THRESHOLD

MIN_BLOCK_ROWS = 2_048
MAX_BLOCK_ROWS = 65_536
SEARCHES_AT_ONCE = 8_192

# Queries are streamed rather than held in memory, so their blocks can be larger by this factor.
QUERY_BLOCK_FACTOR = 4

# Pairs of (query row indices, candidate row indices) within a tile that are eligible to match.
RowIndexGroups = Iterator[tuple[np.ndarray, np.ndarray]]


def _pair_all_rows(queries: pa.Table, candidates: pa.Table) -> RowIndexGroups:
    yield np.arange(len(queries)), np.arange(len(candidates))


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    n: int = NUM_NEIGHBOURS,
    min_score: float | None = None,
    within: Sequence[str] = (),
    pairing: Callable[[pa.Table, pa.Table], RowIndexGroups] = _pair_all_rows,
) -> DataFrame:
    """Return the top `n` candidates for each query, ranked by dot product.

    `queries` needs identifying `keys` and a `vector`; if it has a `token`, self-matches are
    excluded. `candidates` needs a `token` and a unit or zero `vector`. Rows are compared only if
    they match on the `within` columns and `pairing` groups them together. Scores must be strictly
    above `min_score`, and ties are broken by ascending token. The output columns are `keys`,
    `position`, `neighbour` and `score`.
    """
    threshold = -math.inf if min_score is None else min_score
    exclude_self = "token" in queries.columns
    top_k = n + 1 if exclude_self else n
    passthrough_cols = [
        name for name in queries.columns if name in keys or name == "token"
    ]

    def score_batch(
        query_table: pa.Table, candidate_table: pa.Table, candidate_matrix: np.ndarray
    ) -> pa.Table:
        query_matrix = to_matrix(query_table["vector"])
        top_matches = top_matches_in_groups(
            query_matrix,
            candidate_matrix,
            pairing(query_table, candidate_table),
            top_k,
            threshold,
        )
        matches = query_table.select(passthrough_cols).take(top_matches.query)
        matches = matches.append_column(
            "neighbour", candidate_table["token"].take(top_matches.candidate)
        )
        return matches.append_column("score", pa.array(top_matches.score))

    def search_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_batches, candidate_table = [], None

        def iter_query_batches() -> Iterator[pa.RecordBatch]:
            for batch in tile:
                n_candidates = batch["_asks"].false_count
                if n_candidates:
                    candidate_batches.append(batch[:n_candidates])
                yield batch[n_candidates:]

        for query_table in coalesce_batches(
            filter(len, iter_query_batches()), SEARCHES_AT_ONCE
        ):
            if candidate_batches:
                candidate_table = pa.Table.from_batches(
                    candidate_batches
                ).combine_chunks()
                candidate_batches.clear()
            if candidate_table is not None:
                yield from score_batch(
                    query_table, candidate_table, to_matrix(candidate_table["vector"])
                ).to_batches()

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keyed_batches in groupby(
            _split_batches_by_key(batches, [*within, "_tile"]), itemgetter(0)
        ):
            yield from search_tile(batch for _, batch in keyed_batches)
            pa.default_memory_pool().release_unused()

    schema = queries.selectExpr(
        *passthrough_cols, "'' AS neighbour", "0D AS score"
    ).schema.toNullable()
    matches = _build_tiles(queries, candidates, keys, within).mapInArrow(
        search_tiles, schema
    )
    if exclude_self:
        matches = matches.filter("neighbour != token")
    ranked = top_n_per_group(
        matches, keys, [F.round("score", TIE_DECIMALS).desc(), "neighbour"], n
    )
    return ranked.select(*keys, "position", "neighbour", "score")


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split sorted batches at key boundaries, yielding (key values, batch slice) pairs."""
    for batch in filter(len, batches):
        run_ends = np.unique(
            np.concatenate([pc.run_end_encode(batch[key]).run_ends for key in keys])
        )
        for start, end in zip([0, *run_ends], run_ends):
            yield [batch[key][start].as_py() for key in keys], batch[start:end]


def _build_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Hash each side into blocks and replicate each row for every block of the other side.

    A tile pairs one query block with one candidate block. Its rows are contiguous: candidates
    first, sorted by `token`, then queries.
    """
    combined = queries.withColumns(
        {"_asks": F.lit(True), "_hash": F.xxhash64(*keys)}
    ).unionByName(
        candidates.selectExpr("*", "false AS _asks", "xxhash64(token) AS _hash"),
        allowMissingColumns=True,
    )
    target_tiles = 2 * queries.sparkSession.sparkContext.defaultParallelism
    balanced_block_rows = f"sqrt(double(searches) * candidates / {target_tiles})"
    block_rows = (
        f"least({MAX_BLOCK_ROWS}, greatest({MIN_BLOCK_ROWS}, {balanced_block_rows}))"
    )
    target_query_rows = f"double(searches) * candidates / {target_tiles} / {block_rows}"
    query_block_rows = f"least({QUERY_BLOCK_FACTOR} * {block_rows}, greatest({block_rows}, {target_query_rows}))"
    grid = (
        combined.groupBy(*within)
        .agg(
            F.expr("count_if(_asks) AS searches"),
            F.expr("count_if(NOT _asks) AS candidates"),
        )
        .selectExpr(
            *within,
            f"ceil(searches / {query_block_rows}) AS _height",
            f"ceil(candidates / {block_rows}) AS _width",
        )
    )
    if within:
        with_grid = join_dimension(
            combined, materialize_for_size_estimate(grid), within
        )
    else:
        with_grid = combined.withColumns(
            dict(zip(grid.columns, map(F.lit, grid.first())))
        )
    query_tile_id = "pmod(_hash, _height) * _width + _other"
    candidate_tile_id = "_other * _width + pmod(_hash, _width)"
    # Tiles are few and equally expensive, so assign them round-robin rather than by hash.
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    partition_id = F.pmod(
        F.hash(F.lit(0), *within) + F.col("_tile"), F.lit(n_partitions)
    ).cast("int")
    return (
        with_grid.filter("_height > 0 AND _width > 0")
        .selectExpr(
            "*", "explode(sequence(0, if(_asks, _width, _height) - 1)) AS _other"
        )
        .selectExpr("*", f"if(_asks, {query_tile_id}, {candidate_tile_id}) AS _tile")
        .drop("_hash", "_height", "_width", "_other")
        .withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
        .sortWithinPartitions(
            "_tile", *within, "_asks", F.expr("if(_asks, NULL, token)")
        )
    )


def build_neighbour_table(
    models: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_score: float | None = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each token's `n` nearest neighbours within its model, by cosine similarity."""
    unit_vectors = to_unit_vectors(models.select("lang", "token", "vector"))
    return nearest(
        unit_vectors, unit_vectors, ["lang", "token"], n, min_score, within=["lang"]
    )


def find_token_neighbours(
    tokens: DataFrame,
    models: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_score: float | None = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return `build_neighbour_table` rows for the given (`lang`, `token`) keys, which may repeat."""
    keys = ["lang", "token"]
    vectors = models.select(*keys, "vector")
    query_vectors = to_unit_vectors(
        vectors.join(tokens.select(*keys).distinct(), keys, "left_semi")
    )
    return nearest(
        query_vectors, to_unit_vectors(vectors), keys, n, min_score, within=["lang"]
    )


def search_by_token(
    queries: DataFrame,
    models: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_score: float | None = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find the neighbours of each query's `token` in its `lang` model, by cosine similarity.

    All columns of `queries` are preserved. Unknown tokens return no rows, and duplicate tokens are
    searched only once.
    """
    neighbours = find_token_neighbours(queries, models, n, min_score)
    return join_dimension(queries, neighbours, ["lang", "token"])


def search_by_vector(
    queries: DataFrame,
    model: DataFrame,
    dim: int,
    n: int = NUM_NEIGHBOURS,
    min_score: float | None = SIMILARITY_THRESHOLD,
    skip_first: bool = True,
) -> DataFrame:
    """Find the tokens whose unit vectors have the largest dot product with each query `vector`.

    Query vectors are not normalized, so scores may exceed 1. A vector that does not consist of
    `dim` finite values returns no rows. With `skip_first`, the top match is assumed to be the query
    token itself and is skipped. The remaining columns of `queries` form the query key.
    """
    n_skipped = int(skip_first)
    keys = [name for name in queries.columns if name != "vector"]
    valid_queries = queries.filter(is_valid_vector("vector", dim))
    unit_vectors = to_unit_vectors(model.select("token", "vector"))
    matches = nearest(valid_queries, unit_vectors, keys, n + n_skipped, min_score)
    return matches.withColumn("position", F.col("position") - n_skipped).filter(
        "position > 0"
    )
