"""Tests for the recall and exact re-ranking of LSH nearest-neighbour search."""

import math

import numpy as np
import pytest

from tests.llm.support import read_column, with_conflicting_columns
from tests.support import rows
from trailvec.llm import neighbours, queries
from trailvec.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from trailvec.llm.neighbours import SearchSettings, nearest_neighbours


def embeddings(spark, pairs):
    return spark.createDataFrame(
        list(pairs), "vec_id long, embedding array<double>"
    ).coalesce(2)


def recall(results, points, query_ids):
    """Validate the ranks, distances and ordering of the results, and return recall@10."""
    hits = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and len(set(ids)) == 10
        assert scores == pytest.approx(distances[list(ids)], abs=1e-12)
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        hits += [
            true_id in ids for true_id in np.argsort(distances, kind="stable")[:10]
        ]
    return np.mean(hits)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    tables = CrossPolytopeTables(np.zeros(5), n_tables=2, bits=6)
    points = np.random.default_rng(0).normal(size=(20, 5))
    probes = tables.probes(points, 64)
    assert (probes[:, ::64] == tables.buckets(3 * points)).all()
    assert (np.sort(probes) == np.arange(128)).all()
    assert (tables.probes(points, 9)[:, :9] == probes[:, :9]).all()


def test_recall_on_sample_embeddings(spark, data_dir):
    points = np.array(read_column(data_dir, "embeddings", "embedding"))
    results = rows(queries.embedding_neighbours(spark, data_dir))
    assert recall(results, points, range(0, len(points), 100)) >= 0.9


def test_recall_with_skew_duplicates_outliers_and_varying_norms(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 50)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 4000)
    rng = np.random.default_rng(0)
    points = 5 + rng.normal(size=(3000, 20)) * rng.lognormal(0, 0.3, (3000, 1))
    points[:1000] = points[0] + rng.normal(0, 0.01, (1000, 20))
    points[1000:1300] = points[1000]
    points[2990] = -1000
    df = embeddings(spark, enumerate(points.tolist()))
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), SearchSettings(sample_rows=100)
    )
    assert recall(rows(result_df), points, range(0, 3000, 10)) >= 0.93


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid = [
        (0, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        (5, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (9, [-1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    df = embeddings(spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 0.0])])
    df = with_conflicting_columns(df)
    results = rows(nearest_neighbours(df, df.filter("vec_id NOT BETWEEN 1 AND 9")))
    assert results == [(0, 1, 3, math.sqrt(2)), (0, 2, 5, math.sqrt(2)), (0, 3, 9, 2.0)]


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    single_df = embeddings(spark, [(0, [1.0])])
    empty_df = embeddings(spark, [])
    for df, query_df in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ):
        assert rows(nearest_neighbours(df, query_df)) == []
