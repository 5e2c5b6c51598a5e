"""Exact search matches brute force, and approximate search achieves high recall."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import assert_same_rows, rows, run_sql
from trailvec.functions import scoring
from trailvec.functions.scoring import top_matches_in_groups, top_matches
from trailvec.operators import index, neighbours
from trailvec.operators.recommendations import find_similar_titles
from trailvec.queries import vectors, vectors_sql
from trailvec.queries.current import read_item_model
from trailvec.sources.files import IncompleteOutput
from trailvec.sources.index_files import read_index

COMPASS_VECTORS = {
    "A": (2, 0),
    "B": (4, 3),
    "C": (3, 4),
    "D": (0, 5),
    "E": (-1, 0),
    "Z": (0, 0),
}


@pytest.fixture
def compass(spark):
    model = [
        ("all", token, list(map(float, vector)))
        for token, vector in COMPASS_VECTORS.items()
    ]
    return spark.createDataFrame(
        model, "lang string, token string, vector array<double>"
    )


def collect_ranking(matches):
    ranked_rows = rows(matches, "position", "neighbour", "score")
    return [(neighbour, round(score, 6)) for _, neighbour, score in ranked_rows]


@pytest.mark.parametrize(
    ("token", "min_score", "expected"),
    [
        ("B", 0.5, [("C", 0.96), ("A", 0.8), ("D", 0.6)]),
        ("A", 0.0, [("B", 0.8), ("C", 0.6)]),
        ("Z", None, [(token, 0.0) for token in "ABCDE"]),
        ("unknown", 0.5, []),
    ],
)
def test_search_by_token(spark, compass, token, min_score, expected):
    queries = spark.createDataFrame([("all", token)], ["lang", "token"])
    assert (
        collect_ranking(
            neighbours.search_by_token(queries, compass, min_score=min_score)
        )
        == expected
    )


def test_search_by_vector_does_not_normalize_query_and_skips_top_match(spark, compass):
    queries = spark.createDataFrame(
        [(1, [0.0, 2.0])], "search int, vector array<double>"
    )
    assert collect_ranking(neighbours.search_by_vector(queries, compass, 2)) == [
        ("C", 1.6),
        ("B", 1.2),
    ]
    with_top_match = neighbours.search_by_vector(queries, compass, 2, skip_first=False)
    assert collect_ranking(with_top_match) == [("D", 2.0), ("C", 1.6), ("B", 1.2)]


def test_top_n_limit_is_applied_before_title_join(spark, compass):
    sitelinks = spark.createDataFrame(
        [("A", "en", "a_a"), ("C", "en", "c")], ["id", "lang", "title"]
    )
    queries = spark.createDataFrame([(1, "en", "a a")], ["lookup_id", "lang", "title"])
    assert rows(find_similar_titles(queries, sitelinks, compass, 1, 0.5)) == []
    assert rows(
        find_similar_titles(queries, sitelinks, compass, 2, 0.5), "position", "title"
    ) == [(2, "c")]


@settings(max_examples=150, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    size=st.integers(1, 900),
    distinct=st.sampled_from([1, 3, 900]),
    n=st.integers(1, 12),
    floor=st.sampled_from([-np.inf, 0.0, 0.5]),
    scale=st.sampled_from([0.0, 1e-12, 1.0, 1e3]),
)
def test_single_tile_matches_brute_force(seed, size, distinct, n, floor, scale):
    rng = np.random.default_rng(seed)
    pool = np.vstack(
        [brute_force.l2_normalize_rows(rng.normal(size=(distinct, 6))), np.zeros(6)]
    )
    candidates = rng.choice(pool, size)
    queries = scale * rng.normal(size=(5, 6))
    matches = top_matches(queries, candidates, n, floor)
    for query_idx, query in enumerate(queries):
        expected = brute_force.top_n_indices((candidates * query).sum(axis=1), n, floor)
        assert list(matches.candidate[matches.query == query_idx]) == expected


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (vectors.neighbour_table, vectors_sql.NEIGHBOUR_TABLE_SQL),
        (vectors.similar_to_vectors, vectors_sql.SIMILAR_TO_VECTORS_SQL),
        (vectors.translation_suggestions, vectors_sql.TRANSLATION_SUGGESTIONS_SQL),
    ],
    ids=["tokens", "vectors", "restricted"],
)
def test_results_are_independent_of_block_size(
    spark, awkward_data_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 7)
    assert_same_rows(
        query(spark, awkward_data_dir).toArrow(), run_sql(awkward_data_dir, sql)
    )


def recall(matches, queries, data_dir):
    """Validate the ranks and scores of approximate matches, and return recall@10."""
    tokens, embeddings = brute_force.load_stored_model(data_dir, "all")
    unit_vectors = brute_force.l2_normalize_rows(embeddings)
    token_to_idx = {token: idx for idx, token in enumerate(tokens)}
    rankings = defaultdict(list)
    for query_id, neighbour, position, score in sorted(matches, key=lambda row: row[2]):
        assert position == len(rankings[query_id]) + 1 <= 10 and neighbour != query_id
        assert (
            score
            == pytest.approx(queries[query_id] @ unit_vectors[token_to_idx[neighbour]])
            and score > 0.5
        )
        rankings[query_id].append((-round(score, 9), token_to_idx[neighbour]))
    hits = []
    for query_id, vector in queries.items():
        assert rankings[query_id] == sorted(set(rankings[query_id]))
        ground_truth = brute_force.top_n_indices(
            unit_vectors @ vector, 10, 0.5, token_to_idx.get(query_id)
        )
        hits += [
            idx in [match_idx for _, match_idx in rankings[query_id]]
            for idx in ground_truth
        ]
    return np.mean(hits)


def test_approximate_neighbours_meet_recall_target_across_shards(
    spark, any_data_dir, monkeypatch
):
    tokens, embeddings = brute_force.load_stored_model(any_data_dir, "all")
    monkeypatch.setattr(index, "MAX_BLOCK_ROWS", len(tokens) // 4)
    matches = rows(vectors.approx_neighbour_table(spark, any_data_dir))
    assert (
        recall(
            matches,
            dict(zip(tokens, brute_force.l2_normalize_rows(embeddings))),
            any_data_dir,
        )
        >= 0.95
    )


def test_stored_index_search_meets_recall_target(spark, any_data_dir):
    valid_lookups = run_sql(
        any_data_dir,
        """SELECT lookup_id, vector FROM lookups
           WHERE len(vector) = 50 AND len(list_filter(vector, lambda x: isfinite(x))) = 50""",
    ).to_pydict()
    queries = dict(
        zip(
            valid_lookups["lookup_id"],
            brute_force.l2_normalize_rows(valid_lookups["vector"]),
        )
    )
    matches = rows(vectors.indexed_vector_search(spark, any_data_dir))
    assert recall(matches, queries, any_data_dir) >= 0.95


def test_queries_between_clusters_probe_more_cells_without_full_scan(
    spark, large_data_dir
):
    unit_vectors = brute_force.l2_normalize_rows(
        brute_force.load_stored_model(large_data_dir, "all")[1]
    )
    vector_index = index.build_index(read_item_model(spark, large_data_dir))
    probe_fractions = []
    for n_items in (1, 2, 3):
        sampled_vectors = np.random.default_rng(n_items).choice(
            unit_vectors[unit_vectors.any(axis=1)], (600, n_items)
        )
        query_vectors = brute_force.l2_normalize_rows(sampled_vectors.sum(axis=1))
        queries = spark.createDataFrame(
            enumerate(query_vectors.tolist()), ["search", "vector"]
        )
        matches = index.search_index(vector_index, queries, ["search"])
        match_rows = rows(matches, "search", "neighbour", "position", "score")
        assert (
            recall(match_rows, dict(enumerate(query_vectors)), large_data_dir) >= 0.95
        )
        margin = index.estimate_probe_margin(
            vector_index, queries, ["search"], 10, 0.5, index.DEFAULT_RECALL
        )
        scores = query_vectors @ vector_index.centres.T
        probe_fractions.append(
            np.mean(scores >= scores.max(axis=1, keepdims=True) - margin)
        )
    assert probe_fractions[0] < probe_fractions[2] < 0.5


def test_missing_index_raises_error(spark, tmp_path):
    with pytest.raises(IncompleteOutput, match="build the index first"):
        read_index(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query", [vectors.approx_neighbour_table, vectors.indexed_vector_search]
)
def test_empty_model_returns_no_matches(spark, empty_data_dir, query):
    assert rows(query(spark, empty_data_dir)) == []


def test_tile_with_tied_scores_uses_bounded_memory():
    candidates = np.tile(np.eye(8)[0], (neighbours.MAX_BLOCK_ROWS, 1))
    tracemalloc.start()
    matches = top_matches(candidates[:200], candidates, 10, 0.5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(matches.candidate) == list(range(10)) * 200 and peak_bytes < 50 << 20


def test_results_are_independent_of_query_batch_size(
    spark, awkward_data_dir, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    monkeypatch.setattr(neighbours, "SEARCHES_AT_ONCE", 8)
    matches = vectors.neighbour_table(spark, awkward_data_dir).toArrow()
    assert_same_rows(
        matches, run_sql(awkward_data_dir, vectors_sql.NEIGHBOUR_TABLE_SQL)
    )


@pytest.mark.parametrize("distinct", [7, 3000])
def test_probing_many_cells_keeps_only_top_matches_in_memory(distinct):
    rng = np.random.default_rng(0)
    candidates = rng.choice(
        brute_force.l2_normalize_rows(rng.normal(size=(distinct, 6))), 3000
    )
    queries = rng.normal(size=(1000, 6))
    cell_assignments = rng.integers(150, size=3000)
    cells = (
        (np.arange(1000), np.flatnonzero(cell_assignments == cell))
        for cell in range(150)
    )
    tracemalloc.start()
    matches = top_matches_in_groups(queries, candidates, cells, 10, -np.inf)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 10 << 20
    for query_idx, query in enumerate(queries[:100]):
        expected = brute_force.top_n_indices(
            (candidates * query).sum(axis=1), 10, -np.inf
        )
        assert list(matches.candidate[matches.query == query_idx]) == expected


def test_large_block_is_screened_in_aligned_batches_and_matches_brute_force(
    monkeypatch,
):
    batch_sizes, original_screen = [], scoring._screen

    def screen_spy(directions, *args):
        batch_sizes.append(len(directions))
        return original_screen(directions, *args)

    monkeypatch.setattr(scoring, "_screen", screen_spy)
    candidates = brute_force.l2_normalize_rows(
        np.random.default_rng(0).normal(size=(60_001, 6))
    )
    matches = top_matches(candidates[-640:], candidates, 11, -np.inf)
    assert len(batch_sizes) > 1 and all(size % 64 == 0 for size in batch_sizes)
    for query_idx in range(0, 640, 71):
        expected = brute_force.top_n_indices(
            candidates @ candidates[query_idx - 640], 11, -np.inf
        )
        assert list(matches.candidate[matches.query == query_idx]) == expected
