"""Tests for PCA, alignment, clustering, connected components and 2D layouts of embeddings."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from tests import brute_force
from tests.support import rows, run_sql
from trailvec.operators import clustering, comparison, layout
from trailvec.operators.graphs import connected_components
from trailvec.queries import vectors, vectors_sql
from trailvec.sources.scratch import materialize


def collect_by_token(df, tokens):
    results = df.collect()
    assert sorted(row.token for row in results) == sorted(tokens)
    rows_by_token = {row.token: row for row in results}
    return [rows_by_token[token] for token in tokens]


def reference_pca(embeddings, k):
    unit_vectors = brute_force.l2_normalize_rows(embeddings)
    centred = unit_vectors - unit_vectors.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:k]
    return centred @ np.array([axis * np.sign(max(axis, key=abs)) for axis in axes]).T


def test_pca_matches_svd(spark, any_data_dir):
    tokens, embeddings = brute_force.load_stored_model(any_data_dir, "all")
    results = collect_by_token(vectors.reduce_pca(spark, any_data_dir), tokens)
    assert np.allclose(
        [row.coords for row in results], reference_pca(embeddings, 20), atol=1e-9
    )


def test_linear_layout_matches_first_two_principal_components(spark, any_data_dir):
    tokens, embeddings = brute_force.load_stored_model(any_data_dir, "en")
    results = collect_by_token(vectors.layout_2d(spark, any_data_dir), tokens)
    assert np.allclose(
        [(row.x, row.y) for row in results], reference_pca(embeddings, 2), atol=1e-9
    )
    assert [row.label for row in results] == [
        token.replace("_", " ") for token in tokens
    ]


def test_alignment_matches_orthogonal_procrustes(spark, any_data_dir):
    loaded = run_sql(
        any_data_dir,
        f"""SELECT token, vector FROM ({vectors_sql.LOADED_VECTORS_SQL})
            WHERE lang = 'all' AND len(vector) = 50 ORDER BY file_name, rank""",
    )
    previous = dict(zip(*loaded.to_pydict().values()))
    current = dict(zip(*brute_force.load_stored_model(any_data_dir, "all")))
    tokens = [
        token
        for token in previous
        if any(previous[token]) and any(current.get(token, []))
    ]
    old, new = (
        brute_force.l2_normalize_rows(map(model.get, tokens))
        for model in (previous, current)
    )
    u, _, vh = np.linalg.svd(old.T @ new)
    results = collect_by_token(
        vectors.align_release_vectors(spark, any_data_dir), tokens
    )
    assert np.allclose(
        [row.agreement for row in results], (old @ u @ vh * new).sum(axis=1)
    )


def test_alignment_corrects_reflection_including_removed_tokens(spark):
    schema = "token string, vector array<double>"
    previous = [
        ("a", [0.0, 1.0]),
        ("b", [2.0, 0.0]),
        ("gone", [3.0, 4.0]),
        ("zero", [0.0, 0.0]),
    ]
    current = spark.createDataFrame([("a", [5.0, 0.0]), ("b", [0.0, 1.0])], schema)
    aligned = rows(
        comparison.align_model(spark.createDataFrame(previous, schema), current)
    )
    assert aligned == [
        (token, pytest.approx(vector[::-1])) for token, vector in previous
    ]


def test_topic_clusters_converge(spark, any_data_dir):
    tokens, embeddings = brute_force.load_stored_model(any_data_dir, "all")
    nonzero = embeddings.any(axis=1)
    unit_vectors = brute_force.l2_normalize_rows(embeddings[nonzero])
    results = collect_by_token(
        vectors.topic_clusters(spark, any_data_dir), np.array(tokens)[nonzero]
    )
    labels = np.array([row.cluster for row in results])
    assert set(labels) == set(range(20))
    centroids = np.array(
        [unit_vectors[labels == label].mean(axis=0) for label in range(20)]
    )
    distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        [row.distance for row in results],
        distances[np.arange(len(unit_vectors)), labels],
    )
    assert [row.cluster_size for row in results] == list(np.bincount(labels)[labels])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert len(set(zip(map(tuple, unit_vectors), labels))) == len(
        set(map(tuple, unit_vectors))
    )


def test_no_empty_clusters_after_degenerate_initialization(
    spark, awkward_data_dir, monkeypatch
):
    monkeypatch.setattr(clustering, "fit_centres", lambda *_, **__: np.zeros((3, 50)))
    clusters = rows(vectors.topic_clusters(spark, awkward_data_dir), "cluster")
    assert set(clusters) == set(range(20))


def test_similarity_components_match_mutual_knn_components(spark, any_data_dir):
    tokens, embeddings = brute_force.load_stored_model(any_data_dir, "all")
    unit_vectors = brute_force.l2_normalize_rows(embeddings)
    knn = [
        brute_force.top_n_indices(unit_vectors @ vector, 10, 0.7, i)
        for i, vector in enumerate(unit_vectors)
    ]
    edges = [
        (tokens[i], tokens[j])
        for i, neighbours in enumerate(knn)
        for j in neighbours
        if i in knn[j]
    ]
    components = brute_force.components(tokens, edges)
    assert rows(vectors.similarity_components(spark, any_data_dir)) == sorted(
        (token, min(component), len(component))
        for token, component in components.items()
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [f"chain{i}" for i in random.Random(0).sample(range(600), 600)]
    star = [("hub", f"ray{i}") for i in range(300)]
    edges = [*zip(chain, chain[1:]), *star, ("x", "y")]
    labels = dict(
        rows(connected_components(spark.createDataFrame(edges, ["node", "other"])))
    )
    assert sorted(Counter(labels.values()).values()) == [2, 301, 600]
    assert all(labels[src] == labels[dst] for src, dst in edges)


def neighbour_preservation(embeddings, points):
    """Return the mean overlap of each token's top-10 neighbours in embedding and layout space."""
    unit_vectors = brute_force.l2_normalize_rows(embeddings)
    preserved = []
    for i, (vector, point) in enumerate(zip(unit_vectors, points)):
        layout_knn = brute_force.top_n_indices(
            -np.linalg.norm(points - point, axis=1), 10, without=i
        )
        preserved += [
            j in layout_knn
            for j in brute_force.top_n_indices(unit_vectors @ vector, 10, without=i)
        ]
    return np.mean(preserved)


def test_neighbour_map_preserves_more_neighbours_than_pca(spark, data_dir):
    tokens, embeddings = brute_force.load_stored_model(data_dir, "all")
    results = collect_by_token(vectors.neighbour_map_2d(spark, data_dir), tokens)
    preservation = neighbour_preservation(
        embeddings, np.array([(row.x, row.y) for row in results])
    )
    assert preservation > 0.65
    assert preservation > 2 * neighbour_preservation(
        embeddings, reference_pca(embeddings, 2)
    )


def test_title_map_preserves_neighbours_of_pca_reduced_model(spark, data_dir):
    tokens, embeddings = brute_force.load_stored_model(data_dir, "en")
    results = collect_by_token(vectors.title_map_2d(spark, data_dir), tokens)
    assert [row.label for row in results] == [
        token.replace("_", " ") for token in tokens
    ]
    points = np.array([(row.x, row.y) for row in results])
    assert neighbour_preservation(reference_pca(embeddings, 20), points) > 0.65


def test_large_layout_preserves_neighbours(spark):
    rng = np.random.default_rng(0)
    embeddings = np.repeat(rng.normal(size=(600, 12)), 15, axis=0)
    embeddings += rng.normal(0, 0.1, embeddings.shape)
    tokens = [f"Q{i}" for i in range(len(embeddings))]
    model = pa.table({"token": tokens, "rank": range(9000), "vector": [*embeddings]})
    results = collect_by_token(
        layout.compute_neighbour_layout(materialize(spark.createDataFrame(model))),
        tokens,
    )
    points = np.array([(row.x, row.y) for row in results])
    same_cluster_rates = []
    for i in range(0, len(points), 7):
        nearest = np.argsort(np.linalg.norm(points - points[i], axis=1))[1:11]
        same_cluster_rates.append(np.mean(nearest // 15 == i // 15))
    assert np.mean(same_cluster_rates) > 0.65


def nearest_neighbour_indices(points, n):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")[:, :n]


def test_computes_separate_layout_per_published_model(spark, any_data_dir):
    ordered_sql = f"FROM ({vectors_sql.LOADED_VECTORS_SQL}) ORDER BY ALL"
    loaded = run_sql(any_data_dir, ordered_sql).to_pylist()
    results = rows(vectors.map_vector_files(spark, any_data_dir))
    assert [row[:5] for row in results] == [
        (row["file_name"], row["rank"], row["lang"], len(row["vector"]), row["token"])
        for row in loaded
    ]
    for model_key in {row[2:4] for row in results}:
        indices = [i for i, row in enumerate(results) if row[2:4] == model_key]
        unit_vectors = np.array([loaded[i]["vector"] for i in indices])
        reduced, outputs = reference_pca(unit_vectors, 10), np.array(
            [results[i][5:] for i in indices]
        )
        assert np.allclose(
            outputs[:, 0], reduced.var(axis=0).sum() / unit_vectors.var(axis=0).sum()
        )
        layout_knn = nearest_neighbour_indices(
            outputs[:, 1:], max(20, len(indices) // 50)
        )
        preserved = [
            np.isin(*pair)
            for pair in zip(nearest_neighbour_indices(reduced, 10), layout_knn)
        ]
        assert np.isfinite(outputs).all() and np.mean(preserved) >= 0.6


def test_layout_is_independent_of_partitioning(spark, small_data_dir, configure):
    model = vectors.read_item_model(spark, small_data_dir)
    expected = rows(
        layout.compute_component_layout(model, 5, sweeps=2), "token", "x", "y"
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        rows(
            layout.compute_component_layout(model.repartition(3), 5, sweeps=2),
            "token",
            "x",
            "y",
        )
        == expected
    )


def capture_hub_sweep(spark, monkeypatch, n_regions):
    """Return the cogrouped data and UDF for one epoch over 100 points linked from every region."""
    state = spark.range(100).selectExpr(
        "string(id) AS token",
        "id AS rank",
        f"int(id % {n_regions}) AS region",
        *("0D AS x", "0D AS y"),
        f"sequence(0, {n_regions - 1}) AS tasks",
    )
    edges = state.selectExpr("explode(tasks) AS task", "token AS neighbour")
    edges = edges.selectExpr("task", "string(task) AS token", "neighbour")
    with monkeypatch.context() as patch:
        patch.setattr(
            PandasCogroupedOps,
            "applyInArrow",
            lambda cogrouped, func, _: (cogrouped, func),
        )
        return layout._run_epoch(state, edges, n_regions, 1.0, np.ones(1), [0, 0])


def test_task_lists_are_not_replicated_across_regions(spark, monkeypatch):
    def count_points_and_tasks(points, _):
        task_ids = points["tasks"].combine_chunks().flatten()
        return pa.table({"points": [len(points)], "listed": [len(task_ids)]})

    cogrouped, _ = capture_hub_sweep(spark, monkeypatch, 20)
    assert (
        rows(
            cogrouped.applyInArrow(
                count_points_and_tasks, "points bigint, listed bigint"
            )
        )
        == [(100, 5 * 20)] * 20
    )


def test_region_update_is_order_independent_and_avoids_table_copies(spark, monkeypatch):
    rng = np.random.default_rng(0)
    ids = np.arange(20_000)
    tokens = pa.array([f"{i} of a file with a rather long name.txt" for i in ids])
    x, y = rng.normal(size=(2, len(ids)))
    assignments = {"region": ids // 2000, "repels": ids % 10, "task": ids * 0}
    points = pa.table({"token": tokens, "x": x, "y": y, **assignments})
    endpoints = [tokens.take(ids // 10), tokens.take(rng.choice(ids, len(ids)))]
    edges = pa.table(endpoints, ["token", "neighbour"])
    shuffled = [
        pa.Table.from_batches(table.take(rng.permutation(ids)).to_batches(3000))
        for table in (points, edges)
    ]
    _, update_region = capture_hub_sweep(spark, monkeypatch, 10)
    allocated_bytes = []
    original_pull = layout._pull
    baseline_bytes = pa.total_allocated_bytes()

    def instrumented_pull(*args):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return original_pull(*args)

    monkeypatch.setattr(layout, "_pull", instrumented_pull)
    assert update_region(*shuffled) == update_region(points, edges)
    assert max(allocated_bytes) < (points.nbytes + edges.nbytes) / 4


def test_identical_vectors_map_to_origin_with_null_explained_variance(spark):
    model = spark.range(3).selectExpr(
        "string(id) token", "id rank", "array(0.1D, 0.7D) vector"
    )
    layout_df = layout.compute_component_layout(model, sweeps=1)
    assert rows(layout_df, "x", "y", "kept_variance") == [(0, 0, None)] * 3


@pytest.mark.parametrize(
    ("query", "lang"), [(vectors.neighbour_map_2d, "all"), (vectors.title_map_2d, "en")]
)
def test_layouts_handle_duplicate_and_zero_vectors(
    spark, awkward_data_dir, as_if_large, query, lang
):
    tokens, _ = brute_force.load_stored_model(awkward_data_dir, lang)
    results = collect_by_token(query(spark, awkward_data_dir), tokens)
    assert np.isfinite([(row.x, row.y) for row in results]).all()


@pytest.mark.parametrize(
    "query",
    [
        vectors.reduce_pca,
        vectors.layout_2d,
        vectors.align_release_vectors,
        vectors.topic_clusters,
        vectors.similarity_components,
        vectors.neighbour_map_2d,
        vectors.title_map_2d,
        vectors.map_vector_files,
    ],
)
def test_empty_model_produces_no_rows(spark, empty_data_dir, query):
    assert rows(query(spark, empty_data_dir)) == []
