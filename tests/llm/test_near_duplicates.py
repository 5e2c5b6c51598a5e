"""Tests near-duplicate clustering against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.llm.support import read_column, corpus, random_text, with_conflicting_columns
from tests.support import rows
from trailvec.llm import components, near_duplicates, prob_minhash, queries
from trailvec.llm.components import find_connected_components
from trailvec.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def plain_shingles(text):
    words = (text or "").lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    return sum(
        1
        / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys())
        for i in x.keys() & y.keys()
    )


def reference_clusters(texts):
    shingles = list(map(plain_shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if reference_similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
    ]
    clusters = brute_force.components(range(len(texts)), edges)
    return [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]


def apply_random_edits(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@settings(max_examples=200, deadline=None)
@given(st.tuples(*[st.lists(st.sampled_from("aAb"), max_size=40).map(" ".join)] * 2))
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    shingles = prob_minhash.weighted_shingles(pa.array(texts), 5)
    similarity = prob_minhash.probability_jaccard(shingles, 0, 1)
    assert similarity == pytest.approx(
        reference_similarity(*map(plain_shingles, texts))
    )
    assert (
        prob_minhash.similarity_upper_bounds(shingles, 0, np.array([1]))
        >= similarity - 1e-12
    )


def test_minhash_collision_rate_approximates_weighted_similarity():
    texts = [
        f"{random_text(0, 12)} {'echo ' * 300}",
        f"{random_text(1, 12)} {'echo ' * 900}",
        "short",
    ]
    shingles = prob_minhash.weighted_shingles(pa.array(texts), 5)
    sig_a, sig_b, sig_short = prob_minhash.signatures(shingles, 8192)
    expected = reference_similarity(*map(plain_shingles, texts[:2]))
    assert (
        np.mean(sig_a == sig_b) == pytest.approx(expected, abs=0.02) and expected > 0.2
    )
    assert set(sig_short) == set(shingles.of(2)[0])
    unbatched = prob_minhash.signatures(
        prob_minhash.weighted_shingles(pa.array(texts[:1]), 5), 8192
    )
    assert (unbatched == sig_a).all()


def test_clusters_match_reference_on_sample_corpus(spark, small_data_dir):
    expected = reference_clusters(read_column(small_data_dir, "documents", "text"))
    assert rows(queries.duplicate_classes(spark, small_data_dir)) == expected


def test_transitive_dense_and_shared_prefix_clusters_with_small_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    chain = [random_text(0, 60)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step))
    dense_cluster = [apply_random_edits(random_text(1, 70), seed) for seed in range(40)]
    shared_prefix = [
        f"{random_text(2, 60)} {random_text(seed, 4 + seed % 12)}"
        for seed in range(100, 140)
    ]
    at_threshold = [random_text(3, 44), f"{random_text(3, 44)} {random_text(4, 10)}"]
    below_threshold = [random_text(5, 44), f"{random_text(5, 44)} {random_text(6, 11)}"]
    texts = chain + dense_cluster + shared_prefix + at_threshold + below_threshold
    random.Random(0).shuffle(texts)
    assert rows(cluster_near_duplicates(corpus(spark, texts))) == reference_clusters(
        texts
    )


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    long_text = random_text(0, 200_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one",
        "two",
        long_text,
        apply_random_edits(long_text, 0),
        "no id",
    ]
    documents = with_conflicting_columns(
        corpus(spark, texts, [1, 2, None, 4, 4, 4, 4, 8, 7, None])
    )
    actual = rows(cluster_near_duplicates(documents))
    assert actual[:4] == [(None, None, 1), (None, 1, 3), (1, 1, 3), (2, 1, 3)]
    assert actual[4:] == [(4, 4, 1), *[(4, 4, 3)] * 3, (7, 7, 2), (8, 7, 2)]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows(deduplicated_df, "doc_id", "label") == [
        (doc_id, "extra") for doc_id in (None, 1, 4, 4, 7)
    ]


def test_handles_empty_corpus(spark):
    assert rows(drop_near_duplicates(corpus(spark, []))) == []


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_of_long_chain_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    labels = dict(
        rows(find_connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    assert labels == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
