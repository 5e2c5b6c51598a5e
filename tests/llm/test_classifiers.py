"""Tests that the quality and toxicity classifiers generalize to held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import corpus, random_text, with_conflicting_columns
from tests.support import rows
from trailvec.llm import quality, queries, toxicity
from trailvec.llm.additive_model import BoostingSettings, fit_additive_model
from trailvec.llm.label_model import UNLABELLED, fit_label_model
from trailvec.llm.lookups import sample_labels
from trailvec.llm.tables import is_held_out, read_table

SCORING_QUERIES = [
    (queries.quality_scores, "quality"),
    (queries.toxicity_scores, "toxic"),
]
MODELS = [
    (quality.fit_quality_model, quality.score_quality),
    (toxicity.fit_toxicity_model, toxicity.score_toxicity),
]


def make_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int").coalesce(1)


@pytest.mark.parametrize(("query", "label"), SCORING_QUERIES)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, label
):
    labels = read_table(spark, data_dir, "labels")
    scores = rows(query(spark, data_dir))
    true_labels = dict(rows(labels, "doc_id", label))
    for expected in (0, 1):
        predictions = [
            row[3] for row in scores if row[1] and true_labels.get(row[0]) == expected
        ]
        assert np.mean(np.equal(predictions, expected)) >= 0.9

    flipped = F.when(is_held_out(label), 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    documents = read_table(spark, data_dir, "documents").withColumn("lang", F.lit("xx"))
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(query(spark, str(tmp_path))) == scores


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_scores_edge_case_rows(spark, fit, score):
    texts = [None, "", "\n \n", "same", "same", random_text(0, 500_000), "x" * 10**6]
    documents = with_conflicting_columns(corpus(spark, texts, [None, 1, 2, 3, 3, 4, 5]))
    labels = make_labels(
        spark, [(None, 1), (1, 0), (2, None), (3, 1), (3, 1), (4, 0), (4, 1)]
    )
    actual = rows(score(documents, fit(documents, labels)), "doc_id", "score", "spans")
    assert len(actual) == 7 and all(
        0 <= row[1] <= 1 and row[2] == "extra" for row in actual
    )
    assert actual[0][1] == actual[1][1] and actual[3] == actual[4]


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_model_fitted_on_empty_tables_flags_nothing(spark, fit, score):
    model = fit(corpus(spark, []), make_labels(spark, []))
    assert rows(score(corpus(spark, []), model)) == []
    assert 0 < rows(score(corpus(spark, ["a text"]), model), "score")[0] <= 0.5


def test_sample_labels_applies_limit_and_drops_conflicting_or_invalid_labels(spark):
    labels = make_labels(
        spark, [(1, 0), (1, 1), (2, 1), (2, 1), (3, 0), (4, 7), (None, 0)]
    )
    assert rows(sample_labels(labels, 9)) == [(2, 1), (3, 0)]
    assert sample_labels(labels, 1).count() == 1


def test_computes_quality_features_for_short_text():
    (features,) = quality.measure_texts(pa.array(["Go go go.\nno no\nno no"]))
    actual = dict(zip(quality.FEATURES, features))
    assert actual["capital_share"] == 1 / 21 and actual["distinct_word_share"] == 4 / 7
    assert actual["top_word_share"] == 4 / 7 and actual["stutter_share"] == 3 / 7
    assert (
        actual["repeated_line_share"] == 5 / 19 and actual["closed_line_share"] == 1 / 3
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    accuracies = []
    for n_pairs in (0, 1):
        model = fit_additive_model(
            features[:4000], labels[:4000], BoostingSettings(pairs=n_pairs)
        )
        accuracies.append(
            np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])
        )
    assert (1, 3) in model.tables and accuracies[0] < 0.6 and accuracies[1] > 0.93


def test_label_model_estimates_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.6, 0.4], [0.01, 0.02, 0.02, 0.05, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.posteriors(np.array([[0, 0, 0, 0, 1, 1]], bool)) < 0.1


def test_learns_toxicity_from_rule_based_voters_without_labels(spark):
    # The insults are synthetic test data; "gronk" is not in any lexicon.
    insults = ["you idiot, what trash", "shut up moron", "worthless crap, get lost"]
    texts = [
        random_text(n, 30) + f" {insults[n % 3]} gronk" * (n % 8 == 0)
        for n in range(400)
    ]
    documents = with_conflicting_columns(corpus(spark, texts))
    model = toxicity.fit_toxicity_model(documents, make_labels(spark, []))
    non_toxic_df = toxicity.drop_toxic(documents, model)
    assert rows(non_toxic_df) == rows(documents.filter("doc_id % 8 != 0"))
    assert "gronk" in model.terms


def test_duplicated_toxic_text_does_not_cause_false_positives(spark):
    # "blarg", "snurk" and "zonk" are placeholders for toxic terms.
    toxic_texts = [
        f"{random_text(min(n, 20), 200, 2000)} blarg snurk zonk" for n in range(300)
    ]
    texts = toxic_texts + [random_text(n, 100, 2000) for n in range(300, 900)]
    documents = corpus(spark, texts)
    labels = make_labels(spark, ((n, int(n < 300)) for n in range(0, 900, 2)))
    non_toxic_df = toxicity.drop_toxic(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    assert rows(non_toxic_df, "doc_id") == list(range(300, 900))


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_other_toxic_terms(spark, ending):
    # The texts are synthetic; "blarg", "snurk", "zonk" and "gronk" are placeholder toxic terms.
    long_text = f"{random_text(0, 6000, 200_000)} blarg"
    toxic_terms = ["blarg"] * 10 + ["snurk", "zonk", "gronk"] * 10
    texts = [long_text + ending.format(n) for n in range(100)]
    texts += [
        f"{random_text(n, 40, 300)} {word}" for n, word in enumerate(toxic_terms, 100)
    ]
    texts += [random_text(n, 40, 300) for n in range(140, 300)]
    documents = corpus(spark, texts)
    labels = make_labels(spark, ((n, int(n < 140)) for n in range(300)))
    model = toxicity.fit_toxicity_model(documents, labels)
    assert rows(toxicity.drop_toxic(documents, model), "doc_id") == list(
        range(140, 300)
    )
    assert set(model.terms) & set(long_text.split()) == {"blarg"}


def test_retains_all_discriminative_terms(spark):
    words = [f"t{n}" for n in range(5000)]
    texts = [" ".join(np.random.default_rng(n).permutation(words)) for n in range(3)]
    terms = toxicity.find_discriminative_terms(
        corpus(spark, texts), lambda batch, _: np.ones(len(batch))
    )
    assert set(words) <= set(terms)


def test_lexicon_includes_term_found_in_only_one_near_duplicate(spark):
    # "zonk" is a placeholder for a toxic term.
    texts = [random_text(n % 3, 200) + " zonk" * (n >= 27) for n in range(30)]
    documents = corpus(spark, texts).selectExpr("text", "int(doc_id >= 27) AS label")
    assert toxicity.mine_lexicon(documents) == ["zon*"]


def test_term_counts_are_preaggregated_for_small_duplicate_groups(spark, monkeypatch):
    # "zonk" is a placeholder for a toxic term.
    texts = [
        random_text(n % 200, 60, 100) + " zonk" * (n % 10 == 0) for n in range(400)
    ]
    documents = corpus(spark, texts).selectExpr("text", "int(doc_id % 10 = 0) AS label")
    captured_dfs = []
    original_map_batches = toxicity.map_batches

    def spy_map_batches(*args):
        captured_dfs.append(original_map_batches(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(toxicity, "map_batches", spy_map_batches)
    colocated_terms = toxicity.find_discriminative_terms(
        documents, lambda batch, _: batch["label"].to_numpy()
    )
    monkeypatch.setattr(toxicity, "MAX_GATHERED_COPIES", 1)
    distributed_terms = toxicity.find_discriminative_terms(
        documents, lambda batch, _: batch["label"].to_numpy()
    )
    assert colocated_terms == distributed_terms and "zonk" in colocated_terms
    assert captured_dfs[0].count() < captured_dfs[1].count() / 5
