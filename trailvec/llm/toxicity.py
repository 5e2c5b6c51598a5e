"""Text toxicity scoring, trained with weak supervision.

1. Mine a lexicon from any available labels to supplement the built-in voters (labelling functions).
2. Apply every voter to every document and fit a label model to the vote pattern counts.
3. Train a linear classifier on term and vote features, using the label model's posteriors.

Tasks reduce texts to counts, signatures or a few feature indices. The only texts shuffled are
training texts in small duplicate groups, which is far cheaper than shuffling one row per term.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.matrices import to_lists
from trailvec.llm.additive_model import sigmoid
from trailvec.llm.batches import (
    Words,
    combine_hashes,
    map_batches,
    map_texts,
    sizes_to_offsets,
    extract_normalized_words,
    slice_text_batches,
    text_or_empty,
)
from trailvec.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from trailvec.llm.lookups import sample_labels, text_digest
from trailvec.llm.near_duplicates import DedupSettings
from trailvec.llm.prob_minhash import signatures, weighted_shingles
from trailvec.llm.voters import STEM_LENGTHS, TermMatcher, Voters

MAX_TRAINING_ROWS = 100_000
MAX_SCORE = 0.5

# A term is discriminative if the Wilson lower bound on its precision reaches MIN_PRECISION.
WILSON_Z = 2.0
MIN_PRECISION = 0.4
CANDIDATE_TERMS_PER_TEXT = 3

# Duplicate groups up to this size are shuffled to one partition. Larger ones are counted in place.
MAX_GATHERED_COPIES = 256

L2_PENALTY = 0.1
TRAINING_STEPS = 300


class ToxicityModel(NamedTuple):
    """A linear classifier and its label model. `weights` covers the voters, then `terms`."""

    voters: Voters
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on the `text` of all documents, using `label` (1 for toxic) where available.

    Uses at most `max_rows` labels, selected by `sample_labels`, and fits the classifier on at most
    `max_rows` documents. `labels` may be empty. With no documents, the model scores all texts low.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    sampled_labels = sample_labels(labels, max_rows)
    voters = Voters(mine_lexicon(texts.join(sampled_labels, "doc_id")))
    label_model, n_rows = _fit_label_model_from_texts(
        texts.join(sampled_labels, "doc_id", "left"), voters
    )

    def compute_posteriors(batch: pa.RecordBatch, words: Words) -> np.ndarray:
        return label_model.posteriors(voters.votes(batch["text"], words))

    sample = texts.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_rows + 1)) <= max_rows
    )
    terms = find_discriminative_terms(sample, compute_posteriors)
    features = map_texts(lambda: _make_feature_kernel(voters, terms), "array<int>")
    examples = (
        sample.select(features.alias("features"))
        .groupBy("features")
        .count()
        .orderBy(F.desc("count"), "features")
        .limit(max_rows)
        .toArrow()
    )
    row_ids, feature_ids = _to_coo_indices(examples["features"].combine_chunks())
    votes = np.zeros((len(examples), len(voters.names)), bool)
    is_vote = feature_ids < len(voters.names)
    votes[row_ids[is_vote], feature_ids[is_vote]] = True
    targets = label_model.posteriors(votes)
    counts = examples["count"].to_numpy()
    weights = fit_logistic(
        row_ids, feature_ids, targets, counts, len(voters.names) + len(terms)
    )
    return ToxicityModel(voters, label_model, terms, weights[:-1], float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that `text` as a whole is toxic.

    Null and empty texts score the same as any text with no known terms. Rows are scored
    independently, so duplicates are preserved. An existing `score` column is overwritten; other
    columns are kept.
    """

    def make_scorer() -> Callable[[pa.Array], pa.Array]:
        extract_features = _make_feature_kernel(model.voters, model.terms)

        def score(texts: pa.Array) -> pa.Array:
            row_ids, feature_ids = _to_coo_indices(extract_features(texts))
            weight_sums = np.bincount(row_ids, model.weights[feature_ids], len(texts))
            return pa.array(sigmoid(model.intercept + weight_sums))

        return score

    return documents.withColumn("score", map_texts(make_scorer, "double"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_score: float = MAX_SCORE
) -> DataFrame:
    """Return the rows that score below `max_score`, with all columns unchanged."""
    scored = score_toxicity(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < max_score).select("row.*")


def mine_lexicon(labelled: DataFrame) -> list[str]:
    """Return terms that distinguish texts with `label` 1 from the rest.

    Each toxic text contributes only its few top-ranked terms, which excludes benign words that
    merely co-occur with them.
    """
    candidates = find_discriminative_terms(
        labelled, lambda batch, _: batch["label"].to_numpy()
    )
    matcher = TermMatcher(candidates)

    def match_terms(texts: pa.Array) -> pa.Array:
        return _lists(*matcher.find(extract_normalized_words(texts)), len(texts))

    matches = labelled.filter("label = 1").select(
        map_texts(lambda: match_terms, "array<int>").alias("terms")
    )
    top_term_ids = matches.select(
        F.explode(F.slice("terms", 1, CANDIDATE_TERMS_PER_TEXT))
    ).distinct()
    return [candidates[term_id] for (term_id,) in sorted(top_term_ids.collect())]


def find_discriminative_terms(
    texts: DataFrame, score_fn: Callable[[pa.RecordBatch, Words], np.ndarray]
) -> list[str]:
    """Return words and stems that predict toxicity, by descending Wilson lower bound on precision.

    All terms that meet the threshold are returned. Exact and near duplicates are not independent
    evidence: a duplicate group counts once per term in its toxic members and once per term in its
    non-toxic members. A stem aggregates the counts of its word forms and must also meet the
    precision threshold per text. The toxic text with the most forms counts only once, so a single
    long text cannot qualify a stem.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = extract_normalized_words(batch["text"])
            is_toxic = score_fn(batch, words) >= MAX_SCORE
            group_ids = batch["copy_group"].fill_null(0).to_numpy()
            # A co-located group is fully contained in this batch unless it touches a boundary.
            is_complete = np.asarray(batch["gathered"]) & ~np.isin(
                group_ids, group_ids[[0, -1]]
            )
            # Texts without duplicates share source 0, the only source with additive counts.
            sources = np.where(group_ids > 0, 2 * group_ids + is_toxic, 0)
            for terms, row_ids, term_ids, form_counts in _iter_term_occurrences(words):
                keys, key_indices = np.unique(
                    sources[row_ids] << 32 | term_ids, return_inverse=True
                )
                counts = {
                    "n": np.ones_like(form_counts),
                    "toxic": is_toxic[row_ids],
                    "forms": form_counts,
                    "hits": form_counts * is_toxic[row_ids],
                }
                # Deduplicate complete groups here, so each can be summed like a single text.
                remapped_keys = np.where(
                    np.isin(keys >> 33, group_ids[is_complete]), keys & 0xFFFFFFFF, keys
                )
                output_keys, output_indices = np.unique(
                    remapped_keys, return_inverse=True
                )
                columns = {
                    "term": terms.take(output_keys & 0xFFFFFFFF),
                    "source": output_keys >> 32,
                }
                for name, values in counts.items():
                    max_per_key = np.zeros(len(keys), np.int64)
                    np.maximum.at(max_per_key, key_indices, values.astype(np.int64))
                    key_counts = np.where(
                        keys >> 32 > 0,
                        max_per_key,
                        np.bincount(key_indices, values, len(keys)),
                    )
                    columns[name] = np.bincount(
                        output_indices, key_counts, len(output_keys)
                    ).astype(np.int64)
                columns["top"] = np.ones(len(output_keys), np.int64)
                np.maximum.at(
                    columns["top"],
                    output_indices[key_indices],
                    counts["hits"].astype(np.int64),
                )
                yield pa.record_batch(columns)

    duplicate_groups = F.broadcast(_find_duplicate_groups(texts))
    tagged = texts.withColumn("digest", text_digest()).join(
        duplicate_groups, "digest", "left"
    )
    tagged = tagged.drop("digest").fillna({"gathered": False})
    # Each task emits its entire vocabulary, so use only enough partitions to occupy the cores.
    n_partitions = texts.sparkSession.sparkContext.defaultParallelism
    colocated = tagged.filter("gathered").repartition(n_partitions, "copy_group")
    unshuffled = tagged.filter("NOT gathered").coalesce(n_partitions)
    partitioned = unshuffled.union(colocated.sortWithinPartitions("copy_group"))
    capped_counts = (
        f"IF(source = 0, {count}, least({count}, 1)) AS {count}"
        for count in ("n", "toxic")
    )
    text_aggs = (
        F.sum("n").alias("n"),
        F.sum("toxic").alias("toxic"),
        F.max("top").alias("top"),
    )
    form_aggs = [
        F.expr(f"IF(source = 0, sum({c}), max({c})) AS {c}") for c in ("forms", "hits")
    ]
    z = f"{WILSON_Z}D"
    margin = f"{z} * sqrt(hits * (1 - hits / forms) + {z} * {z} / 4)"
    schema = (
        "term string, source long, n long, toxic long, forms long, hits long, top long"
    )
    selected_terms = (
        map_batches(partitioned, count_terms, schema)
        .groupBy("term", "source")
        .agg(*text_aggs, *form_aggs)
        .selectExpr("term", "forms", "hits", "top", *capped_counts)
        .groupBy("term")
        .agg(
            *text_aggs,
            *(F.expr(f"sum({c}) - max(top) + 1 AS {c}") for c in ("forms", "hits")),
        )
        .filter(F.col("toxic") / F.col("n") >= MIN_PRECISION)
        .withColumn(
            "bound", F.expr(f"(hits + {z} * {z} / 2 - {margin}) / (forms + {z} * {z})")
        )
        .filter(F.col("bound") >= MIN_PRECISION)
        .select("term", "bound")
        .toArrow()
    )
    return selected_terms.sort_by([("bound", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def fit_logistic(
    row_ids: np.ndarray,
    numbers: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on binary features and soft targets.

    Row `row_ids[i]` has feature `numbers[i]`. Optimises with full-batch RMSProp and returns the
    feature weights followed by the intercept.
    """
    row_ids = np.concatenate([row_ids, np.arange(len(targets))])
    numbers = np.concatenate([numbers, np.full(len(targets), n_features)])
    initial_weights = np.append(np.zeros(n_features), -2.0)
    weights = initial_weights.copy()
    squared_gradients = np.full(n_features + 1, 1e-8)
    for _ in range(TRAINING_STEPS):
        errors = counts * (
            sigmoid(np.bincount(row_ids, weights[numbers], len(targets))) - targets
        )
        gradients = L2_PENALTY * (weights - initial_weights)
        gradients += np.bincount(numbers, errors[row_ids], n_features + 1)
        squared_gradients = 0.98 * squared_gradients + gradients**2
        weights -= 0.3 * gradients / np.sqrt(squared_gradients + 1)
    return weights


def _iter_term_occurrences(
    words: Words,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (terms, row ids, term ids, word form counts) for whole words, then each stem length.

    The last three arrays have one entry per distinct (text, term) pair.
    """
    vocabulary = words.vocabulary.cast(pa.string())
    row_ids, codes, _ = words.tallies()
    yield vocabulary, row_ids, codes, np.ones_like(codes)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    for stem_length in STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            vocabulary, 0, stem_length
        ).dictionary_encode()
        pairs = (row_ids << 32 | prefixes.indices.to_numpy()[codes])[
            word_lengths >= stem_length
        ]
        pairs, form_counts = np.unique(pairs, return_counts=True)
        stems = pc.binary_join_element_wise(prefixes.dictionary, "*", "")
        yield stems, pairs >> 32, pairs & 0xFFFFFFFF, form_counts


def _find_duplicate_groups(
    texts: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return the `digest` and a positive `copy_group` for each text with exact or near duplicates.

    Collects a short signature per distinct text to the driver, so `texts` should be a training
    sample. `gathered` marks groups small enough to co-locate in one partition.
    """
    n_registers = settings.bands * settings.band_registers

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles = weighted_shingles(texts, settings.shingle_words)
        return to_lists(signatures(shingles, n_registers).astype(np.int16))

    signature = map_texts(lambda: compute_signatures, "array<short>").alias("signature")
    hashed = texts.select(text_digest().alias("digest"), signature)
    distinct = hashed.groupBy("digest", "signature").count().toArrow().sort_by("digest")
    registers = (
        distinct["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_registers)
    )
    group_ids = _cluster_signatures(registers, settings)
    group_sizes = np.bincount(group_ids, distinct["count"].to_numpy())[group_ids]
    can_colocate = group_sizes <= MAX_GATHERED_COPIES
    members = {
        "digest": distinct["digest"],
        "copy_group": group_ids + 1,
        "gathered": can_colocate,
    }
    return texts.sparkSession.createDataFrame(
        pa.table(members).take(np.flatnonzero(group_sizes > 1))
    )


def _cluster_signatures(registers: np.ndarray, settings: DedupSettings) -> np.ndarray:
    """Cluster similar signatures with union-find, labelling each with its cluster's lowest index.

    Each signature is compared with the first one in each of its LSH buckets. Both may be near
    duplicates of a third text, so they are allowed twice the near-duplicate distance.
    """
    parents = list(range(len(registers)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for band in np.hsplit(registers, settings.bands):
        buckets = combine_hashes(band.T.astype(np.uint64))
        _, first_indices, bucket_ids = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        representatives = first_indices[bucket_ids]
        candidates = np.flatnonzero(representatives != np.arange(len(representatives)))
        similarity = (
            registers[candidates] == registers[representatives[candidates]]
        ).mean(axis=1)
        matches = candidates[similarity >= 2 * settings.threshold - 1]
        for pair in zip(matches.tolist(), representatives[matches].tolist()):
            low, high = sorted(map(find_root, pair))
            parents[high] = low
    return np.fromiter(map(find_root, range(len(parents))), np.int64)


def _fit_label_model_from_texts(
    texts: DataFrame, voters: Voters
) -> tuple[LabelModel, int]:
    """Fit the label model on partially labelled texts and return it with the row count.

    Only vote pattern counts are collected; the voters can produce about 100,000 distinct patterns.
    """
    bit_masks = 1 << np.arange(len(voters.names))

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            voters.votes(texts, extract_normalized_words(texts)) @ bit_masks
        )

    label = F.coalesce("label", F.lit(UNLABELLED)).alias("label")
    with_votes = texts.select(
        map_texts(lambda: encode_votes, "long").alias("votes"), label
    )
    patterns = np.array(
        sorted(with_votes.groupBy("votes", "label").count().collect()), np.int64
    )
    votes, labels, counts = patterns.reshape(-1, 3).T
    return fit_label_model(votes[:, None] & bit_masks > 0, counts, labels), int(
        counts.sum()
    )


def _make_feature_kernel(
    voters: Voters, terms: list[str]
) -> Callable[[pa.Array], pa.Array]:
    matcher = TermMatcher(terms)

    def extract_features(texts: pa.Array) -> pa.Array:
        words = extract_normalized_words(texts)
        vote_row_ids, voter_ids = np.nonzero(voters.votes(texts, words))
        term_row_ids, term_ids = matcher.find(words)
        row_ids = np.concatenate([vote_row_ids, term_row_ids])
        feature_ids = np.concatenate([voter_ids, term_ids + len(voters.names)])
        return _lists(
            row_ids, feature_ids[np.argsort(row_ids, kind="stable")], len(texts)
        )

    return extract_features


def _lists(row_ids: np.ndarray, numbers: np.ndarray, n_rows: int) -> pa.Array:
    offsets = sizes_to_offsets(np.bincount(row_ids, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets, numbers.astype(np.int32))


def _to_coo_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
