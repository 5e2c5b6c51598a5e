"""Queries on the stored session corpora."""

from pyspark.sql import DataFrame, SparkSession

from trailvec.operators import corpus, evaluation, graphs, sampling
from trailvec.queries.current import read_item_corpus
from trailvec.rules import TrainingSettings
from trailvec.sources.scratch import materialize
from trailvec.sources.tables import read_language, read_table


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each corpus's frequent tokens and compute their negative sampling probabilities."""
    lines = read_table(spark, data_dir, "session_lines")
    return sampling.with_noise_prob(corpus.build_vocabulary(lines))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary size and remaining training data at each minimum count threshold."""
    return corpus.compute_vocabulary_coverage(
        read_table(spark, data_dir, "session_lines")
    )


def corpus_titles_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the English corpus to item ids so it can be used to train the shared model."""
    lines = read_language(spark, data_dir, "session_lines", "en")
    return corpus.rewrite_as_items(
        lines, read_language(spark, data_dir, "sitelinks", "en")
    )


def token_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive tokens."""
    return corpus.compute_transition_probabilities(
        read_table(spark, data_dir, "session_lines")
    )


def coread_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten items that most often co-occur with each item in a session."""
    return corpus.find_cooccurring_tokens(read_item_corpus(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the item transition graph."""
    return graphs.pagerank(read_item_corpus(spark, data_dir))


def subsample_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly subsample high-frequency tokens in the item corpus."""
    return sampling.subsample_tokens(
        *_load_corpus_and_vocabulary(spark, data_dir)
    ).drop("lang")


def skipgram_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the center-context pairs in the item corpus, with their expected training weights."""
    return sampling.pair_counts(
        corpus.build_sentences(*_load_corpus_and_vocabulary(spark, data_dir))
    ).drop("lang")


def dynamic_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each token occurrence in the item corpus with its context in a randomly sized window."""
    sentences = corpus.build_sentences(*_load_corpus_and_vocabulary(spark, data_dir))
    return sampling.dynamic_windows(sentences).drop("lang")


def negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw three negative samples for each training pair in the item corpus."""
    lines, vocabulary = _load_corpus_and_vocabulary(spark, data_dir)
    pairs = sampling.skipgram_pairs(corpus.build_sentences(lines, vocabulary))
    return sampling.sample_negatives(pairs.drop("lang"), vocabulary)


def session_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session's topical coherence by the cosine similarity of consecutive tokens."""
    lines = read_table(spark, data_dir, "session_lines")
    return evaluation.session_coherence(
        lines, read_table(spark, data_dir, "token_vectors")
    )


def next_read_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the next article read is among the current article's nearest neighbours."""
    lines = read_table(spark, data_dir, "session_lines")
    return evaluation.next_read_hits(
        lines, read_table(spark, data_dir, "token_vectors")
    )


def _load_corpus_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_item_corpus(spark, data_dir)
    return lines, materialize(corpus.count_tokens(lines, TrainingSettings.min_count))
