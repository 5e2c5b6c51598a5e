"""Text quality scoring with an additive model over surface features.

The features are language-agnostic. Each task extracts them from full texts and scores them with
table lookups, so no text is shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.matrices import to_lists
from trailvec.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from trailvec.llm.batches import Words, map_texts, split_on_whitespace, texts_to_bytes
from trailvec.llm.lookups import sample_labels

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.7

SHORT_WORD_CHARS = 3
LONG_WORD_CHARS = 15

# Byte classes. Any other byte is a lowercase letter or part of a non-ASCII character.
BYTE_CLASSES = {
    "capital_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "space_share": b" \t\r\n",
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}

FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "mean_word_chars",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "log_words_per_line",
    "repeated_line_share",
    "closed_line_share",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model to predict `label` (1 = good) from `text` on up to `max_rows` labelled documents.

    The model's lookup tables follow the order of `FEATURES`. Training rows are deduplicated; see
    `sample_labels` for which labels are excluded. With no usable labels, every score is 0.5.
    """
    features = map_texts(
        lambda: lambda texts: to_lists(measure_texts(texts)), "array<double>"
    )
    training_data = (
        documents.select("doc_id", "text")
        .join(sample_labels(labels, max_rows), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "features")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        pc.list_flatten(training_data["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, training_data["label"].to_numpy(), boosting
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a `score` column with the probability that the full `text` is high quality.

    Null text is scored as empty text, whose features are all 0. Rows are processed independently,
    so duplicates are preserved. An existing `score` column is overwritten; other columns are
    unchanged.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(measure_texts(texts)))

    return documents.withColumn("score", map_texts(lambda: score_batch, "double"))


def measure_texts(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    words = split_on_whitespace(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    features = _byte_class_ratios(texts) | _word_features(words) | _line_features(lines)
    features["log_words_per_line"] = np.log1p(
        _safe_ratio(words.counts(), lines.counts())
    )
    return np.column_stack([features[name] for name in FEATURES])


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = texts_to_bytes(texts)
    sizes = np.diff(offsets)
    flat_idx = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    byte_counts = np.bincount(flat_idx, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        name: _safe_ratio(byte_counts[:, list(class_bytes)].sum(axis=1), sizes)
        for name, class_bytes in BYTE_CLASSES.items()
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    n_words = words.counts()
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    term_text_ids, _, term_counts = words.tallies()
    max_counts = np.zeros_like(n_words)
    np.maximum.at(max_counts, term_text_ids, term_counts)
    text_ids = words.owners()
    repeat_text_ids = text_ids[1:][
        (np.diff(words.codes) == 0) & (np.diff(text_ids) == 0)
    ]
    return {
        "log_words": np.log1p(n_words),
        "mean_word_chars": _safe_ratio(words.totals(word_lengths), n_words),
        "short_word_share": _safe_ratio(
            words.totals(word_lengths <= SHORT_WORD_CHARS), n_words
        ),
        "long_word_share": _safe_ratio(
            words.totals(word_lengths >= LONG_WORD_CHARS), n_words
        ),
        "distinct_word_share": _safe_ratio(
            np.bincount(term_text_ids, minlength=len(max_counts)), n_words
        ),
        "top_word_share": _safe_ratio(max_counts, n_words),
        "stutter_share": _safe_ratio(
            np.bincount(repeat_text_ids, minlength=len(max_counts)), n_words
        ),
    }


def _line_features(lines: Words) -> dict[str, np.ndarray]:
    n_lines = lines.counts()
    line_sizes = pc.binary_length(lines.vocabulary).to_numpy()
    text_ids, codes, counts = lines.tallies()
    duplicate_bytes = np.bincount(
        text_ids, (counts - 1) * line_sizes[codes], len(n_lines)
    )
    ends_sentence = pc.match_substring_regex(lines.vocabulary, r"[.!?。]\W?\s*$")
    return {
        "repeated_line_share": _safe_ratio(duplicate_bytes, lines.totals(line_sizes)),
        "closed_line_share": _safe_ratio(
            lines.totals(ends_sentence.to_numpy(zero_copy_only=False)), n_lines
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
