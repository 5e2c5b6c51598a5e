"""Corpus samples have the expected structure and distribution, and are deterministic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import rows
from trailvec.operators.corpus import build_vocabulary
from trailvec.queries import corpus

SAMPLING_QUERIES = [
    corpus.subsample_tokens,
    corpus.dynamic_window_pairs,
    corpus.negative_samples,
]


def load_frequent_token_corpus(data_dir):
    lines = brute_force.read_corpus_lines(data_dir, "all")
    counts = brute_force.count_frequent_tokens(lines.values())
    return {
        line_no: [token for token in line if token in counts]
        for line_no, line in lines.items()
    }, counts


def assert_within_binomial_bounds(successes, trials, prob):
    assert (
        abs(successes - trials * prob)
        <= 5 * math.sqrt(trials * prob * (1 - prob)) + 1e-9
    )


def keep_probability(count, total, sample=0.001):
    return min(1, math.sqrt(sample * total / count) + sample * total / count)


def test_subsampling_keeps_each_token_with_expected_probability(spark, any_data_dir):
    lines, counts = load_frequent_token_corpus(any_data_dir)
    actual = rows(corpus.subsample_tokens(spark, any_data_dir))
    assert [row[:3] for row in actual] == sorted(
        (line_no, position, token)
        for line_no, line in lines.items()
        for position, token in enumerate(line, 1)
    )
    keep_probs = {
        token: keep_probability(count, len(actual)) for token, count in counts.items()
    }
    assert {token: prob for _, _, token, prob, _ in actual} == pytest.approx(keep_probs)
    sampled_counts = Counter(token for _, _, token, _, is_kept in actual if is_kept)
    for token, count in counts.items():
        assert_within_binomial_bounds(sampled_counts[token], count, keep_probs[token])


def test_context_windows_contain_exactly_the_tokens_within_radius(spark, any_data_dir):
    lines, counts = load_frequent_token_corpus(any_data_dir)
    actual = rows(corpus.dynamic_window_pairs(spark, any_data_dir))
    assert len({row[:2] for row in actual}) == len(actual) == sum(counts.values())
    for line_no, center_pos, center, radius, contexts in actual:
        assert center == lines[line_no][center_pos - 1]
        assert contexts == [
            token
            for position, token in enumerate(lines[line_no], 1)
            if 0 < abs(position - center_pos) <= radius
        ]
    radius_counts = Counter(row[3] for row in actual)
    assert set(radius_counts) == set(range(1, 7))
    for count in radius_counts.values():
        assert_within_binomial_bounds(count, len(actual), 1 / 6)


def test_negative_samples_follow_smoothed_unigram_distribution(spark, any_data_dir):
    lines, counts = load_frequent_token_corpus(any_data_dir)
    actual = rows(corpus.negative_samples(spark, any_data_dir))
    assert [row[:5] for row in actual] == sorted(
        (line_no, i, j, center, context)
        for line_no, line in lines.items()
        for i, center in enumerate(line, 1)
        for j, context in enumerate(line, 1)
        if 0 < abs(i - j) <= 6
    )
    negatives = [row[5] for row in actual]
    assert {len(tokens) for tokens in negatives} == {3}
    total_weight = sum(count**0.75 for count in counts.values())
    sampled_counts = Counter(token for tokens in negatives for token in tokens)
    assert set(sampled_counts) == set(counts)
    for token, count in counts.items():
        assert_within_binomial_bounds(
            sampled_counts[token], 3 * len(negatives), count**0.75 / total_weight
        )
    collision_prob = sum((count**0.75 / total_weight) ** 2 for count in counts.values())
    assert_within_binomial_bounds(
        sum(first == second for first, second, _ in negatives),
        len(negatives),
        collision_prob,
    )


@pytest.mark.parametrize("query", SAMPLING_QUERIES)
def test_sampling_is_independent_of_row_order(spark, awkward_data_dir, tmp_path, query):
    reversed_tables = {
        "session_lines": generate_edge_case_tables()["session_lines"][::-1]
    }
    reversed_dir = write_tables(tmp_path, reversed_tables, parts=2)
    assert rows(query(spark, reversed_dir)) == rows(query(spark, awkward_data_dir))


@pytest.mark.parametrize("query", SAMPLING_QUERIES)
def test_empty_corpus_returns_no_samples(spark, empty_data_dir, query):
    assert rows(query(spark, empty_data_dir)) == []
