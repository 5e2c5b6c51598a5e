"""Tests benchmark leak detection against a brute-force edit distance reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_column, corpus, random_text, with_conflicting_columns
from tests.support import rows
from trailvec.llm import decontamination, queries
from trailvec.llm.batches import extract_normalized_words
from trailvec.llm.decontamination import drop_leaks, find_leaks
from trailvec.llm.edit_embedding import PassageIndex, best_alignment


def reference_alignment(item, text):
    costs = list(range(len(item) + 1))
    best = len(item), 0
    for end, word in enumerate(text, 1):
        prev_costs, costs = costs, [0]
        for i, item_word in enumerate(item):
            substitution_cost = prev_costs[i] + (word != item_word)
            costs.append(min(substitution_cost, prev_costs[i + 1] + 1, costs[-1] + 1))
        best = min(best, (costs[-1], end))
    return best


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + 1] = rng.choice([[], ["other"], ["other", words[idx]]])
    return " ".join(words)


def benchmark(spark, texts, ids=None):
    return corpus(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert best_alignment(item, text) == reference_alignment(item, text)


def test_recall_at_max_edit_distance():
    items = [random_text(i, 5 + i % 120) for i in range(600)]
    texts = [
        f"{random_text(-n, n % 3 * 10)} {apply_random_edits(item, len(item.split()) // 5, n)} {random_text(-n, n % 2)}"
        for n, item in enumerate(items)
    ]
    item_words = extract_normalized_words(pa.array(items))
    doc_words = extract_normalized_words(pa.array(texts))
    index = PassageIndex(item_words.hashes(), item_words.offsets, 0.2, 0.99)
    matches = index.search(doc_words.hashes(), doc_words.offsets)
    assert len(
        {match.text for match in matches if match.text == match.item}
    ) >= 0.99 * len(items)
    for text_idx, item_idx, n_edits, _ in matches[::5]:
        assert (
            n_edits
            == reference_alignment(items[item_idx].split(), texts[text_idx].split())[0]
        )


@pytest.mark.parametrize(
    ("length", "first", "step"), [(30, 7, 3), (40, 9, 3), (70, 22, 2)]
)
def test_finds_item_when_all_edits_are_in_window_overlap(length, first, step):
    item = random_text(length, length)
    n_edits = length // 5
    words = item.split()
    words[first : first + step * n_edits : step] = ["other"] * n_edits
    item_words = extract_normalized_words(pa.array([item]))
    doc_words = extract_normalized_words(pa.array([" ".join(words)]))
    index = PassageIndex(item_words.hashes(), item_words.offsets, 0.2, 0.99)
    assert index.search(doc_words.hashes(), doc_words.offsets) == [
        (0, 0, n_edits, length)
    ]


def test_leaks_match_reference_on_sample_corpus(spark, data_dir):
    def read_normalized_texts(table):
        tokenized = (
            re.findall(r"[^\W_]+", text.lower())
            for text in read_column(data_dir, table, "text")
        )
        return [f" {' '.join(tokens)} " for tokens in tokenized]

    texts = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = [
        [item_id for item_id, item in enumerate(items) if item in text]
        for text in texts
    ]
    actual = rows(
        queries.benchmark_leaks(spark, data_dir), "doc_id", "item_ids", "contaminated"
    )
    assert [row[1:] for row in actual] == [(ids, bool(ids)) for ids in expected]
    assert np.count_nonzero(list(map(len, expected))) > 10


def test_edit_threshold_and_edge_case_rows_with_multiple_shards(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    item = random_text(0, 20)
    other_item = random_text(1, 30)
    words = item.split()
    benchmark_df = benchmark(
        spark, [item, item, other_item, None, "", "too short"], [1, 1, None, 3, 4, 5]
    )
    cases = [
        (None, None, []),
        (None, item.upper().replace(" ", "…\n"), [(1, 0, 20)]),
        (1, "", []),
        (2, " ".join(words[4:]), [(1, 4, 16)]),
        (3, " ".join(words[5:]), []),
        (4, " ".join(words[:10]), []),
        (5, " ".join(words[10:]), []),
        (6, f"{item} {item} {other_item}", [(None, 0, 70), (1, 0, 20)]),
        (6, "too short", [(5, 0, 2)]),
        (7, f"{random_text(2, 400_000)} {item}", [(1, 0, 400_020)]),
    ]
    ids, texts, _ = zip(*cases)
    documents = with_conflicting_columns(corpus(spark, texts, ids))
    actual = rows(find_leaks(documents, with_conflicting_columns(benchmark_df)))
    assert [[tuple(leak.values()) for leak in row[1]] for row in actual] == [
        c[2] for c in cases
    ]
    decontaminated_df = drop_leaks(documents, benchmark_df)
    assert decontaminated_df.columns == documents.columns
    assert rows(decontaminated_df, "doc_id", "text") == [
        case[:2] for case in cases if not case[2]
    ]


def test_short_items_require_exact_word_match(spark):
    # The benchmark items are synthetic.
    items = [
        "owl",
        "red fox",
        "one old map",
        "a b c d",
        "今天下雨了，我们不出门。",
        "?!",
    ]
    texts = [f"w1 {item.upper()} w2" for item in items] + [
        "owls",
        "red old fox",
        "a b x d",
        "",
    ]
    documents = corpus(spark, texts)
    benchmark_df = benchmark(spark, items)
    actual = rows(find_leaks(documents, benchmark_df), "doc_id", "leaks.item_id")
    assert actual == [(n, [n] if n < 5 else []) for n in range(10)]
    assert rows(drop_leaks(documents, benchmark_df), "doc_id") == list(range(5, 10))


def test_handles_empty_tables(spark):
    assert rows(find_leaks(corpus(spark, ["a text"]), benchmark(spark, []))) == [
        (0, [])
    ]
    assert (
        rows(drop_leaks(corpus(spark, []), benchmark(spark, [random_text(0, 20)])))
        == []
    )
