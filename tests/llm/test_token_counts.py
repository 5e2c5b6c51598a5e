"""Tests that token counts derived from BPE merges match the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import read_column, corpus, with_conflicting_columns
from tests.support import rows
from trailvec.llm import queries
from trailvec.llm.tables import tokenizer_path
from trailvec.llm.token_counts import TokenCounter, count_tokens, read_merges

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0　'.|<é1",
    "'s",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def by_library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(read_merges(path))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@example(["", "\n\n", "'", "end.\n\n", "", "Next  ", "one"])
def test_counts_match_library_on_arbitrary_text(counter, by_library, texts):
    assert counter.count_texts(pa.array(texts)).to_pylist() == list(
        map(by_library, texts)
    )


def test_counts_match_library_on_sample_corpus(spark, data_dir, by_library):
    assert rows(queries.document_token_counts(spark, data_dir)) == [
        (doc_id, len(text.encode()), count := by_library(text), count > 512)
        for doc_id, text in enumerate(read_column(data_dir, "documents", "text"))
    ]


def test_counts_match_library_on_edge_case_and_long_rows(spark, path, by_library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "ab" * 100_000,
        " " * 100_000,
        "é word" * 400_000,
    ]
    documents = with_conflicting_columns(corpus(spark, texts, [None, 1, 2, 2, 3, 4, 5]))
    results = rows(count_tokens(documents, path), "doc_id", "n_tokens", "score")
    assert [row[1:] for row in results] == [
        (by_library(text), "extra") for text in texts
    ]
    assert rows(count_tokens(corpus(spark, []), path)) == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_merges(tokenizer_path(queries.PACKING_TOKENIZER))
