"""Tests that sequence packing preserves all tokens and matches single-pass best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import read_column, corpus, random_text, with_conflicting_columns
from tests.support import rows
from trailvec.llm import queries
from trailvec.llm.encoding import Encoder
from trailvec.llm.packing import pack_documents, build_packed_sequences, plan_best_fit
from trailvec.llm.tables import tokenizer_path

TEXT_FRAGMENTS = [
    *" \n\x0b\x1c\x85\xa0'.,!#=_×|<ÉßµªΣİ́1",
    "'s",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_chunks(texts, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, ids[start : start + capacity]


def reference_best_fit(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def check_contiguous_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("cache_bytes", [0, 2000])
def test_cache_eviction_does_not_change_token_ids(path, data_dir, cache_bytes):
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, cache_bytes)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in [
        "",
        *read_column(data_dir, "documents", "text")[:60],
        "x" * 5000,
        "The end.",
    ]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run in plan_best_fit(histogram, 32)
        for chunk_index in range(run.last_place - run.first_place + 1)
        for sequence_index, slot in [divmod(chunk_index, run.per_sequence)]
    ]
    assert check_contiguous_fills(placements) == reference_best_fit(
        Counter(histogram).elements(), 32
    )


def test_plan_size_is_bounded_for_large_document_counts():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_best_fit(dict(enumerate(counts, 1)), 2048)) < 20_000


def test_sample_corpus_layout_matches_reference(spark, data_dir, path):
    layout = rows(queries.packing_layout(spark, data_dir))
    assert [row[:5] for row in layout] == [
        (doc_id, start // 2048, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in reference_chunks(
            read_column(data_dir, "documents", "text"), path, 2048
        )
    ]
    fills = check_contiguous_fills((row[5], row[6], row[3]) for row in layout)
    assert fills == reference_best_fit([row[3] for row in layout], 2048)


def test_packing_preserves_all_chunks_of_edge_case_rows(spark, path, as_if_large):
    texts = [
        None,
        "",
        "a " * 15,
        "a " * 16,
        random_text(0, 5000),
        *["the same row"] * 30,
    ]
    documents = with_conflicting_columns(
        corpus(spark, texts, [None, 1, 2, 3, 4, *[5] * 30])
    )
    sequences = rows(build_packed_sequences(documents, path, 16), "ids", "offsets")
    assert max(len(ids) for ids, _ in sequences) == 16
    chunks = [
        chunk.tolist()
        for ids, offsets in sequences
        for chunk in np.split(np.array(ids), offsets[1:])
    ]
    assert sorted(chunks) == sorted(
        ids for _, _, ids in reference_chunks(texts, path, 16)
    )
    assert rows(pack_documents(corpus(spark, []), path)) == []
