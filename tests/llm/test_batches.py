"""Tests for size-bounded batch slicing and for restoring worker state after a task."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trailvec.llm.batches import (
    ROW_BYTES,
    SLICE_BYTES,
    one_allocator,
    extract_normalized_words,
    slice_bounds,
)
from trailvec.llm.prob_minhash import signatures, weighted_shingles
from trailvec.llm.quality import measure_texts
from trailvec.llm.voters import Voters

# Fragments used to generate synthetic texts.
TEXT_FRAGMENTS = [*" \n\t\xa0.!é。1", "word ", "LOUD ", "shut ", "up", "idiot"]

KERNELS = {
    "measures": measure_texts,
    "votes": lambda texts: Voters(["word"]).votes(
        texts, extract_normalized_words(texts)
    ),
    "signatures": lambda texts: signatures(weighted_shingles(texts, 5), 16),
}


def test_slices_cover_each_row_once_within_size_limit():
    texts = ["", None, "x" * 3 * SLICE_BYTES, *["word " * 200] * 3000, *[""] * 5000]
    slices = [texts[bounds] for bounds in slice_bounds(pa.array(texts))]
    assert [text for batch in slices for text in batch] == texts
    for _, *rest in slices:
        assert sum(len(text or "") + ROW_BYTES for text in rest) < SLICE_BYTES


@pytest.mark.parametrize("kernel", KERNELS.values(), ids=KERNELS)
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=2, max_size=5
    )
)
def test_kernel_output_is_independent_of_adjacent_rows(kernel, texts):
    unbatched = np.concatenate([kernel(pa.array([text])) for text in texts])
    assert np.array_equal(
        kernel(pa.array(["before", *texts, "after"])[1:-1]), unbatched
    )


def test_default_allocator_is_restored_after_task_failure():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(RuntimeError), one_allocator():
        assert pa.default_memory_pool().backend_name == "system"
        array = pa.array(["outlives the task"])
        raise RuntimeError
    assert pa.default_memory_pool().backend_name == original_backend
    assert array.to_pylist() == ["outlives the task"]
