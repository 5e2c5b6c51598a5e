"""Executor-side text processing: bounded Arrow batches, vectorized tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailvec.functions.hashing import splitmix64

# Target bytes of text that a task processes at a time; longer texts are never split. A fixed
# per-row overhead also bounds slices of empty texts.
SLICE_BYTES = 1 << 20
ROW_BYTES = 512

_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7f]+"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

TextKernel = Callable[[pa.Array], pa.Array]


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def slice_bounds(*columns: pa.Array) -> Iterator[slice]:
    """Return consecutive row ranges that each hold about `SLICE_BYTES` of these text columns."""
    lengths = (pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns)
    row_sizes = sum(lengths, np.int64(ROW_BYTES))
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(row_sizes)])


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches using `slice_bounds`. The `text` column must not contain nulls."""
    for batch in batches:
        for rows in slice_bounds(batch["text"]):
            yield batch[rows]


def map_batches(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on full-text rows with a batch size limit and the system allocator."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with one_allocator():
            yield from func(batches)

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


@contextmanager
def one_allocator() -> Iterator[None]:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory on exit.

    Python workers are reused, so each allocator would otherwise retain its peak allocation.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which costs hundreds of megabytes per task at
    Spark's default batch size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 3 * SLICE_BYTES)


def map_texts(kernel_factory: Callable[[], TextKernel], return_type: str) -> Column:
    """Apply a kernel to the `text` column as an Arrow UDF, initializing it once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (texts[rows] for texts in batches for rows in slice_bounds(texts))
        with one_allocator():
            yield from map(kernel_factory(), slices)

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_or_empty())


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets: each text's start, then the total length."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Invert `texts_to_bytes`. Offsets must fall on character boundaries."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets: their prefix sums with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on the order of the arrays."""
    combined = np.uint64(0)
    for column in columns:
        combined = (combined + column) * _GOLDEN_RATIO
    return splitmix64(combined)


class Words(NamedTuple):
    """Dictionary-encoded tokens: text `i` consists of `vocabulary[codes[offsets[i]:offsets[i+1]]]`.

    Values that depend only on the token are computed once per vocabulary entry and looked up.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Words":
        """Build from a flat token array and per-text offsets, dropping empty tokens."""
        encoded = tokens.dictionary_encode()
        empty_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
        )

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> "Words":
        """Build from one list of tokens per text."""
        return cls.of(
            token_lists.flatten(),
            sizes_to_offsets(pc.list_value_length(token_lists).to_numpy()),
        )

    def entries(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the token weights of each text, given one integer weight per vocabulary entry."""
        return np.diff(sizes_to_offsets(weights[self.codes])[self.offsets])

    def tallies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as text indices, codes and counts, sorted by text and code."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def lower(self) -> "Words":
        """Return a copy with all tokens lowercased."""
        encoded = pc.utf8_lower(self.vocabulary).dictionary_encode()
        return self._replace(
            vocabulary=encoded.dictionary, codes=encoded.indices.to_numpy()[self.codes]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        data, offsets = texts_to_bytes(self.vocabulary)
        positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            splitmix64((positions << 8 | data).view(np.uint64)), out=prefix_sums[1:]
        )
        return splitmix64(np.diff(prefix_sums[offsets]))[self.codes]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, without normalization."""
    return Words.of_lists(pc.ascii_split_whitespace(texts))


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words."""
    data, offsets = texts_to_bytes(
        pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    normalized = data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES.lower())
    return split_on_whitespace(texts_from_bytes(normalized, offsets)).lower()
