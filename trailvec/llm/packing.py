"""Best-fit-decreasing packing of tokenized documents into fixed-length sequences.

See Ding et al. (2024), "Fewer Truncations Improve Language Modeling". Chunks of equal length are
interchangeable, so the packing is planned from a length histogram, whose size depends only on the
sequence length. Spark then numbers the chunks of each length and joins them to the plan.
The result matches a single best-fit pass over the whole corpus, regardless of partitioning.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.batches import (
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
    text_or_empty,
)
from trailvec.llm.encoding import Encoder
from trailvec.operators.ranking import number_rows
from trailvec.operators.skew import join_dimension
from trailvec.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0

_CHUNK_SCHEMA = "piece int, start long, length long, ids_crc32 long"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return the output of `chunk_documents` with each chunk's `sequence_id` and `offset`.

    Chunks of equal length are placed in ascending id order. Every row is packed, even if its id is
    null or duplicated. Empty input produces no rows. Other columns are ignored.
    """
    chunks = chunk_documents(documents, tokenizer_file, capacity, eos_id)
    materialized = materialize(
        chunks.withColumn("row", F.monotonically_increasing_id())
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    placements = [
        placement._asdict() for placement in plan_best_fit(histogram, capacity)
    ]
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, schema)
    )
    return (
        number_rows(
            materialized, ["length"], ["doc_id", "piece", "ids_crc32", "row"], "place"
        )
        .join(F.broadcast(plan), "length")
        .filter("place BETWEEN first_place AND last_place")
        .selectExpr(
            *chunks.columns,
            "first_sequence + (place - first_place) DIV per_sequence AS sequence_id",
            "first_offset + (place - first_place) % per_sequence * length AS offset",
        )
    )


def build_packed_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Build training rows (`sequence_id`, `ids`, `doc_ids`, `offsets`) using `pack_documents`.

    Texts are tokenized a second time, which is cheaper than carrying token ids through planning.
    """
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    layout = pack_documents(documents, tokenizer_file, capacity, eos_id).select(
        "*", join_key
    )
    chunks = chunk_documents(documents, tokenizer_file, capacity, eos_id, with_ids=True)
    return (
        join_dimension(
            layout, chunks.select(join_key, "ids").dropDuplicates(["key"]), ["key"]
        )
        .groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into chunks every `capacity` tokens.

    Each row has `doc_id`, a zero-based chunk index `piece`, `start` and `length` in tokens, and
    `ids_crc32`, the checksum of the ids as little-endian 32-bit integers. A null or empty text
    produces one chunk containing only `eos_id`.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids, doc_lengths = np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(
                capacity, doc_lengths[doc_indices] - chunk_indices * capacity
            )
            bounds = sizes_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(chunk) for chunk in np.split(ids, bounds[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(bounds, ids.astype(np.int32))
            yield pa.record_batch(columns)

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return map_batches(
        texts,
        chunk_batches,
        f"doc_id long, {_CHUNK_SCHEMA}" + ", ids array<int>" * with_ids,
    )


class Placement(NamedTuple):
    """A 1-based range of equal-length chunks, packed `per_sequence` into consecutive sequences."""

    length: int
    first_place: int
    last_place: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of partially filled sequences, indexed by free space in a segment tree.

    Each node stores the maximum free space of any sequence in its subtree, or 0 if there is none.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        """Register a range of sequences that each have `free_space` tokens left."""
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for `length` as `(free_space, sequences)`, or None if nothing fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Plan a best-fit-decreasing packing from a histogram of chunk lengths.

    A sequence remains the best fit until it cannot hold another chunk of the same length, so whole
    ranges of sequences are filled in one step. Each length splits at most one range into three,
    so the bound on the plan size depends only on the capacity.
    """
    open_sequences = OpenSequences(capacity)
    n_opened = 0
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            new_sequences = capacity, range(n_opened, n_opened + n_remaining)
            free_space, sequences = (
                open_sequences.take_tightest(length) or new_sequences
            )
            per_sequence = min(free_space // length, n_remaining)
            filled = sequences[: n_remaining // per_sequence]
            if free_space == capacity:
                n_opened = filled.stop
            else:
                open_sequences.add(free_space, sequences[len(filled) :])
            open_sequences.add(free_space - per_sequence * length, filled)
            first = n_placed + 1
            n_placed = n_placed + per_sequence * len(filled)
            plan.append(
                Placement(
                    length,
                    first,
                    n_placed,
                    per_sequence,
                    filled.start,
                    capacity - free_space,
                )
            )
    return plan
