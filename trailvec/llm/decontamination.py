"""Benchmark decontamination: find documents with exact or near-exact copies of benchmark items.

Every window of every text is a candidate. A count filter prunes windows with no false negatives,
CGK hash tables pair the rest with items, and exact edit distance verifies each pair. The benchmark
is indexed in shards of bounded size, and the corpus is scanned but never shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.batches import (
    map_batches,
    sizes_to_offsets,
    extract_normalized_words,
    slice_text_batches,
    text_or_empty,
)
from trailvec.llm.edit_embedding import PassageIndex
from trailvec.llm.lookups import split_by_bloom_filter, text_digest, wrap_with_digest
from trailvec.operators.skew import join_dimension
from trailvec.sources.scratch import materialize

# Approximate bytes of benchmark text per shard. Each shard is broadcast separately.
SHARD_BYTES = 8 << 20

_LEAK_SCHEMA = "item_id long, edits long, end_word long"


class OverlapSettings(NamedTuple):
    """Match threshold and target recall for leak detection.

    Up to `edit_share` of an item's words may be substituted, inserted or deleted. Case and
    punctuation are ignored. `recall` applies to windows with the maximum allowed edits; exact
    matches are always found. Items too short to allow an edit must match exactly, and items with
    no words never match.
    """

    edit_share: float = 0.2
    recall: float = 0.99


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`: the benchmark items (`item_id`, `text`) it contains.

    Leaks are sorted by `item_id`. Each has the minimum `edits` of any match, and `end_word`, the
    exclusive end offset, in words, of the first such match. Null and empty texts have no leaks.
    Each input row produces one output row, even with null or duplicate ids. Other columns are
    ignored.
    """
    doc_digests = documents.select("doc_id", text_digest().alias("digest"))
    leaks = _find_leaks_by_digest(documents, benchmark, settings)
    with_leaks = join_dimension(doc_digests, leaks, ["digest"], "left")
    return with_leaks.selectExpr("doc_id", "coalesce(leaks, array()) AS leaks")


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, preserving all columns."""
    leaked_digests = _find_leaks_by_digest(documents, benchmark, settings).select(
        "digest"
    )
    candidates, clean = split_by_bloom_filter(
        wrap_with_digest(documents), leaked_digests, "digest"
    )
    return clean.select("row.*").union(
        candidates.join(leaked_digests, "digest", "left_anti").select("row.*")
    )


def _find_leaks_by_digest(
    documents: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    n_shards = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // SHARD_BYTES + 1
    shard_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    texts = documents.select(
        text_digest().alias("digest"), text_or_empty().alias("text")
    )
    shard_matches = (
        _scan_benchmark_shard(
            texts, items.filter(shard_col == shard_idx).distinct().toArrow(), settings
        )
        for shard_idx in range(n_shards)
    )
    leaks = F.expr("sort_array(collect_set(struct(item_id, edits, end_word))) AS leaks")
    return materialize(
        reduce(DataFrame.union, shard_matches).groupBy("digest").agg(leaks)
    )


def _scan_benchmark_shard(
    texts: DataFrame, items: pa.Table, settings: OverlapSettings
) -> DataFrame:
    """Scan texts for one shard of benchmark items and return the materialized matches."""
    item_words = extract_normalized_words(items["text"].combine_chunks())
    has_words = item_words.counts() > 0
    symbols = item_words.hashes()
    offsets = sizes_to_offsets(item_words.counts()[has_words])
    index = PassageIndex(symbols, offsets, settings.edit_share, settings.recall)
    item_ids = items["item_id"].combine_chunks().filter(has_words)
    # Unlike the default broadcast pickling, cloudpickle ships classes to executors that lack them.
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((index, item_ids))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_index, local_item_ids = cloudpickle.loads(broadcast_index.value)
        for batch in slice_text_batches(batches):
            doc_words = extract_normalized_words(batch["text"])
            if matches := local_index.search(doc_words.hashes(), doc_words.offsets):
                text_idx, item_idx, edits, ends = map(pa.array, zip(*matches))
                columns = [
                    batch["digest"].take(text_idx),
                    local_item_ids.take(item_idx),
                    edits,
                    ends,
                ]
                yield pa.record_batch(
                    columns, ["digest", "item_id", "edits", "end_word"]
                )

    shard_matches = materialize(
        map_batches(texts, search_partition, f"digest binary, {_LEAK_SCHEMA}")
    )
    broadcast_index.destroy()
    return shard_matches
