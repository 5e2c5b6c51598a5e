"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

1. Deduplicate identical texts and assign each text one bucket per signature band. Texts with too
   few shared buckets need no further work and are never shuffled.
2. Compare each remaining text with one pivot, the most central text in its buckets. This resolves
   large groups of duplicates with one comparison per member.
3. For buckets that still span several clusters, compare all cross-cluster candidate pairs.

The last step runs in size-bounded tiles, which emit one edge per merge rather than every pair.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailvec.functions.matrices import to_lists
from trailvec.llm.batches import combine_hashes, map_texts, slice_bounds, text_or_empty
from trailvec.llm.components import find_connected_components
from trailvec.llm.lookups import (
    repartition_per_core,
    split_by_bloom_filter,
    text_digest,
    aggregate_for_skew_join,
    wrap_with_digest,
)
from trailvec.llm.prob_minhash import (
    probability_jaccard,
    signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from trailvec.sources.scratch import materialize

# A tile holds two blocks of about BLOCK_BYTES each, counting TEXT_BYTES of overhead per text.
BLOCK_BYTES = 2 << 20
TEXT_BYTES = 2048

_ROUNDING_TOLERANCE = 1e-9


class DedupSettings(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are a candidate pair if at least `min_bands` bands match. With the defaults, the false
    negative rate is 1 in 9,000 at the threshold and 1 in 3 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 4
    min_bands: int = 4


def cluster_near_duplicates(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's smallest id) and `class_size` in rows.

    A cluster is a connected component of text pairs whose probability Jaccard similarity meets the
    threshold. Null, empty and blank texts form one cluster. Rows are clustered by text, even if ids
    are duplicated or null; `class_id` is null only if every id in the cluster is null. Other
    columns are ignored.
    """
    doc_digests, clusters = _assign_clusters(documents, settings)
    return doc_digests.join(clusters, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep one unmodified row with the smallest id per cluster. See `cluster_near_duplicates`."""
    clusters = materialize(_assign_clusters(documents, settings)[1])
    candidates, unique = split_by_bloom_filter(
        wrap_with_digest(documents), clusters, "digest"
    )
    clustered = candidates.join(clusters, "digest", "left")
    min_id_rows = clustered.filter("label IS NULL OR row.doc_id <=> class_id")
    cluster_window = Window.partitionBy(
        "label", F.expr("IF(label IS NULL, digest, NULL)")
    )
    row_number = F.row_number().over(
        cluster_window.orderBy("digest", F.xxhash64(F.to_json("row")))
    )
    deduplicated = min_id_rows.withColumn("place", row_number).filter("place = 1")
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _assign_clusters(
    documents: DataFrame, settings: DedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and `digest`, and the non-singleton clusters keyed by digest."""
    hashed = materialize(
        documents.select(
            "doc_id",
            text_digest().alias("digest"),
            F.monotonically_increasing_id().alias("node"),
            map_texts(
                lambda: lambda t: _compute_lsh_buckets(t, settings), "array<long>"
            ).alias("buckets"),
        )
    )
    distinct = materialize(
        hashed.groupBy("digest", "buckets").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n"),
        )
    )
    candidates = materialize(_find_candidates(documents, distinct, settings))
    pivot_labels = _materialize_small(_label_by_pivot(candidates, settings))
    pivot_edges = pivot_labels.filter("node != label").select("node", "label")
    chained_edges = pivot_edges.join(
        pivot_edges.selectExpr("label AS node"), "node", "left_semi"
    )
    labelled = materialize(_merge_labels(pivot_labels, chained_edges))
    labelled = _merge_labels(
        labelled, _find_cross_label_edges(labelled, candidates, settings)
    )
    members = _materialize_small(
        distinct.join(labelled.select("node", "label"), "node", "left")
        .filter("n > 1 OR label IS NOT NULL")
        .selectExpr("digest", "first_id", "n", "coalesce(label, node) AS label")
    )
    cluster_stats = aggregate_for_skew_join(
        members,
        "label",
        F.min("first_id").alias("class_id"),
        F.sum("n").alias("class_size"),
    )
    clusters = members.join(cluster_stats.filter("class_size > 1"), "label").drop(
        "first_id", "n"
    )
    return hashed.select("doc_id", "digest"), clusters


def _materialize_small(df: DataFrame) -> DataFrame:
    return materialize(repartition_per_core(df))


def _compute_lsh_buckets(texts: pa.Array, settings: DedupSettings) -> pa.Array:
    """Return one LSH bucket per band for each text. `bucket % bands` gives the band index."""
    shingles = weighted_shingles(texts, settings.shingle_words)
    registers = signatures(shingles, settings.bands * settings.band_registers)
    hashes = (
        combine_hashes(np.hsplit(registers, settings.band_registers)).view(np.int64)
        >> 1
    )
    return to_lists(hashes - hashes % settings.bands + np.arange(settings.bands))


def _find_candidates(
    documents: DataFrame, distinct: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return distinct texts with enough `shared` buckets. `centrality` sums those bucket sizes."""
    entries = distinct.select("node", "digest", F.explode("buckets").alias("bucket"))
    bucket_sizes = _materialize_small(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    candidates = _materialize_small(
        split_by_bloom_filter(entries, bucket_sizes, "bucket")[0]
        .join(bucket_sizes, "bucket")
        .groupBy("node", "digest")
        .agg(
            F.collect_list("bucket").alias("shared"), F.sum("count").alias("centrality")
        )
        .filter(F.size("shared") >= settings.min_bands)
    )
    texts = documents.select(
        text_digest().alias("digest"), text_or_empty().alias("text")
    )
    prefiltered, _ = split_by_bloom_filter(texts, candidates, "digest")
    return (
        prefiltered.dropDuplicates(["digest"]).join(candidates, "digest").drop("digest")
    )


def _label_by_pivot(candidates: DataFrame, settings: DedupSettings) -> DataFrame:
    """Label each candidate with its pivot if they are near duplicates, else `node`. Drop `text`."""
    members = candidates.select(
        "node", "centrality", F.explode("shared").alias("bucket")
    )
    most_central = F.expr("max(struct(centrality, node)).node AS leader")
    pivots = (
        members.join(aggregate_for_skew_join(members, "bucket", most_central), "bucket")
        .filter("node != leader")
        .groupBy("node")
        .agg(F.mode("leader", True).alias("leader"))
    )
    # Give each text without a pivot a unique, non-matching join key to avoid skew on nulls.
    pairs = (
        candidates.join(pivots, "node", "left")
        .withColumn("leader", F.coalesce("leader", F.bitwise_not("node")))
        .join(
            candidates.selectExpr("node AS leader", "text AS other"), "leader", "left"
        )
        .withColumn("bytes", F.octet_length("text") + TEXT_BYTES)
    )

    @F.arrow_udf("boolean")
    def matches_pivot(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, pivot_texts in batches:
            for row_slice in slice_bounds(texts, pivot_texts):
                yield _are_near_duplicates(
                    texts[row_slice], pivot_texts[row_slice], settings
                )

    label = F.when(matches_pivot("text", "other"), F.col("leader")).otherwise(
        F.col("node")
    )
    return pairs.select("node", "shared", "centrality", "bytes", label.alias("label"))


def _are_near_duplicates(
    texts: pa.Array, other_texts: pa.Array, settings: DedupSettings
) -> pa.Array:
    is_match = other_texts.is_valid().to_numpy(zero_copy_only=False, writable=True)
    if n_pairs := is_match.sum():
        all_texts = pa.concat_arrays([texts.filter(is_match), other_texts.drop_null()])
        shingles = weighted_shingles(all_texts, settings.shingle_words)
        similarities = [
            probability_jaccard(shingles, i, n_pairs + i) for i in range(n_pairs)
        ]
        is_match[is_match.copy()] = (
            np.array(similarities) >= settings.threshold - _ROUNDING_TOLERANCE
        )
    return pa.array(is_match)


def _merge_labels(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    merged = labelled.join(
        find_connected_components(edges).toDF("label", "merged"), "label", "left"
    )
    return merged.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _find_cross_label_edges(
    labelled: DataFrame, candidates: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return enough edges to connect all labels that share a near-duplicate candidate pair.

    Buckets with multiple labels are pooled by their pivot's label, so a text is shuffled per pool
    rather than per bucket. Texts with that label (`inside`) need not be compared with each other.
    """
    members = labelled.withColumn("bucket", F.explode("shared"))
    buckets = aggregate_for_skew_join(
        members,
        "bucket",
        F.expr("max(struct(centrality, label)).label AS pool"),
        F.expr("min(label) < max(label) AS is_mixed"),
    )
    pools = _materialize_small(
        members.join(buckets.filter("is_mixed"), "bucket")
        .selectExpr("pool", "node", "label", "bytes", "label = pool AS inside")
        .distinct()
    )
    block_counts = aggregate_for_skew_join(
        pools,
        "pool",
        F.expr(f"int(ceil(sum(IF(inside, 0, bytes)) / {BLOCK_BYTES})) AS n_outer"),
        F.expr(f"int(ceil(sum(IF(inside, bytes, 0)) / {BLOCK_BYTES})) AS n_inner"),
    )
    block_sql = (
        "IF(inside, n_outer + pmod(hash(node), n_inner), pmod(hash(node), n_outer))"
    )
    paired_blocks_sql = (
        "array_remove(sequence(0, n_outer + IF(inside, 0, n_inner) - 1), block)"
    )
    return (
        pools.join(block_counts, "pool")
        .join(candidates, "node")
        .withColumn("block", F.expr(block_sql))
        .withColumn("opposite", F.explode(F.expr(paired_blocks_sql)))
        .selectExpr(
            "xxhash64(pool, least(block, opposite), greatest(block, opposite)) AS tile",
            *("label", "inside", "shared", "text"),
        )
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, settings),
            "node long, label long",
        )
    )


def _verify_candidate_pairs(tile: pa.Table, settings: DedupSettings) -> pa.Table:
    """Verify a tile's candidate pairs and return edges between the labels they connect."""
    shingles = weighted_shingles(tile["text"].combine_chunks(), settings.shingle_words)
    shared_buckets = tile["shared"].combine_chunks()
    old_labels = tile["label"].to_numpy()
    # Fill bands that have no shared bucket with the row index, so they never match another text.
    buckets = np.repeat(np.arange(len(tile))[:, None], settings.bands, axis=1)
    flat_buckets = shared_buckets.flatten().to_numpy()
    buckets[shared_buckets.value_parent_indices(), flat_buckets % settings.bands] = (
        flat_buckets
    )
    labels = old_labels.copy()
    is_pending = np.ones(len(tile), bool)
    threshold = settings.threshold - _ROUNDING_TOLERANCE

    def iter_candidates(row: int) -> Iterator[int]:
        others = np.flatnonzero(is_pending & (labels != labels[row]))
        others = others[
            (buckets[others] == buckets[row]).sum(axis=1) >= settings.min_bands
        ]
        if len(others):
            yield from others[
                similarity_upper_bounds(shingles, row, others) >= threshold
            ]

    for row in np.flatnonzero(~tile["inside"].to_numpy()):
        is_pending[row] = False
        for candidate in iter_candidates(row):
            low, high = sorted(labels[[row, candidate]])
            if (
                low != high
                and probability_jaccard(shingles, row, candidate) >= threshold
            ):
                labels[labels == high] = low
    merged, first_indices = np.unique(
        old_labels[labels != old_labels], return_index=True
    )
    return pa.table(
        {"node": merged, "label": labels[labels != old_labels][first_indices]}
    )
