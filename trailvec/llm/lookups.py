"""Helpers for joining a corpus to small lookup tables without shuffling all of its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.llm.batches import text_or_empty

# Maximum size, in 64-bit words, of the bitmap broadcast by `split_by_bloom_filter`.
MAX_BITMAP_WORDS = 1 << 21


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of `text`, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def wrap_with_digest(documents: DataFrame) -> DataFrame:
    """Add a `digest`, nesting the original columns in a `row` struct to avoid name collisions."""
    return documents.select(F.struct("*").alias("row"), text_digest().alias("digest"))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys` and rows whose key definitely is not.

    Uses a size-bounded blocked Bloom filter, so only the first result needs an exact join. `keys`
    should be materialized. Above roughly 20 million keys the filter saturates, and more false
    positives reach the join.
    """
    n_words = min(MAX_BITMAP_WORDS, keys.count() // 4 + 1)
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words)).alias("_word")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, `{key}`) & 63)" for seed in range(3))
    )
    bitmap = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = df.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by an integer key so the result can be joined back to skewed data.

    AQE cannot split a skewed join that reuses an aggregate's partitioning. Grouping by the key's
    bitwise complement forces a separate shuffle of the small aggregate instead.
    """
    aggregated = df.groupBy(F.bitwise_not(key).alias(key)).agg(*agg_exprs)
    return aggregated.withColumn(key, F.bitwise_not(key))


def repartition_per_core(df: DataFrame) -> DataFrame:
    """Repartition the small output of a large shuffle so it is written as one file per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a hash-based sample of up to `max_rows` (`doc_id`, `label`) rows, broadcast-hinted.

    Drops null ids, labels other than 0 and 1, and documents with conflicting labels.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    return F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
