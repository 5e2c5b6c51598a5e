"""Joins for skewed data, where a hot key such as the front page or a gateway has most rows."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.sources.scratch import materialize

# A key is hot if it has at least HOT_ROWS rows, estimated from a sample. Only the top
# MAX_HOT_KEYS are salted; any key beyond that limit holds less than 0.02% of the rows.
SAMPLE_SHARE = 0.01
HOT_ROWS = 5_000
MAX_HOT_KEYS = 5_000

# Salt counts are powers of this base, which keeps the number of IN lists to evaluate small.
SALT_STEP = 8

COPIES_PER_CHUNK = 10_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_for_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to get accurate size statistics, unless it already fits a broadcast.

    The optimizer overestimates the size of an aggregate over a large table, and would shuffle
    the other side of a join even when the aggregate has only a few rows.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def estimate_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt count (1 unless hot), or None if no key is hot.

    The estimate only affects how rows are distributed, never which rows are kept.
    """
    key_hash = f"xxhash64({', '.join(f'CAST(`{name}` AS string)' for name in keys)})"
    hot_keys = (
        rows.sample(SAMPLE_SHARE, 0)
        .groupBy(F.expr(f"{key_hash} AS key"))
        .agg(F.expr(f"count(*) / {HOT_ROWS * SAMPLE_SHARE}D AS heat"))
        .filter("heat >= 1")
        .orderBy(F.desc("heat"), "key")
        .limit(MAX_HOT_KEYS)
    )
    max_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    tiers = defaultdict(list)
    for row in hot_keys.collect():
        salt_count = SALT_STEP ** (1 + round(math.log(row.heat, SALT_STEP)))
        tiers[min(salt_count, max_salts)].append(f"{row.key}L")
    cases = (
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in tiers.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if tiers else None


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    salt_count: Column | None,
) -> DataFrame:
    """Run a shuffle join, salting each key with the count from `estimate_salt_counts`."""
    if salt_count is None:
        return facts.join(dimension, list(on), how)
    # Hashing the partition ID spreads even exact duplicates, and is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        facts.withColumn("_salt", F.when(salt_count > 1, salt).otherwise(0))
        .join(dimension.withColumn("_salt", all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join skewed facts to a dimension with few rows per key (inner, left, semi or anti).

    The dimension is broadcast if it fits within the session's threshold. Otherwise both sides are
    shuffled and hot keys are salted. Pass `sample_from` to detect hot keys from a table that has
    the same keys as the facts but is cheaper to read.
    """
    join_keys = list(on)
    if nulls_equal:
        if how not in ("left_semi", "left_anti"):
            raise ValueError("null keys can only be matched in semi and anti joins")
        join_keys = ["_key"]
        null_safe_key = F.struct(*on).alias("_key")
        facts = facts.select("*", null_safe_key)
        dimension = dimension.select("*", null_safe_key)
    if fits_broadcast(dimension):
        joined = facts.join(F.broadcast(dimension), join_keys, how)
    else:
        salt_count = estimate_salt_counts(
            facts if sample_from is None else sample_from, on
        )
        joined = salted_join(facts, dimension, join_keys, how, salt_count)
    return joined.drop("_key") if nulls_equal else joined


def join_with_duplicates(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_dimension` (inner or left), allowing any number of duplicate dimension rows.

    For a shuffle join, duplicates are collapsed into counts first and exploded again afterwards.
    """
    if fits_broadcast(dimension):
        return join_dimension(facts, dimension, on, how)
    row_counts = dimension.groupBy(*dimension.columns).agg(
        F.expr("count(*) AS _copies")
    )
    copies = F.expr("explode(sequence(1, coalesce(_copies, 1)))")
    return (
        join_dimension(facts, row_counts, on, how)
        .withColumn("_copies", copies)
        .drop("_copies")
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times across partitions, adding a zero-based `copy` index."""
    chunk_starts = F.expr(f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK}))")
    chunks = df.withColumn("copy", chunk_starts)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_index = F.expr(
        f"explode(sequence(copy, least(copy + {COPIES_PER_CHUNK}, copies) - 1))"
    )
    return repartitioned.withColumn("copy", copy_index).drop("copies")
