"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.hashing import serialize_columns
from trailvec.functions.times import log_day
from trailvec.rules import CLIENT_COLUMNS

# A HyperLogLog sketch with 2^13 registers uses at most 8 KB and has about 1.2% relative error.
HLL_BITS = 13

# A frequent-items sketch with k counters has a count error below 7 / k of its input row count.
FREQUENT_ITEMS_ERROR = 7
MERGE_GROUPS = 256


def reader_sketches(
    views: DataFrame, client: Sequence[str] = CLIENT_COLUMNS
) -> DataFrame:
    """Build a HyperLogLog `sketch` of distinct clients per item and log day."""
    sketch = F.hll_sketch_agg(serialize_columns(*client), HLL_BITS)
    return views.groupBy("id", log_day().alias("log_day")).agg(sketch.alias("sketch"))


def estimate_rolling_readers(sketches: DataFrame, days: int = 3) -> DataFrame:
    """Estimate distinct clients over the trailing `days` for each item and day that has a sketch."""
    return (
        sketches.withColumn("age", F.expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy("id", F.expr("date_add(log_day, age) AS log_day"))
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS est_clients"),
            F.expr("min(age) AS youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def find_heavy_clients(
    requests: DataFrame,
    min_share: float = 0.002,
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Return the clients that send more than `min_share` of all requests, with `est_requests`.

    There are no false negatives, and no client below half of `min_share` is reported. Each task
    aggregates its rows into a sketch, so only sketches are shuffled. They are merged in groups,
    and the per-group estimates are summed.
    """
    max_error = min_share / 4
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    merge_group = (F.spark_partition_id() % MERGE_GROUPS).alias("part")
    return (
        requests.select(serialize_columns(*client).alias("client"), merge_group)
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k(client, {num_counters}, {num_counters}) AS frequent")
        )
        .selectExpr("inline(frequent)")
        .groupBy("item")
        .agg(F.expr("sum(count) AS est_requests"))
        .filter(F.col("est_requests") > (min_share - max_error) * requests.count())
        .withColumn("client", F.from_json("item", requests.select(*client).schema))
        .select("client.*", "est_requests")
    )
