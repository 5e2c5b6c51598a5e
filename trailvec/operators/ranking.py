"""Ranks and running sums within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailvec.operators.skew import join_dimension, materialize_for_size_estimate
from trailvec.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `position`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def sort_globally(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows within and across partitions, so that output files are globally ordered."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each group using a distributed sort."""
    return number_presorted_rows(
        sort_globally(df, [*keys, *order_by]), keys, F.spark_partition_id(), output_col
    )


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], chunk_id: Column, output_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each group, following the existing row order.

    `chunk_id` orders a group's chunks, each of which must be contiguous within one partition. Only
    the per-chunk row counts of a group are shuffled to a single task.
    """
    indexed = materialize(
        df.withColumns({"_part": chunk_id, "_row": F.monotonically_increasing_id()})
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets = (
        indexed.groupBy(*keys, "_part")
        .agg(F.expr("count(*) AS size"), F.expr("max(_row) AS last_row"))
        .select(*keys, "_part", (cumulative_count - F.col("last_row")).alias("_shift"))
    )
    with_offsets = join_dimension(
        indexed, materialize_for_size_estimate(offsets), [*keys, "_part"]
    )
    return with_offsets.select(*df.columns, F.expr("_row + _shift").alias(output_col))


def with_bucket(df: DataFrame, keys: Sequence[str], bucket_id: Column) -> DataFrame:
    """Add a `_slice` column that splits each group into buckets ordered by `bucket_id`."""
    return df.withColumn(
        "_slice", F.struct(F.struct(*keys).alias("owner"), bucket_id.alias("no"))
    )


def with_running_sum(
    bucketed: DataFrame, order_by: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the running sum of `value` within each group, including the current row.

    Buckets (see `with_bucket`) are summed independently, and only their totals are shuffled to a
    single task.
    """
    cumulative_total = F.sum("total").over(
        Window.partitionBy("_slice.owner").orderBy("_slice.no")
    )
    offsets = (
        bucketed.groupBy("_slice")
        .agg(F.sum(value).alias("total"))
        .select("_slice", (cumulative_total - F.col("total")).alias("_carried"))
    )
    bucket_window = Window.partitionBy("_slice").orderBy(*order_by)
    bucket_running_sum = F.sum(value).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.withColumn(output_col, bucket_running_sum).join(
        offsets, "_slice"
    )
    return with_offsets.withColumn(
        output_col, F.col(output_col) + F.col("_carried")
    ).drop("_carried")
