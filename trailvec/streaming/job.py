"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.sources.files import is_file
from trailvec.sources.scratch import scratch_scope
from trailvec.sources.tables import SCHEMAS

# State never expires and would outgrow the heap, so default to the disk-backed RocksDB store.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Maximum micro-batch size when processing a backlog, unless `files_per_batch` is set.
MAX_BATCH_BYTES = 256 << 30


def track_groups(
    stream_df: DataFrame, keys: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the groups updated by each batch, with running `aggs` and an `is_new` flag.

    Unlike `dropDuplicates`, an aggregation combines duplicates map-side before the shuffle, so
    heavily duplicated rows do not cause skew. Batch IDs are stable across retries.
    """

    @F.arrow_udf("bigint")
    def get_batch_id(rows: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.array(np.full(len(rows), int(batch_id)))

    with_batch_id = stream_df.withColumn("_batch", get_batch_id(F.lit(True)))
    is_new = F.expr("min(_batch) = max(_batch) AS is_new")
    return with_batch_id.groupBy(*keys).agg(is_new, *aggs)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Fill in unset configs from `STATE_STORE_DEFAULTS` for streams started inside the block."""
    with ExitStack() as stack:
        for key, value in STATE_STORE_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


class StreamJob(ABC):
    """Ingests Parquet files arriving in a folder into the tables under `path`.

    After a restart, Spark's checkpoint replays a batch with the same files and batch ID, and every
    job's `take_in` is idempotent, so no row is lost or counted twice. No job sets a watermark, so
    late data is never dropped.
    """

    # The streaming input table, and the static tables passed to the constructor.
    source_table: str
    fixed_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows.

        If `prepare` is stateful, this must consume the batch exactly once, even on a replay.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def finish_run(self) -> None:
        """Run work that scans a whole table, once per run rather than once per batch."""

    def catch_up(self, source: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files added to `source` since the last run and return the result."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        if is_file(self.spark, source):
            # The file source requires a folder or a glob, so express a single file as a glob.
            folder, sep, file_name = source.rpartition("/")
            source = f"{folder}{sep}{{{file_name}}}"
        with _use_state_store_defaults(self.spark):
            query = (
                self.prepare(reader.parquet(source))
                .writeStream.outputMode("update")
                .foreachBatch(self._on_batch)
                .option("checkpointLocation", f"{self.path}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        with scratch_scope():
            self.finish_run()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.take_in(batch_df, batch_id)
