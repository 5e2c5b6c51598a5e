"""Running counts of traffic per hour, readers per item and tokens per corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.functions.hashing import fingerprint
from trailvec.functions.text import tokenize_line
from trailvec.functions.times import utc_day, utc_hour
from trailvec.operators.pageviews import is_edit, is_human_view
from trailvec.operators.ranking import top_n_per_group
from trailvec.rules import CLIENT_COLUMNS, ReaderRules, TrainingSettings
from trailvec.sources import files
from trailvec.sources.delta_table import DeltaTable, make_sum_merge
from trailvec.sources.scratch import materialize
from trailvec.streaming.job import StreamJob, track_groups

_SEEN_REQUESTS_SCHEMA = "request binary, hour_start timestamp, day date, batch bigint"


class HourlyTraffic(StreamJob):
    """Counts deduplicated requests, human views and edits per hour and language.

    The stream is stateless. Fingerprints of previously seen requests are stored in a table
    partitioned by request day and sorted by hour, and each batch reads only the hours it contains.
    """

    source_table = "request_log"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        measures = "n_requests", "n_human_views", "n_edit_requests"
        schema = "hour_start timestamp, lang string, " + ", ".join(
            f"{m} bigint" for m in measures
        )
        self._table = DeltaTable(
            spark, f"{path}/hours", schema, make_sum_merge(*measures)
        )
        self._seen = f"{path}/seen"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("ts IS NOT NULL").select(
            fingerprint(*stream_df.columns).alias("request"),
            utc_hour("ts").alias("hour_start"),
            utc_day("ts").alias("day"),
            F.expr("normalized_host.project AS lang"),
            is_human_view().alias("is_view"),
            is_edit().alias("is_edit"),
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(str(batch_id), lambda: self._count_new(batch_df, batch_id))

    def read(self) -> DataFrame:
        return self._table.read()

    def _count_new(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        seen = self._seen_in_hours_of(batch_df).filter(F.col("batch") < batch_id)
        unseen = materialize(batch_df.distinct().join(seen, "request", "left_anti"))
        fingerprints = unseen.select(
            "request", "hour_start", "day", F.lit(batch_id).alias("batch")
        )
        sorted_fingerprints = fingerprints.sortWithinPartitions(
            "day", "batch", "hour_start"
        )
        files.replace_partitions(sorted_fingerprints, self._seen, ["day", "batch"])
        return unseen.groupBy("hour_start", "lang").agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(is_view) AS n_human_views"),
            F.expr("count_if(is_edit) AS n_edit_requests"),
        )

    def _seen_in_hours_of(self, batch_df: DataFrame) -> DataFrame:
        hours = (
            batch_df.select("day", F.unix_seconds("hour_start")).distinct().collect()
        )
        folders = {files.partition_path(self._seen, ["day"], [day]) for day, _ in hours}
        existing = [folder for folder in folders if files.exists(self.spark, folder)]
        options = {"basePath": self._seen} if existing else {}
        seen = (
            self.spark.read.schema(_SEEN_REQUESTS_SCHEMA)
            .options(**options)
            .parquet(*existing)
        )
        hour_starts = ", ".join(
            f"timestamp_seconds({unix_time})" for _, unix_time in hours
        )
        return seen.filter(f"hour_start IN ({hour_starts})") if existing else seen


class CorpusVocabulary(StreamJob):
    """Counts tokens per corpus. All tokens are counted, but returned only from `min_count` up."""

    source_table = "session_lines"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_count: int = TrainingSettings.min_count,
    ) -> None:
        super().__init__(spark, path)
        schema = "lang string, token string, n bigint, n_lines bigint"
        self._table = DeltaTable(
            spark, f"{path}/tokens", schema, make_sum_merge("n", "n_lines")
        )
        self._min_count = min_count

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("lang", "line")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        all_and_distinct_expr = (
            "stack(2, false, read, true, array_distinct(read)) AS (once, tokens)"
        )
        counts = (
            batch_df.withColumn("read", tokenize_line("line"))
            .selectExpr("lang", all_and_distinct_expr)
            .selectExpr("lang", "once", "explode(tokens) AS token")
            .groupBy("lang", "token")
            .agg(F.expr("count_if(NOT once) AS n"), F.expr("count_if(once) AS n_lines"))
        )
        self._table.add(str(batch_id), lambda: counts)

    def read(self) -> DataFrame:
        return self._table.read().filter(F.col("n") >= self._min_count)


class ItemReaders(StreamJob):
    """Tracks each item's exact distinct client count and when it reached `min_readers`.

    Streaming state distinguishes an item's new clients from returning ones. To find the threshold
    time, the table keeps only the item's earliest `min_readers` clients: first-visit timestamps
    can only decrease, so any other client can enter that set only through a new view that is
    itself early enough.
    """

    source_table = "article_views"

    def __init__(
        self, spark: SparkSession, path: str, min_readers: int = ReaderRules.min_readers
    ) -> None:
        super().__init__(spark, path)
        schema = "id string, n_clients bigint, earliest array<struct<ts timestamp, client binary>>"
        self._table = DeltaTable(spark, f"{path}/items", schema, self._merge)
        self._min_readers = min_readers

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        group_keys = ("id", fingerprint(*CLIENT_COLUMNS).alias("client"))
        return track_groups(stream_df, group_keys, F.expr("min(ts) AS ts"))

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        visits = materialize(batch_df)
        count_deltas = visits.selectExpr("id", "bigint(is_new) AS n_clients")
        self._table.add(str(batch_id), lambda: self._per_item(count_deltas, visits))

    def _merge(self, deltas: DataFrame) -> DataFrame:
        visits = deltas.selectExpr("id", "inline(earliest)").groupBy("id", "client")
        return self._per_item(deltas, visits.agg(F.expr("min(ts) AS ts")))

    def _per_item(self, count_deltas: DataFrame, first_visits: DataFrame) -> DataFrame:
        counts = count_deltas.groupBy("id").agg(F.expr("sum(n_clients) AS n_clients"))
        timestamped_visits = first_visits.filter("ts IS NOT NULL")
        earliest = (
            top_n_per_group(
                timestamped_visits, ["id"], ["ts", "client"], self._min_readers
            )
            .groupBy("id")
            .agg(F.expr("sort_array(collect_list(struct(ts, client))) AS earliest"))
        )
        return counts.join(earliest, "id", "left")

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "id",
            "n_clients",
            f"n_clients >= {self._min_readers} AS supported",
            f"try_element_at(earliest, {self._min_readers}).ts AS supported_at",
        )
