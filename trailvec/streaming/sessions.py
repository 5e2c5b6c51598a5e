"""Streaming job that incrementally builds a corpus of reading sessions from article views."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.functions.hashing import fingerprint
from trailvec.functions.times import time_bucket
from trailvec.operators.ranking import top_n_per_group
from trailvec.operators.skew import explode_copies, join_dimension
from trailvec.operators.spans import (
    build_activity_spans,
    merge_spans,
    overlaps_span_days,
    find_extendable_sessions,
)
from trailvec.operators.timelines import summarize_timelines
from trailvec.rules import CLIENT_COLUMNS, VIEW_SORT_COLUMNS, SessionRules
from trailvec.sources.delta_table import DeltaTable, make_sum_merge
from trailvec.sources.files import read_if_present, replace_partitions
from trailvec.sources.scratch import materialize
from trailvec.streaming.job import StreamJob

_VIEW_SCHEMA = (
    "client binary, ts timestamp, id string, lang string, title string, batch bigint"
)
_SESSION_SCHEMA = """client binary, start_ts timestamp, end_ts timestamp,
    spoiled boolean, ids array<string>, copies bigint"""
_CORPUS_SCHEMA = "line string, n_tokens int, copies bigint"
_SESSION_KEYS = ["client", "start_ts", "end_ts"]

_sum_copies = make_sum_merge("copies")


class ReadingSessions(StreamJob):
    """Publishes each valid session as a line of item ids, without timestamps or client identifiers.

    A late-arriving view can fall within any session, so views and sessions are stored under
    `private`, and only the sessions affected by a batch are recomputed. A session that contains a
    blocklisted item or exceeds the maximum length is marked `spoiled`. Further views cannot make it
    valid, so unbounded sessions, such as those from a gateway, are never recomputed. Each batch
    writes only the sessions and lines that it adds or retracts.
    """

    source_table = "article_views"

    def __init__(
        self, spark: SparkSession, path: str, rules: SessionRules = SessionRules()
    ) -> None:
        super().__init__(spark, path)
        self._rules = rules
        self._views = f"{path}/private/views"
        self._sessions = DeltaTable(
            spark, f"{path}/private/sessions", _SESSION_SCHEMA, _sum_copies
        )
        self._corpus = DeltaTable(spark, f"{path}/corpus", _CORPUS_SCHEMA, _sum_copies)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        timestamped_df = source_df.filter("ts IS NOT NULL")
        return timestamped_df.select(
            fingerprint(*CLIENT_COLUMNS).alias("client"), *VIEW_SORT_COLUMNS
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        replace_partitions(
            batch_df.withColumn("batch", F.lit(batch_id)), self._views, ["batch"]
        )
        views_df = self._stored_views().filter(F.col("batch") == batch_id)
        get_changes = cache(lambda: materialize(self._changes(views_df)))
        # Write the corpus first: a failure between writes leaves the sessions intact for a retry.
        self._corpus.add(str(batch_id), lambda: self._lines(get_changes()))
        self._sessions.add(str(batch_id), get_changes)

    def read(self) -> DataFrame:
        return explode_copies(self._corpus.read()).drop("copy")

    def _lines(self, sessions_df: DataFrame) -> DataFrame:
        valid_df = sessions_df.filter(
            f"NOT spoiled AND size(ids) >= {self._rules.min_length}"
        )
        return _sum_copies(
            valid_df.selectExpr(
                "array_join(ids, ' ') AS line", "size(ids) AS n_tokens", "copies"
            )
        )

    def _stored_views(self) -> DataFrame:
        return read_if_present(self.spark, self._views, _VIEW_SCHEMA)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the sessions that a batch adds (`copies` = 1) or retracts (`copies` = -1)."""
        gap_seconds = self._rules.gap_seconds
        has_blocklisted_item = F.bool_or(
            F.col("id").isin(*self._rules.blocklist)
        ).alias("spoiled")
        new_spans_df = materialize(
            build_activity_spans(
                batch_df, gap_seconds, has_blocklisted_item, client=["client"]
            )
        )
        extendable_df = materialize(
            self._sessions.read(
                lambda stored_df: find_extendable_sessions(
                    stored_df, new_spans_df, gap_seconds, ["client"]
                )
            )
        )
        sessions_df = materialize(
            merge_spans(
                extendable_df.unionByName(new_spans_df, allowMissingColumns=True),
                gap_seconds,
                F.expr("bool_or(spoiled) AS spoiled"),
                F.expr("if(count(*) = 1, first(ids), NULL) AS ids"),
                client=["client"],
            )
        )
        is_stale = F.expr("NOT spoiled AND ids IS NULL")
        current_df = sessions_df.filter(~is_stale).unionByName(
            self._reread(sessions_df.filter(is_stale))
        )
        retractions_df = extendable_df.withColumn("copies", -F.col("copies"))
        return _sum_copies(
            current_df.withColumn("copies", F.lit(1)).unionByName(retractions_df)
        )

    def _reread(self, sessions_df: DataFrame) -> DataFrame:
        """Recompute each session's `ids` from the stored views, collapsing page reloads."""
        gap_seconds = self._rules.gap_seconds
        max_length = self._rules.max_length
        views_df = self._stored_views().filter(
            overlaps_span_days(sessions_df, 0, "ts", "ts")
        )
        # Each (client, time bucket) pair belongs to at most one session, which allows an equi-join.
        time_buckets = F.explode(
            F.sequence(
                time_bucket("start_ts", gap_seconds), time_bucket("end_ts", gap_seconds)
            )
        )
        session_views_df = join_dimension(
            views_df.withColumn("slot", time_bucket("ts", gap_seconds)),
            sessions_df.select(*_SESSION_KEYS, time_buckets.alias("slot")),
            ["client", "slot"],
        )

        def aggregate_item_ids(timeline_df: DataFrame) -> DataFrame:
            # Keeping max_length + 1 views is enough to detect that a session exceeds the limit.
            deduplicated_df = timeline_df.filter("NOT title <=> previous.title")
            truncated_df = top_n_per_group(
                deduplicated_df, _SESSION_KEYS, VIEW_SORT_COLUMNS, max_length + 1
            )
            ids = F.sort_array(F.collect_list(F.struct("position", "id")))["id"]
            return truncated_df.groupBy(*_SESSION_KEYS).agg(ids.alias("ids"))

        recomputed_df = summarize_timelines(
            materialize(session_views_df),
            _SESSION_KEYS,
            VIEW_SORT_COLUMNS,
            aggregate_item_ids,
        )
        return recomputed_df.withColumn("spoiled", F.size("ids") > max_length)
