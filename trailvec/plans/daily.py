"""Tables that are updated incrementally, one log day at a time.

Ingestion is idempotent: rerunning a day or resuming after an interruption never double-counts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.functions.times import log_day, logged_between
from trailvec.operators import sketches
from trailvec.operators.readership import count_daily_item_views
from trailvec.operators.spans import (
    build_activity_spans,
    merge_spans,
    find_extendable_sessions,
)
from trailvec.rules import CLIENT_COLUMNS, SessionRules
from trailvec.sources.delta_table import DeltaTable, make_sum_merge
from trailvec.sources.files import replace_partitions
from trailvec.sources.merged_table import MergedTable
from trailvec.sources.scratch import materialize, scratch_scope
from trailvec.sources.tables import CLIENT_SCHEMA


def list_log_days(views: DataFrame) -> list[date]:
    """Return the distinct log days in ascending order."""
    return sorted(row[0] for row in views.select(log_day()).distinct().collect())


class DailyItemViews:
    """View counts per item and day. Late-arriving rows update the counts for their event date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "id string, n_views bigint, n_late bigint, last_log_day date, view_day date"
        )
        self._table = MergedTable(spark, path, schema, "view_day")

    def read(self) -> DataFrame:
        """Return the current view counts."""
        return self._table.read().select(
            "view_day", "id", "n_views", "n_late", "last_log_day"
        )

    def take_in(self, views: DataFrame, day: date) -> None:
        """Upsert the counts for views logged on `day`."""

        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy("view_day", "id")
                .agg(
                    F.expr("sum(n_views) AS n_views"),
                    F.expr("sum(n_late) AS n_late"),
                    F.expr("max(last_log_day) AS last_log_day"),
                )
            )

        counts = count_daily_item_views(views.filter(logged_between(day, day)))
        self._table.upsert(day.isoformat(), counts, merge_counts)


class DailySessions:
    """Sessions per client, extended and merged as new and late-arriving views are ingested.

    Each day appends its new or changed sessions and retracts the ones they replace. Other stored
    sessions are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = SessionRules.gap_seconds,
    ) -> None:
        time_fields = "start_ts timestamp, end_ts timestamp"
        schema = f"{CLIENT_SCHEMA}, {time_fields}, n_views bigint, copies bigint"
        self._table = DeltaTable(spark, path, schema, make_sum_merge("copies"))
        self._gap = gap_seconds

    def read(self) -> DataFrame:
        """Return the current sessions."""
        return self._table.read().drop("copies")

    @scratch_scope()
    def take_in(self, views: DataFrame, day: date) -> None:
        """Merge the views logged on `day` into the stored sessions."""
        batch = views.filter(logged_between(day, day))

        def compute_delta() -> DataFrame | None:
            new_spans = materialize(
                build_activity_spans(batch, self._gap, F.expr("count(*) AS n_views"))
            )
            if new_spans.isEmpty():
                return None
            existing = self._table.read(
                lambda df: find_extendable_sessions(df, new_spans, self._gap)
            )
            merged = merge_spans(
                existing.unionByName(new_spans, allowMissingColumns=True),
                self._gap,
                F.expr("sum(n_views) AS n_views"),
                F.expr("bool_or(copies IS NULL) AS has_changed"),
                F.expr(
                    f"collect_list({_session_delta_sql(-1)}) FILTER (WHERE copies > 0) AS replaced"
                ),
            )
            delta_rows_sql = f"inline(array_append(replaced, {_session_delta_sql(1)}))"
            return merged.filter("has_changed").selectExpr(
                *CLIENT_COLUMNS, delta_rows_sql
            )

        self._table.add(day.isoformat(), compute_delta)


def _session_delta_sql(copies: int) -> str:
    return f"struct(start_ts, end_ts, n_views, {copies}L AS copies)"


class DailyReaderSketches:
    """HyperLogLog sketches per item and log day, for estimating distinct clients over date ranges."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def read(self, days: int = 3) -> DataFrame:
        """Estimate distinct clients per item and day over the trailing `days`, using only sketches."""
        reader = self._spark.read.schema("id string, sketch binary, log_day date")
        return sketches.estimate_rolling_readers(reader.parquet(self._path), days)

    def take_in(self, views: DataFrame, day: date | None = None) -> None:
        """Overwrite the sketch partition for `day`, or for every log day in `views` if None."""
        batch = views if day is None else views.filter(logged_between(day, day))
        replace_partitions(sketches.reader_sketches(batch), self._path, ["log_day"])
