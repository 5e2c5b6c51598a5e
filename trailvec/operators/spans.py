"""Sessions as time spans, which can be counted and merged without sorting individual views.

When a time bucket is as wide as the session gap, all of a client's views in it belong to one
session, so they are pre-aggregated before the first shuffle. Regardless of volume, a client has
at most one span per bucket: 336 per week at the default gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailvec.functions.times import SECONDS_PER_DAY, seconds_between, time_bucket
from trailvec.rules import CLIENT_COLUMNS, SessionRules


def build_activity_spans(
    views: DataFrame,
    gap_seconds: int,
    *agg_exprs: Column,
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Aggregate views per client and time bucket into `start_ts`, `end_ts` and `agg_exprs`."""
    return (
        views.filter("ts IS NOT NULL")
        .groupBy(*client, time_bucket("ts", gap_seconds).alias("slot"))
        .agg(F.expr("min(ts) AS start_ts"), F.expr("max(ts) AS end_ts"), *agg_exprs)
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame,
    gap_seconds: int,
    *agg_exprs: Column,
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Merge each client's spans that overlap or lie within the gap, applying `agg_exprs`."""
    return (
        _with_gap(spans, client)
        .withColumn("session_no", _session_number(gap_seconds, client))
        .groupBy(*client, "session_no")
        .agg(
            F.expr("min(start_ts) AS start_ts"),
            F.expr("max(end_ts) AS end_ts"),
            *agg_exprs,
        )
        .drop("session_no")
    )


def overlaps_span_days(
    spans: DataFrame,
    margin_seconds: int,
    start_col: str = "start_ts",
    end_col: str = "end_ts",
) -> Column:
    """Build a predicate for time ranges within `margin_seconds` of any day covered by `spans`.

    Uses plain comparisons so that predicate pushdown skips Parquet row groups from other days.
    """
    days = F.sequence(
        time_bucket("start_ts", SECONDS_PER_DAY), time_bucket("end_ts", SECONDS_PER_DAY)
    )
    covered_days = {
        day for (day,) in spans.select(F.explode(days)).distinct().collect()
    }
    range_starts = sorted(day for day in covered_days if day - 1 not in covered_days)
    range_ends = sorted(day + 1 for day in covered_days if day + 1 not in covered_days)
    predicates = (
        f"{end_col} >= timestamp_seconds({start_day * SECONDS_PER_DAY - margin_seconds})"
        f" AND {start_col} <= timestamp_seconds({end_day * SECONDS_PER_DAY + margin_seconds})"
        for start_day, end_day in zip(range_starts, range_ends)
    )
    return F.expr(" OR ".join(predicates) or "false")


def find_extendable_sessions(
    sessions: DataFrame,
    new_spans: DataFrame,
    gap_seconds: int,
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Return the sessions that `new_spans` might extend, filtered by client and date range."""
    client_key = F.struct(*client).alias("_client")
    candidates = sessions.filter(overlaps_span_days(new_spans, gap_seconds)).select(
        "*", client_key
    )
    return candidates.join(new_spans.select(client_key), "_client", "left_semi").drop(
        "_client"
    )


def sweep_session_gaps(
    views: DataFrame,
    gap_minutes: Sequence[int] = (5, 15, 30, 60, 1440),
    rules: SessionRules = SessionRules(),
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Count the total, too short, usable and too long sessions for each gap threshold."""
    spans = build_activity_spans(
        views, 60 * min(gap_minutes), F.expr("count(*) AS n"), client=client
    )
    session_numbers = {
        f"gap_{gap}": _session_number(60 * gap, client) for gap in gap_minutes
    }
    map_entries = ", ".join(f"{gap}, gap_{gap}" for gap in gap_minutes)
    is_usable = f"n BETWEEN {rules.min_length} AND {rules.max_length}"
    counts = (
        _with_gap(spans, client)
        .withColumns(session_numbers)
        .selectExpr(
            *client, "n", f"explode(map({map_entries})) AS (gap_minutes, session_no)"
        )
        .groupBy(*client, "gap_minutes", "session_no")
        .agg(F.expr("sum(n) AS n"))
        .groupBy("gap_minutes")
        .agg(
            F.expr("count(*) AS n_sessions"),
            F.expr(f"count_if(n < {rules.min_length}) AS n_single"),
            F.expr(f"count_if({is_usable}) AS n_usable"),
            F.expr(f"count_if(n > {rules.max_length}) AS n_too_long"),
            F.expr(f"sum(if({is_usable}, n, 0)) AS usable_views"),
        )
    )
    all_gaps = views.sparkSession.tvf.explode(F.lit(list(gap_minutes))).toDF(
        "gap_minutes"
    )
    return all_gaps.join(counts, "gap_minutes", "left").fillna(0)


def _with_gap(spans: DataFrame, client: Sequence[str]) -> DataFrame:
    """Add `pause`: seconds since the latest end of the client's earlier spans, or null if none."""
    window = Window.partitionBy(*client).orderBy("start_ts")
    latest_end = F.max("end_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("pause", seconds_between(latest_end, "start_ts"))


def _session_number(gap_seconds: int, client: Sequence[str]) -> Column:
    window = Window.partitionBy(*client).orderBy("start_ts")
    return F.count_if(F.col("pause") > gap_seconds).over(window)
