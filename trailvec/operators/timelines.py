"""Skew-tolerant window computations over each client's time-ordered views.

A gateway can account for a third of all views, and a window partitioned by client would send
them all to one task. `summarize_timelines` handles this skew transparently for its callers.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailvec.functions.times import seconds_between, time_bucket
from trailvec.operators.ranking import top_n_per_group, with_bucket
from trailvec.operators.skew import estimate_salt_counts
from trailvec.rules import CLIENT_COLUMNS, VIEW_SORT_COLUMNS, SessionRules
from trailvec.sources.scratch import materialize

BUCKET_SECONDS = 30

# What a blocklisted item removes: nothing, its session, or its client's whole history.
BLOCKLIST_POLICIES = ("none", "session", "client")


def summarize_timelines(
    views: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    is_boundary: Column | None = None,
) -> DataFrame:
    """Pair each timestamped view with the previous view for its `keys`, then apply `summarize`.

    `summarize` receives the `keys` and `order_by` columns, `previous` (the previous view's
    `order_by` columns, or null) and `copies` (the number of identical views the row represents).
    If `is_boundary` is given, it also receives `stretch`, a segment number that starts at 1 and
    increments at every view where `is_boundary` is true.

    Regular clients need one shuffle, which `summarize` can reuse. Views of hot clients are instead
    deduplicated with counts and split into short time buckets. `summarize` is applied to the two
    groups separately, so it must not aggregate across keys.
    """
    valid_views = views.filter("ts IS NOT NULL").select(*keys, *order_by)
    start_flag = (
        None
        if is_boundary is None
        else (F.isnull("previous") | is_boundary).cast("long")
    )
    salt_count = estimate_salt_counts(valid_views, keys)
    if salt_count is None:
        return summarize(_lag_unbucketed(valid_views, keys, order_by, start_flag))
    is_hot = salt_count > 1
    regular = summarize(
        _lag_unbucketed(valid_views.filter(~is_hot), keys, order_by, start_flag)
    )
    return regular.unionByName(
        summarize(_lag_bucketed(valid_views.filter(is_hot), keys, order_by, start_flag))
    )


def _lag_unbucketed(
    views: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    start_flag: Column | None,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    previous = F.lag(F.struct(*order_by)).over(window)
    lagged = views.withColumns({"copies": F.expr("1L"), "previous": previous})
    return (
        lagged
        if start_flag is None
        else lagged.withColumn("stretch", F.sum(start_flag).over(window))
    )


def _lag_bucketed(
    views: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    start_flag: Column | None,
) -> DataFrame:
    """Compute lags per time bucket, then propagate state across buckets using their summaries."""
    view_counts = materialize(
        views.groupBy(*keys, *order_by).agg(F.expr("count(*) AS copies"))
    )
    view = F.struct(*order_by)
    increment = F.lit(0) if start_flag is None else F.coalesce(start_flag, F.lit(0))
    bucket_window = Window.partitionBy("_slice").orderBy(*order_by)
    lagged = (
        with_bucket(view_counts, keys, time_bucket("ts", BUCKET_SECONDS))
        .withColumn("previous", F.lag(view).over(bucket_window))
        .withColumn(
            "stretch",
            F.sum(increment * F.isnotnull("previous").cast("int")).over(bucket_window),
        )
    )
    key_window = Window.partitionBy("_slice.owner").orderBy("_slice.no")
    segment_offset = F.sum(increment + F.col("rises")).over(key_window) - F.col("rises")
    bucket_summaries = (
        lagged.groupBy("_slice")
        .agg(
            F.min(view).alias("first"),
            F.max(view).alias("last"),
            F.max("stretch").alias("rises"),
        )
        .select(
            "_slice",
            "first.*",
            "rises",
            F.lag("last").over(key_window).alias("previous"),
        )
        .select(
            "_slice",
            F.col("previous").alias("_previous"),
            segment_offset.alias("_stretch"),
        )
    )
    adjustments = {
        "previous": "coalesce(previous, _previous)",
        "stretch": "stretch + _stretch",
    }
    adjusted = (
        lagged.join(bucket_summaries, "_slice")
        .withColumns({name: F.expr(sql) for name, sql in adjustments.items()})
        .drop("_slice", "_previous", "_stretch")
    )
    return adjusted.drop("stretch") if start_flag is None else adjusted


def _seconds_since_previous() -> Column:
    return seconds_between("previous.ts", "ts")


def collapse_repeats(
    views: DataFrame, client: Sequence[str] = CLIENT_COLUMNS
) -> DataFrame:
    """Collapse consecutive views of a title into the first view, with `run_no` and `run_length`."""

    def aggregate_runs(lagged: DataFrame) -> DataFrame:
        return (
            lagged.groupBy(*client, "stretch")
            .agg(
                F.min(F.struct(*VIEW_SORT_COLUMNS)).alias("first"),
                F.expr("sum(copies) AS run_length"),
            )
            .selectExpr(*client, "stretch AS run_no", "first.*", "run_length")
        )

    return summarize_timelines(
        views,
        client,
        VIEW_SORT_COLUMNS,
        aggregate_runs,
        F.expr("title != previous.title"),
    )


def sessionize(
    views: DataFrame,
    gap_seconds: int = SessionRules.gap_seconds,
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Return one row per session, with its number, time range, and view and distinct item counts."""

    def aggregate_sessions(lagged: DataFrame) -> DataFrame:
        return lagged.groupBy(*client, F.expr("stretch AS session_no")).agg(
            F.expr("min(ts) AS start_ts"),
            F.expr("max(ts) AS end_ts"),
            F.expr("sum(copies) AS n_views"),
            F.expr("count(DISTINCT id) AS n_items"),
        )

    return summarize_timelines(
        views,
        client,
        ["ts", "id"],
        aggregate_sessions,
        _seconds_since_previous() > gap_seconds,
    )


def count_language_switches(
    views: DataFrame,
    gap_seconds: int = SessionRules.gap_seconds,
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Count how often the next view in a session is the same item in another language."""

    def filter_switches(lagged: DataFrame) -> DataFrame:
        switches = lagged.filter("id = previous.id AND lang != previous.lang")
        return switches.filter(_seconds_since_previous() <= gap_seconds)

    return (
        summarize_timelines(views, client, ["ts", "id", "lang"], filter_switches)
        .groupBy(F.expr("previous.lang AS from_lang"), F.expr("lang AS to_lang"))
        .agg(
            F.expr("count(*) AS n_switches"),
            F.count_distinct(F.struct(*client)).alias("n_clients"),
            F.expr("count(DISTINCT id) AS n_items"),
        )
    )


def compute_gap_quantiles(
    views: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 99),
    gap_seconds: int = SessionRules.gap_seconds,
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Compute quantiles of the gaps between a client's consecutive views within each language.

    Quantiles are computed from a histogram. Gaps are whole seconds, so the histogram is mergeable
    and its size depends on the date range rather than the number of views.
    """

    def extract_gaps(lagged: DataFrame) -> DataFrame:
        weighted_gaps_sql = "stack(2, pause, 1L, 0L, copies - 1) AS (gap, n)"
        gaps = lagged.withColumn("pause", _seconds_since_previous()).selectExpr(
            "lang", weighted_gaps_sql
        )
        return gaps.filter("gap IS NOT NULL AND n > 0")

    histogram = (
        summarize_timelines(views, [*client, "lang"], ["ts"], extract_gaps)
        .groupBy("lang", "gap")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY lang ORDER BY gap) AS so_far",
            "sum(n) OVER (PARTITION BY lang) AS total",
        )
    )
    return histogram.groupBy("lang").agg(
        F.expr("sum(n) AS n_gaps"),
        F.expr(f"sum(if(gap > {gap_seconds}, n, 0)) AS n_over_limit"),
        *(
            F.expr(f"min(if(so_far * 100 >= total * {p}, gap, NULL)) AS p{p}")
            for p in percentiles
        ),
    )


def compute_blocklist_impact(
    views: DataFrame,
    rules: SessionRules = SessionRules(),
    client: Sequence[str] = CLIENT_COLUMNS,
) -> DataFrame:
    """Count the usable sessions, views, clients and items left by each of `BLOCKLIST_POLICIES`."""
    is_blocklisted = F.col("id").isin(*rules.blocklist)

    def find_usable_sessions(lagged: DataFrame) -> DataFrame:
        # Keeping max_length + 1 rows, blocklisted first, is enough for the length and blocklist checks.
        session_keys = [*client, "stretch"]
        return (
            top_n_per_group(
                lagged,
                session_keys,
                [is_blocklisted.desc(), "id"],
                rules.max_length + 1,
            )
            .groupBy(*session_keys)
            .agg(
                F.expr("sum(copies) AS n_views"),
                F.expr("collect_set(id) AS ids"),
                F.bool_or(is_blocklisted).alias("in_session"),
            )
            .withColumn(
                "in_history", F.bool_or("in_session").over(Window.partitionBy(*client))
            )
            .filter(F.col("n_views").between(rules.min_length, rules.max_length))
        )

    sessions = summarize_timelines(
        views,
        client,
        ["ts", "id"],
        find_usable_sessions,
        _seconds_since_previous() > rules.gap_seconds,
    )
    policies = F.lit(list(BLOCKLIST_POLICIES))
    num_policies_passed = F.expr(
        "CASE WHEN in_session THEN 1 WHEN in_history THEN 2 ELSE 3 END"
    )
    counts = (
        sessions.withColumn(
            "policy", F.explode(F.slice(policies, 1, num_policies_passed))
        )
        .selectExpr("*", "posexplode(ids) AS (place, id)")
        .groupBy("policy")
        .agg(
            F.expr("count_if(place = 0) AS n_sessions"),
            F.expr("sum(if(place = 0, n_views, 0)) AS n_views"),
            F.count_distinct(F.struct(*client)).alias("n_clients"),
            F.expr("count(DISTINCT id) AS n_items"),
        )
    )
    all_policies = views.sparkSession.tvf.explode(policies).toDF("policy")
    return all_policies.join(counts, "policy", "left").fillna(0)
