"""Reports on the raw request log: volumes, data quality, and rows dropped by the cleaning rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.hashing import fingerprint
from trailvec.functions.text import has_invalid_escape, extract_title
from trailvec.functions.times import log_day, utc_day
from trailvec.operators import pageviews
from trailvec.operators.ranking import top_n_per_group
from trailvec.operators.redirects import select_article_redirects, deduplicate_redirects
from trailvec.operators.skew import join_dimension, materialize_for_size_estimate
from trailvec.rules import CLIENT_COLUMNS, ReaderRules
from trailvec.sources.scratch import materialize

# Statuses of requests that downstream stages cannot use.
INVALID_STATUSES = ("no_time", "no_host", "no_path", "bad_escape")

# The cleaning rules in order. The first three apply to requests, the others to mapped views.
FUNNEL_STAGES = (
    "in_range",
    "human",
    "titled",
    "mapped",
    "readers",
    "supported",
    "unambiguous",
    "clean_titles",
    "bounded",
)


def compute_daily_volumes(requests: DataFrame) -> DataFrame:
    """Return request and pageview counts and the first and last timestamp for each log day."""
    return requests.groupBy(log_day().alias("log_day")).agg(
        F.expr("count(*) AS n_requests"),
        F.expr("count_if(is_pageview) AS n_pageviews"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
    )


def classify_request() -> Column:
    """Return a status expression naming the first data quality check a request fails, or `ok`."""
    is_host_missing = (
        "normalized_host.project IS NULL OR normalized_host.project_class IS NULL"
    )
    is_client_incomplete = " OR ".join(f"{field} IS NULL" for field in CLIENT_COLUMNS)
    return (
        F.when(F.isnull("ts"), "no_time")
        .when(F.expr(is_host_missing), "no_host")
        .when(F.isnull("uri_path"), "no_path")
        .when(has_invalid_escape(F.col("uri_path")), "bad_escape")
        .when(F.expr(is_client_incomplete), "partial_client")
        .when(utc_day("ts") < log_day(), "late")
        .otherwise("ok")
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that downstream stages would silently drop, with their `status`."""
    return requests.withColumn("status", classify_request()).filter(
        F.col("status").isin(*INVALID_STATUSES)
    )


def count_requests_by_status(requests: DataFrame) -> DataFrame:
    """Count rows (`n_rows`) and duplicates among them (`n_repeats`) per log day and status."""
    return (
        requests.groupBy(
            log_day().alias("log_day"),
            classify_request().alias("status"),
            fingerprint(*requests.columns),
        )
        .count()
        .groupBy("log_day", "status")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("sum(count - 1) AS n_repeats"))
    )


def count_title_views(requests: DataFrame, *keys: Column) -> DataFrame:
    """Count human pageviews by language, raw requested title and any additional `keys`."""
    views = pageviews.extract_article(pageviews.filter_human_pageviews(requests))
    return views.groupBy(*keys, "lang", "raw_title").agg(F.expr("count(*) AS n_views"))


def find_unmapped_titles(
    requests: DataFrame, redirects: DataFrame, sitelinks: DataFrame, n: int = 100
) -> DataFrame:
    """Return the `n` most viewed titles per language that have no item after one redirect hop."""
    unmapped = (
        _count_redirected_title_views(requests, select_article_redirects(redirects))
        .groupBy("lang", "title")
        .agg(F.expr("sum(n_views) AS n_views"))
        .join(
            sitelinks.select("lang", "title").distinct(), ["lang", "title"], "left_anti"
        )
    )
    ranked = top_n_per_group(unmapped, ["lang"], [F.desc("n_views"), "title"], n)
    return ranked.select("lang", "position", "title", "n_views")


def compute_redirect_traffic(requests: DataFrame, redirects: DataFrame) -> DataFrame:
    """Count direct and redirected views for every title that receives redirect traffic."""
    return (
        _count_redirected_title_views(
            requests, select_article_redirects(redirects).filter("source != target")
        )
        .groupBy("lang", "title")
        .agg(
            F.expr("sum(if(redirected, 0, n_views)) AS n_direct"),
            F.expr("sum(if(redirected, n_views, 0)) AS n_redirected"),
            F.expr("count_if(redirected) AS n_aliases"),
        )
        .filter("n_aliases > 0")
        .withColumn(
            "redirected_share", F.expr("n_redirected / (n_direct + n_redirected)")
        )
    )


def _count_redirected_title_views(
    requests: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Count views per requested title, then resolve redirects. Pre-aggregating avoids join skew."""
    targets = deduplicate_redirects(redirects).withColumnRenamed("source", "raw_title")
    return (
        count_title_views(requests)
        .filter("lang IS NOT NULL")
        .join(targets, ["lang", "raw_title"], "left")
        .selectExpr(
            "lang",
            "coalesce(target, raw_title) AS title",
            "target IS NOT NULL AS redirected",
            "n_views",
        )
    )


def request_funnel(
    requests: DataFrame,
    redirects: DataFrame,
    sitelinks: DataFrame,
    page_props: DataFrame,
    rules: ReaderRules = ReaderRules(),
) -> DataFrame:
    """Count the rows and distinct clients remaining after each of `FUNNEL_STAGES`.

    Each row is tagged with the stages it passes, so one aggregation by client covers all stages.
    """
    tagged = _assign_request_stages(requests, rules).unionByName(
        _assign_view_stages(requests, redirects, sitelinks, page_props, rules)
    )
    stages = list(enumerate(FUNNEL_STAGES, start=1))
    count_exprs = [
        f"count_if({i} BETWEEN entered AND passed) AS {name}" for i, name in stages[:-1]
    ]
    in_bounds = F.col("clean_titles").between(rules.min_views, rules.max_views)
    client_counts = (
        tagged.groupBy(*rules.client)
        .agg(*map(F.expr, count_exprs))
        .withColumn("bounded", F.when(in_bounds, F.col("clean_titles")).otherwise(0))
    )
    totals_sql = ", ".join(
        f"struct({i} AS stage_no, '{name}' AS stage, "
        f"coalesce(sum({name}), 0) AS n_rows, count_if({name} > 0) AS n_clients)"
        for i, name in stages
    )
    return client_counts.selectExpr(f"array({totals_sql}) AS stages").selectExpr(
        "inline(stages)"
    )


def _assign_request_stages(requests: DataFrame, rules: ReaderRules) -> DataFrame:
    titled_stage = F.when(
        extract_title(F.col("uri_path")) != "", _stage_number("titled")
    )
    human_stage = F.when(
        pageviews.is_human_view(rules), titled_stage.otherwise(_stage_number("human"))
    )
    last_stage = human_stage.otherwise(_stage_number("in_range")).alias("passed")
    return requests.select(
        *rules.client, _stage_number("in_range").alias("entered"), last_stage
    )


def _assign_view_stages(
    requests: DataFrame,
    redirects: DataFrame,
    sitelinks: DataFrame,
    page_props: DataFrame,
    rules: ReaderRules,
) -> DataFrame:
    editors = materialize_for_size_estimate(
        pageviews.find_editor_clients(requests, rules)
    )
    articles = materialize_for_size_estimate(
        pageviews.mark_disambiguation(sitelinks, page_props)
    )
    views = pageviews.build_canonical_pageviews(requests, redirects, articles, rules)
    views = materialize(
        join_dimension(
            views, editors, rules.client, "left", sample_from=requests
        ).select(
            *rules.client,
            "id",
            "is_ambiguous",
            pageviews.has_article_title(rules).alias("is_clean"),
            F.isnotnull("n_edit_requests").alias("by_editor"),
        )
    )
    items = pageviews.find_supported_items(views.filter("NOT by_editor"), rules)
    flagged = join_dimension(
        views, items.withColumn("supported", F.lit(True)), ["id"], "left"
    )
    last_stage = (
        F.when(F.col("by_editor"), _stage_number("mapped"))
        .when(F.isnull("supported"), _stage_number("readers"))
        .when(F.col("is_ambiguous"), _stage_number("supported"))
        .when(~F.col("is_clean"), _stage_number("unambiguous"))
        .otherwise(_stage_number("clean_titles"))
    )
    return flagged.select(
        *rules.client,
        _stage_number("mapped").alias("entered"),
        last_stage.alias("passed"),
    )


def _stage_number(name: str) -> Column:
    return F.lit(FUNNEL_STAGES.index(name) + 1)
