"""Item readership reports based on exact counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailvec.functions.times import log_day, utc_day
from trailvec.functions.vectors import is_nonzero
from trailvec.operators.pageviews import count_clients_per_item
from trailvec.operators.ranking import number_rows, top_n_per_group
from trailvec.operators.skew import join_dimension
from trailvec.rules import CLIENT_COLUMNS
from trailvec.sources.scratch import materialize

RANKS_PER_ROW = 10_000


def count_daily_item_views(views: DataFrame) -> DataFrame:
    """Count total and late-arriving views per item and view day, with the latest log day."""
    return (
        views.filter("ts IS NOT NULL")
        .select("id", utc_day("ts").alias("view_day"), log_day().alias("log_day"))
        .groupBy("view_day", "id")
        .agg(
            F.expr("count(*) AS n_views"),
            F.expr("count_if(log_day > view_day) AS n_late"),
            F.expr("max(log_day) AS last_log_day"),
        )
    )


def find_trending_items(
    views: DataFrame, n: int = 20, client_cols: Sequence[str] = CLIENT_COLUMNS
) -> DataFrame:
    """Return each day's top `n` items by day-over-day gain in distinct clients.

    The earliest day is excluded because it has no baseline.
    """
    daily_counts = materialize(
        views.filter("ts IS NOT NULL")
        .select(utc_day("ts").alias("view_day"), "id", *client_cols)
        .distinct()
        .groupBy("view_day", "id")
        .agg(F.expr("count(*) AS n_clients"))
    )
    previous_day_window = (
        Window.partitionBy("id").orderBy(F.unix_date("view_day")).rangeBetween(-1, -1)
    )
    trending = (
        daily_counts.withColumn(
            "previous_clients", F.sum("n_clients").over(previous_day_window)
        )
        .fillna(0)
        .withColumn("gain", F.expr("n_clients - previous_clients"))
        .filter("gain > 0")
        .filter(F.col("view_day") > daily_counts.select(F.min("view_day")).scalar())
    )
    return top_n_per_group(trending, ["view_day"], [F.desc("gain"), "id"], n).select(
        "view_day", "position", "id", "n_clients", "previous_clients", "gain"
    )


def rank_missing_articles(
    views: DataFrame, sitelinks: DataFrame, n: int = 100
) -> DataFrame:
    """For each language, return the `n` most widely read items that have no article in it.

    Items are ranked once. For a language with m articles, the top n missing items fall within the
    first m + n ranks, so cost scales with the sitelinks rather than with languages times items.
    """
    item_langs = materialize(sitelinks.select("id", "lang").distinct())
    lang_counts = item_langs.groupBy("id").agg(F.expr("count(*) AS n_langs"))
    items = (
        count_clients_per_item(views)
        .select("id", "n_clients")
        .join(lang_counts, "id", "left")
        .fillna(0)
    )
    ranked = materialize(number_rows(items, [], [F.desc("n_clients"), "id"], "rank"))
    candidate_ranks = (
        item_langs.groupBy("lang")
        .agg(F.expr(f"count(*) + {n} AS reach"))
        .selectExpr("*", f"explode(sequence(1L, reach, {RANKS_PER_ROW}L)) AS first")
        .repartition("lang", "first")
        .selectExpr(
            "lang",
            f"explode(sequence(first, least(reach, first + {RANKS_PER_ROW - 1}))) AS rank",
        )
    )
    existing_ranks = item_langs.join(ranked, "id").select("lang", "rank")
    missing_ranks = candidate_ranks.join(existing_ranks, ["lang", "rank"], "left_anti")
    return (
        top_n_per_group(missing_ranks, ["lang"], ["rank"], n)
        .join(ranked, "rank")
        .selectExpr("lang AS target_lang", "position", "id", "n_clients", "n_langs")
    )


def compute_vector_coverage(
    sitelinks: DataFrame, views: DataFrame, model: DataFrame
) -> DataFrame:
    """Count the articles and views per language whose item has a non-zero vector."""
    covered_items = model.filter(is_nonzero("vector")).selectExpr(
        "token AS id", "true AS covered"
    )
    article_counts = (
        join_dimension(sitelinks, covered_items, ["id"], "left")
        .groupBy("lang", "title")
        .agg(F.expr("bool_or(covered) AS covered"))
        .groupBy("lang")
        .agg(
            F.expr("count(*) AS n_articles"),
            F.expr("count_if(covered) AS n_covered_articles"),
        )
    )
    view_counts = (
        views.groupBy("lang", "id")
        .count()
        .join(covered_items, "id", "left")
        .groupBy("lang")
        .agg(
            F.expr("sum(count) AS n_views"),
            F.expr("sum(if(covered, count, 0)) AS n_covered_views"),
        )
    )
    counts = article_counts.join(view_counts, "lang", "full").fillna(0)
    return counts.withColumn(
        "view_coverage", F.try_divide("n_covered_views", "n_views")
    )
