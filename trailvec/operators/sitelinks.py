"""Lookups between articles and items, and data quality checks on the lookup tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.text import spaces_to_underscores
from trailvec.operators.pageviews import find_disambiguation_pages
from trailvec.operators.redirects import select_article_redirects
from trailvec.operators.skew import fits_broadcast, join_dimension
from trailvec.rules import ReaderRules


def article_items(sitelinks: DataFrame) -> DataFrame:
    """Deduplicate sitelinks by (`lang`, `title`), keeping the minimum `id`."""
    return sitelinks.groupBy("lang", "title").agg(F.expr("min(id) AS id"))


def item_titles(sitelinks: DataFrame) -> DataFrame:
    """Deduplicate sitelinks by (`lang`, `id`), keeping the minimum `title`."""
    return sitelinks.groupBy("lang", "id").agg(F.expr("min(title) AS title"))


def titles_to_items(queries: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Look up every `id` matching each query's (`lang`, `title`). Titles may contain spaces."""
    normalized = queries.withColumn("title", spaces_to_underscores("title"))
    return join_sitelinks(normalized, sitelinks, ["lang", "title"])


def items_to_titles(queries: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Look up every `title` matching each query's (`lang`, `id`)."""
    return join_sitelinks(queries, sitelinks, ["lang", "id"])


def join_sitelinks(
    queries: DataFrame,
    sitelinks: DataFrame,
    on: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda links: links.distinct(),
) -> DataFrame:
    """Join queries to the deduplicated sitelinks.

    If the queries fit within the broadcast threshold, a broadcast semi join filters the sitelinks
    during the scan, so only matching rows are shuffled for deduplication.
    """
    links = sitelinks.select("lang", "title", "id")
    if not fits_broadcast(queries):
        return join_dimension(queries, deduplicate(links), on)
    matched_links = links.join(F.broadcast(queries.select(*on)), list(on), "left_semi")
    return F.broadcast(queries).join(deduplicate(matched_links), list(on))


def find_excluded_articles(sitelinks: DataFrame, page_props: DataFrame) -> DataFrame:
    """Return the mapped articles excluded from all corpora, with one flag per exclusion reason."""
    word_marker, colon_marker = ReaderRules.title_markers
    disambiguation_pages = find_disambiguation_pages(page_props).withColumn(
        "marked", F.lit(True)
    )
    return (
        sitelinks.select("lang", "title")
        .distinct()
        .join(disambiguation_pages, ["lang", "title"], "left")
        .select(
            "lang",
            "title",
            F.isnotnull("marked").alias("by_property"),
            F.col("title").contains(word_marker).alias("by_word"),
            F.col("title").contains(colon_marker).alias("by_colon"),
        )
        .filter("by_property OR by_word OR by_colon")
    )


def find_duplicate_keys(redirects: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Return duplicate join keys, which fan out views or make lookups ambiguous."""
    redirect_keys = select_article_redirects(redirects).selectExpr(
        "lang",
        "'redirect_source' AS check_name",
        "source AS key_text",
        "target AS value",
    )
    sitelink_keys = sitelinks.selectExpr(
        "lang",
        "stack(2, 'sitelink_title', title, id, 'sitelink_item', id, title)"
        " AS (check_name, key_text, value)",
    )
    group_keys = ["check_name", "lang", "key_text"]
    return (
        redirect_keys.unionByName(sitelink_keys)
        .groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(*) AS n_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
        .filter("n_rows > 1")
    )
