"""Article recommendations for any language, based on the shared item model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.text import underscores_to_spaces, spaces_to_underscores
from trailvec.operators.neighbours import RowIndexGroups, nearest, build_neighbour_table
from trailvec.operators.redirects import select_article_redirects
from trailvec.operators.sitelinks import article_items, item_titles, join_sitelinks
from trailvec.operators.skew import join_dimension
from trailvec.operators.vectors import to_nonzero_unit_vectors, to_unit_vectors
from trailvec.rules import (
    HIGH_SIMILARITY_THRESHOLD,
    NUM_NEIGHBOURS,
    SIMILARITY_THRESHOLD,
)
from trailvec.sources.scratch import materialize


def find_similar_titles(
    queries: DataFrame,
    sitelinks: DataFrame,
    item_model: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_score: float = HIGH_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find related articles in the same language for each query (`lookup_id`, `lang`, `title`).

    The `n` nearest items are selected first. Those without an article in the language are then
    dropped, leaving gaps in `position`.
    """
    seeds = with_item_token(queries.select("lookup_id", "lang", "title"), sitelinks)
    vectors = item_model.select("token", "vector")
    query_vectors = to_unit_vectors(
        vectors.join(seeds.select("token").distinct(), "token", "left_semi")
    )
    neighbours = nearest(
        query_vectors, to_unit_vectors(vectors), ["token"], n, min_score
    )
    with_titles = with_neighbour_title(
        join_dimension(seeds, neighbours, ["token"]), sitelinks
    )
    return with_titles.selectExpr(
        "lookup_id", "position", "neighbour AS id", "title", "score"
    )


def recommend_related_articles(
    sitelinks: DataFrame,
    item_model: DataFrame,
    n: int = 3,
    min_score: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """For each article, return the `n` nearest items that have an article in the same language."""
    unit_vectors = to_unit_vectors(item_model.select("token", "vector"))
    items = materialize(
        sitelinks.selectExpr("lang", "id AS token")
        .distinct()
        .join(unit_vectors, "token")
    )
    neighbours = nearest(items, items, ["lang", "token"], n, min_score, within=["lang"])
    related = with_neighbour_title(neighbours, sitelinks).withColumnsRenamed(
        {"token": "id", "neighbour": "related_id", "title": "related_title"}
    )
    return join_dimension(
        article_items(sitelinks), related, ["lang", "id"], sample_from=sitelinks
    ).select("lang", "title", "position", "related_id", "related_title", "score")


def suggest_translations(
    queries: DataFrame,
    sitelinks: DataFrame,
    item_model: DataFrame,
    n: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return each seed article's `n` nearest items that exist in `lang` but not `target_lang`."""
    vectors = item_model.select("token", "vector")
    lookups = queries.select("lookup_id", "lang", "title", "target_lang")
    seeds = with_item_token(lookups.filter("lang != target_lang"), sitelinks)
    seeds = materialize(
        join_dimension(seeds, to_nonzero_unit_vectors(vectors), ["token"])
    )
    candidates = (
        sitelinks.groupBy(F.expr("id AS token"))
        .agg(F.expr("collect_set(lang) AS langs"))
        .join(to_unit_vectors(vectors), "token")
        .selectExpr("*", "explode(langs) AS lang")
    )
    neighbours = nearest(
        seeds,
        candidates,
        ["lookup_id", "lang"],
        n,
        within=["lang"],
        pairing=_group_missing_by_target_lang,
    )
    return with_neighbour_title(neighbours, sitelinks).selectExpr(
        "lookup_id", "position", "neighbour AS id", "title AS source_title", "score"
    )


def _group_missing_by_target_lang(
    seeds: pa.Table, candidates: pa.Table
) -> RowIndexGroups:
    """Pair the seeds of each target language with the candidates missing from that language."""
    langs = candidates["langs"].combine_chunks()
    for target_lang in seeds["target_lang"].unique():
        existing_indices = langs.value_parent_indices().filter(
            pc.equal(langs.flatten(), target_lang)
        )
        seed_indices = np.flatnonzero(
            pc.equal(seeds["target_lang"], target_lang).to_numpy()
        )
        yield seed_indices, np.setdiff1d(
            np.arange(len(candidates)), existing_indices.to_numpy()
        )


def suggest_links(
    site_pages: DataFrame,
    sitelinks: DataFrame,
    redirects: DataFrame,
    item_model: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_score: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find neighbours mentioned in an article's lead but not linked directly or via a redirect."""
    neighbours = build_neighbour_table(item_model, n, min_score).selectExpr(
        "token AS id", "neighbour", "score"
    )
    articles = article_items(sitelinks).withColumnRenamed("title", "page_title")
    article_neighbours = join_dimension(
        articles, neighbours, ["id"], sample_from=sitelinks
    )
    # Aggregate each article's few targets first, so its text is shuffled only once.
    target_struct = "struct(neighbour AS target_id, title AS target_title, score)"
    targets = (
        with_neighbour_title(article_neighbours, sitelinks)
        .filter("title != page_title")
        .groupBy("lang", "page_title")
        .agg(F.expr(f"collect_list({target_struct}) AS targets"))
    )
    mentions = materialize(
        join_dimension(
            site_pages.filter("page_namespace = 0"), targets, ["lang", "page_title"]
        )
        .selectExpr("lang", "page_title", "inline(targets)", "lead_text", "links")
        .filter(F.contains("lead_text", underscores_to_spaces("target_title")))
        .filter("array_contains(links, target_title) IS NOT TRUE")
        .drop("lead_text")
        .distinct()
    )
    links = mentions.selectExpr(
        "lang",
        "page_title",
        "target_id",
        "explode(links) AS source",
        "target_title AS target",
    )
    article_redirects = select_article_redirects(redirects).distinct()
    redirected_links = join_dimension(
        links, article_redirects, ["lang", "source", "target"], "left_semi"
    )
    return mentions.drop("links").join(
        redirected_links, ["lang", "page_title", "target_id"], "left_anti"
    )


def with_item_token(queries: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Replace each query's `title` with the `token` of its item."""
    normalized = queries.withColumn("title", spaces_to_underscores("title"))
    matched = join_sitelinks(normalized, sitelinks, ["lang", "title"], article_items)
    return matched.drop("title").withColumnRenamed("id", "token")


def with_neighbour_title(neighbours: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Add the `title` of each `neighbour` in `lang`, dropping neighbours without one."""
    neighbour_items = materialize(
        neighbours.drop("id").withColumnRenamed("neighbour", "id")
    )
    with_titles = join_sitelinks(
        neighbour_items, sitelinks, ["lang", "id"], item_titles
    )
    return with_titles.withColumnRenamed("id", "neighbour")
