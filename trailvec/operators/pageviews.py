"""Transform raw requests into article pageviews from eligible readers."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.text import prevent_inlining, extract_title
from trailvec.operators.redirects import select_article_redirects
from trailvec.operators.skew import (
    fits_broadcast,
    join_dimension,
    join_with_duplicates,
    materialize_for_size_estimate,
)
from trailvec.rules import LOG_DAY_COLUMNS, ReaderRules
from trailvec.sources.scratch import materialize


def is_human_view(rules: ReaderRules = ReaderRules()) -> Column:
    """True for a human pageview of the encyclopedia."""
    is_user_pageview = F.expr(
        "is_pageview AND webrequest_source = 'text' AND agent_type = 'user'"
    )
    return is_user_pageview & (
        F.col("normalized_host.project_class") == rules.site_class
    )


def is_edit(rules: ReaderRules = ReaderRules()) -> Column:
    """True for a request that opens an edit form."""
    return F.col("uri_query").contains(rules.edit_marker)


def has_article_title(rules: ReaderRules = ReaderRules()) -> Column:
    """True if `title` contains none of the non-article markers."""
    conditions = (~F.col("title").contains(marker) for marker in rules.title_markers)
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def filter_human_pageviews(
    requests: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Filter requests to human pageviews of the encyclopedia."""
    return requests.filter(is_human_view(rules))


def extract_article(requests: DataFrame) -> DataFrame:
    """Add the requested article's `lang` and `raw_title`, and drop requests without a title."""
    return requests.select(
        "*",
        F.expr("normalized_host.project AS lang"),
        prevent_inlining(extract_title(F.col("uri_path"))).alias("raw_title"),
    ).filter("raw_title != ''")


def resolve_redirects(views: DataFrame, redirects: DataFrame) -> DataFrame:
    """Add `title` by resolving `raw_title` through at most one redirect.

    A title with multiple redirect rows produces one view per row.
    """
    article_redirects = select_article_redirects(redirects).withColumnRenamed(
        "source", "raw_title"
    )
    joined = join_with_duplicates(
        views, article_redirects, ["lang", "raw_title"], "left"
    )
    return joined.withColumn("title", F.expr("coalesce(target, raw_title)")).drop(
        "target"
    )


def attach_item_ids(views: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Join views to `sitelinks` to add the item `id` and any other sitelink columns.

    Views of articles without an item are dropped.
    """
    return join_with_duplicates(views, sitelinks, ["lang", "title"])


def build_canonical_pageviews(
    requests: DataFrame,
    redirects: DataFrame,
    sitelinks: DataFrame,
    rules: ReaderRules = ReaderRules(),
) -> DataFrame:
    """Return human article views with redirects resolved and item ids attached."""
    return _map_views_to_items(
        extract_requested_articles(requests, rules), redirects, sitelinks
    )


def extract_requested_articles(
    requests: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Select the log day, client, `ts`, `lang` and decoded `raw_title` of human pageviews."""
    views = extract_article(filter_human_pageviews(requests, rules))
    return views.select(*LOG_DAY_COLUMNS, *rules.client, "ts", "lang", "raw_title")


def _map_views_to_items(
    views: DataFrame, redirects: DataFrame, sitelinks: DataFrame
) -> DataFrame:
    passthrough_cols = views.drop("raw_title").columns
    if fits_broadcast(redirects):
        mapped = attach_item_ids(resolve_redirects(views, redirects), sitelinks)
    else:
        # Apply both joins to the known titles first, so the request log is shuffled only once.
        aliases = select_article_redirects(redirects).selectExpr(
            "lang", "source AS raw_title"
        )
        known_titles = aliases.union(sitelinks.select("lang", "title")).distinct()
        title_lookup = attach_item_ids(
            resolve_redirects(known_titles, redirects), sitelinks
        )
        mapped = join_with_duplicates(views, title_lookup, ["lang", "raw_title"])
    return mapped.select(
        *passthrough_cols, "title", *sitelinks.drop("lang", "title").columns
    )


def find_editor_clients(
    requests: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Return clients that made any edit request, with their `n_edit_requests`."""
    edits = requests.filter(is_edit(rules))
    return edits.groupBy(*rules.client).agg(F.expr("count(*) AS n_edit_requests"))


def exclude_editors(
    views: DataFrame,
    editors: DataFrame,
    client_cols: Sequence[str] = ReaderRules.client,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Drop all views by editors. Clients with a null key column are ambiguous and never match."""
    editor_keys = materialize_for_size_estimate(editors.select(*client_cols))
    reader_views = join_dimension(
        views, editor_keys, client_cols, "left_anti", sample_from=sample_from
    )
    return reader_views.select(*views.columns)


def build_reader_pageviews(
    requests: DataFrame,
    redirects: DataFrame,
    sitelinks: DataFrame,
    rules: ReaderRules = ReaderRules(),
) -> DataFrame:
    """Return canonical pageviews for clients with no edits in `requests`.

    The log is scanned twice, for editors and for views. If a join needs a shuffle, the decoded
    views are materialized first, so that hot key detection reads only their key columns.
    """
    editors = materialize_for_size_estimate(
        find_editor_clients(requests, rules).select(*rules.client)
    )
    views = extract_requested_articles(requests, rules)
    if not all(map(fits_broadcast, (redirects, sitelinks, editors))):
        views = materialize(views)
    return exclude_editors(
        _map_views_to_items(views, redirects, sitelinks), editors, rules.client, views
    )


def with_client_fingerprints(
    requests: DataFrame, rules: ReaderRules
) -> tuple[DataFrame, ReaderRules]:
    """Return requests with a 128-bit client fingerprint, and rules that use it as the client key.

    This avoids shuffling long strings in jobs that do not output client identifiers.
    `client_is_known` is null if any of the original client columns is null.
    """
    null_flags = [F.isnull(name) for name in rules.client]
    key_cols = {
        f"client_key_{salt}": F.xxhash64(F.lit(salt), *null_flags, *rules.client)
        for salt in "ab"
    }
    key_cols["client_is_known"] = F.when(
        ~F.array_contains(F.array(*null_flags), True), True
    )
    return requests.withColumns(key_cols), replace(rules, client=tuple(key_cols))


def count_clients_per_item(
    views: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Compute exact `n_clients` and `n_views` per item, and set `supported` by `min_readers`."""
    return (
        views.groupBy("id", *rules.client)
        .count()
        .groupBy("id")
        .agg(F.expr("count(*) AS n_clients"), F.expr("sum(count) AS n_views"))
        .withColumn("supported", F.col("n_clients") >= rules.min_readers)
    )


def find_supported_items(
    views: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Return the ids of items with enough readers to publish without identifying anyone."""
    return materialize_for_size_estimate(
        count_clients_per_item(views, rules).filter("supported").select("id")
    )


def keep_supported_items(views: DataFrame, supported_items: DataFrame) -> DataFrame:
    """Filter views to the items returned by `find_supported_items`."""
    return join_dimension(views, supported_items, ["id"], "left_semi").select(
        *views.columns
    )


def find_disambiguation_pages(page_props: DataFrame) -> DataFrame:
    """Return the distinct (`lang`, `title`) of articles marked as disambiguation pages."""
    pages = page_props.filter("propname = 'disambiguation' AND page_namespace = 0")
    return pages.selectExpr("lang", "page_title AS title").dropna().distinct()


def mark_disambiguation(articles: DataFrame, page_props: DataFrame) -> DataFrame:
    """Add `is_ambiguous` to rows with a `lang` and `title`, independently for each language.

    Flagging the sitelinks, which propagate the flag to the views, avoids a join over all views.
    """
    pages = materialize_for_size_estimate(
        find_disambiguation_pages(page_props).withColumn("is_ambiguous", F.lit(True))
    )
    flagged = join_dimension(articles, pages, ["lang", "title"], "left")
    return flagged.selectExpr(*articles.columns, "is_ambiguous IS TRUE AS is_ambiguous")


def exclude_disambiguation(flagged_views: DataFrame) -> DataFrame:
    """Drop views flagged as disambiguation pages."""
    return flagged_views.filter("NOT is_ambiguous").drop("is_ambiguous")


def filter_titles(views: DataFrame, rules: ReaderRules = ReaderRules()) -> DataFrame:
    """Drop views whose title contains a non-article marker."""
    return views.filter(has_article_title(rules))


def filter_publishable_views(
    flagged_views: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Keep views of non-disambiguation articles whose item has enough readers.

    The input needs an `is_ambiguous` column. Readers are counted before any page is excluded, so
    the views are scanned twice. Per-client view count limits are applied downstream, in
    `trailvec.operators.histories`.
    """
    supported_items = find_supported_items(flagged_views, rules)
    publishable = keep_supported_items(
        filter_titles(exclude_disambiguation(flagged_views), rules), supported_items
    )
    # Applying the view count limits reads the result twice, so avoid recomputing a shuffle join.
    return publishable if fits_broadcast(supported_items) else materialize(publishable)
