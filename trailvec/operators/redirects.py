"""Select, deduplicate and resolve article redirects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.operators.skew import join_dimension
from trailvec.sources.scratch import materialize


def select_article_redirects(redirects: DataFrame) -> DataFrame:
    """Return article-to-article redirects as (`lang`, `source`, `target`), including duplicates."""
    article_redirects = redirects.filter(
        "rd_from_page_namespace = 0 AND rd_to_page_namespace = 0"
    )
    return article_redirects.selectExpr(
        "lang", "rd_from_page_title AS source", "rd_to_page_title AS target"
    )


def deduplicate_redirects(edges: DataFrame) -> DataFrame:
    """Keep the smallest non-null `target` for each (`lang`, `source`)."""
    valid_edges = edges.filter("target IS NOT NULL")
    return valid_edges.groupBy("lang", "source").agg(F.expr("min(target) AS target"))


def resolve_chains(redirects: DataFrame) -> DataFrame:
    """Resolve each redirect to its `final_title` and number of `hops`, or flag it as `endless`.

    Uses pointer doubling: each unresolved source advances to its target's current target, so a
    chain of n hops takes about log2(n) iterations. If an iteration resolves no sources, all
    remaining chains end in cycles.
    """
    edges = materialize(deduplicate_redirects(select_article_redirects(redirects)))
    sources = edges.selectExpr("lang", "source AS target", "false AS done")
    frontier = materialize(
        join_dimension(edges, sources, ["lang", "target"], "left").selectExpr(
            "lang", "source", "target", "1L AS hops", "coalesce(done, true) AS done"
        )
    )
    resolved = frontier.filter("done")
    while _is_advancing(frontier):
        unresolved = frontier.filter("NOT done")
        next_hops = resolved.unionByName(unresolved).selectExpr(
            "lang", "source AS target", "struct(target, hops, done) AS next"
        )
        frontier = materialize(
            join_dimension(unresolved, next_hops, ["lang", "target"]).selectExpr(
                "lang", "source", "next.target", "hops + next.hops AS hops", "next.done"
            )
        )
        resolved = resolved.unionByName(frontier.filter("done"))
    return resolved.unionByName(frontier.filter("NOT done")).selectExpr(
        "lang",
        "source AS title",
        "if(done, target, NULL) AS final_title",
        "CAST(if(done, hops, NULL) AS int) AS hops",
        "NOT done AS endless",
    )


def _is_advancing(frontier: DataFrame) -> bool:
    """Return whether the latest iteration resolved some, but not all, remaining sources."""
    return bool(frontier.selectExpr("bool_or(done) AND NOT bool_and(done)").first()[0])
