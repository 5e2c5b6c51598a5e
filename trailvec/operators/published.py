"""Neighbour search and 2D layouts for models loaded from published text files.

Loaded rows have `file_name`, `rank`, `lang`, `token` and a unit `vector`. A model consists of all
rows with the same `lang` and dimension, across files. Unlike in a release, it may contain duplicate
tokens.
"""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.text import spaces_to_underscores
from trailvec.operators.layout import compute_component_layout
from trailvec.operators.neighbours import nearest
from trailvec.operators.ranking import top_n_per_group
from trailvec.operators.recommendations import with_item_token, with_neighbour_title
from trailvec.operators.skew import join_dimension
from trailvec.rules import (
    ALL_LANGUAGES,
    HIGH_SIMILARITY_THRESHOLD,
    NUM_NEIGHBOURS,
    SIMILARITY_THRESHOLD,
)
from trailvec.sources.scratch import materialize

MAX_CONCURRENT_LAYOUTS = 4

_LAYOUT_SCHEMA = """file_name string, rank bigint, lang string, dim int, token string,
    kept_variance double, x double, y double"""


def search_models(
    models: DataFrame,
    lookups: DataFrame,
    sitelinks: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_score: float | None = None,
) -> DataFrame:
    """Find neighbours for each lookup via every applicable `route`, in all matching models.

    The `id` route searches the item models by id, and `title` searches the language's models by
    title. `item` maps the title to an item, searches the item models and maps each result back to a
    `neighbour_title`; neighbours without one are dropped, leaving gaps in `position`. For a
    duplicate token, the last row is the query and all other rows remain candidates. Unless
    `min_score` is given, `item` uses `HIGH_SIMILARITY_THRESHOLD` and the other routes use
    `SIMILARITY_THRESHOLD`.
    """
    threshold, item_threshold = (
        (SIMILARITY_THRESHOLD, HIGH_SIMILARITY_THRESHOLD)
        if min_score is None
        else (min_score, min_score)
    )
    query_keys = ["model", "dim", "searched"]
    join_keys = ["model", "searched"]
    # Give each row a unique key that preserves the sort order of its token.
    vectors = models.selectExpr(
        "lang AS model",
        "size(vector) AS dim",
        "token AS searched",
        "concat_ws(' ', hex(token), rank, file_name) AS token",
        *("file_name", "rank", "vector"),
    ).filter("dim > 0")
    queries = materialize(_expand_lookup_routes(lookups, sitelinks))
    query_vectors = join_dimension(
        vectors, queries.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    deduplicated = top_n_per_group(
        query_vectors, query_keys, [F.desc("file_name"), F.desc("rank")], 1
    )
    search_inputs = (
        df.select(*query_keys, "token", "vector")
        for df in (materialize(deduplicated), vectors)
    )
    neighbours = nearest(
        *search_inputs, query_keys, n, threshold, within=["model", "dim"]
    ).withColumn(
        "neighbour", F.expr("string(unhex(substring_index(neighbour, ' ', 1)))")
    )
    matches = materialize(join_dimension(queries, neighbours, join_keys))
    item_matches = matches.filter(
        (F.col("route") == "item") & (F.col("score") > item_threshold)
    )
    return (
        with_neighbour_title(item_matches, sitelinks)
        .unionByName(matches.filter("route != 'item'"), allowMissingColumns=True)
        .selectExpr(
            *("lookup_id", "route", "model", "dim", "position", "neighbour"),
            "title AS neighbour_title",
            "score",
        )
    )


def _expand_lookup_routes(lookups: DataFrame, sitelinks: DataFrame) -> DataFrame:
    direct_routes = f"stack(2, 'id', '{ALL_LANGUAGES}', id, 'title', lang, title)"
    normalized = lookups.withColumn("title", spaces_to_underscores("title"))
    item_lookups = with_item_token(
        lookups.select("lookup_id", "lang", "title"), sitelinks
    )
    return (
        normalized.selectExpr(
            "lookup_id", "lang", f"{direct_routes} AS (route, model, searched)"
        )
        .union(
            item_lookups.selectExpr(
                "lookup_id", "lang", "'item'", f"'{ALL_LANGUAGES}'", "token"
            )
        )
        .dropna(subset=["model", "searched"])
    )


def compute_model_layouts(
    models: DataFrame, n_components: int, seed: int = 0
) -> DataFrame:
    """Return `x`, `y`, `dim` and `kept_variance` per row, via `compute_component_layout` per model."""
    vectors = models.withColumns(
        {"dim": F.size("vector"), "name": F.concat_ws(" ", "rank", "file_name")}
    )
    empty_layout = models.sparkSession.createDataFrame([], _LAYOUT_SCHEMA).limit(0)

    def compute_layout(lang: str, dim: int) -> DataFrame:
        model_vectors = vectors.filter((F.col("lang") == lang) & (F.col("dim") == dim))
        layout = compute_component_layout(
            model_vectors.withColumn("token", F.col("name")), n_components, seed=seed
        )
        points = materialize(
            layout.selectExpr("token AS name", "kept_variance", "x", "y")
        )
        return model_vectors.join(points, "name").select(*empty_layout.columns)

    model_keys = vectors.select("lang", "dim").distinct().collect()
    # A small model leaves most of the cluster idle, so process several models concurrently.
    with ThreadPoolExecutor(MAX_CONCURRENT_LAYOUTS) as pool:
        futures = [
            pool.submit(copy_context().run, compute_layout, *model_key)
            for model_key in model_keys
        ]
    return reduce(
        DataFrame.union, (future.result() for future in futures), empty_layout
    )
