"""Compare embedding models: title against item models, and one release against another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.vectors import dot
from trailvec.operators.linear import solve_orthogonal_procrustes, mapped
from trailvec.operators.neighbours import build_neighbour_table
from trailvec.operators.sitelinks import article_items
from trailvec.operators.skew import join_dimension
from trailvec.operators.vectors import to_nonzero_unit_vectors
from trailvec.rules import ALL_LANGUAGES, NUM_NEIGHBOURS, SIMILARITY_THRESHOLD
from trailvec.sources.scratch import materialize


def compute_neighbour_overlap(
    models: DataFrame,
    sitelinks: DataFrame,
    lang: str,
    n: int = NUM_NEIGHBOURS,
    min_score: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Compute the Jaccard overlap of each article's neighbours in the language and item models."""
    is_title_model = F.col("lang") == lang
    is_item_model = F.col("lang") == ALL_LANGUAGES
    neighbours = materialize(
        build_neighbour_table(
            models.filter(is_title_model | is_item_model), n, min_score
        )
    )
    items = article_items(sitelinks.filter(is_title_model)).select("title", "id")
    title_neighbours = (
        join_dimension(
            neighbours.filter(is_title_model),
            items.toDF("neighbour", "id"),
            ["neighbour"],
        )
        .groupBy(F.expr("token AS title"))
        .agg(F.expr("collect_set(id) AS by_title"))
    )
    item_neighbours = (
        neighbours.filter(is_item_model)
        .groupBy(F.expr("token AS id"))
        .agg(F.expr("collect_set(neighbour) AS by_item"))
    )
    titles = models.filter(is_title_model).selectExpr("token AS title")
    articles = titles.join(items, "title").join(title_neighbours, "title", "left")
    known_items = (
        models.filter(is_item_model)
        .selectExpr("token AS id")
        .join(item_neighbours, "id", "left")
    )
    jaccard = F.expr("try_divide(n_shared, n_title_model + n_item_model - n_shared)")
    return (
        join_dimension(articles, known_items, ["id"], sample_from=items)
        .selectExpr(
            "title",
            "id",
            "array_size(by_title) AS n_title_model",
            "array_size(by_item) AS n_item_model",
            "array_size(array_intersect(by_title, by_item)) AS n_shared",
        )
        .fillna(0)
        .withColumn("jaccard", jaccard)
    )


def join_shared_tokens(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return tokens with nonzero vectors in both models, with unit vectors `old` and `new`."""
    old_vectors = to_nonzero_unit_vectors(previous).selectExpr("token", "vector AS old")
    return old_vectors.join(
        to_nonzero_unit_vectors(current).selectExpr("token", "vector AS new"), "token"
    )


def compute_neighbour_drift(
    previous: DataFrame, current: DataFrame, n: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each shared token's nearest neighbour in both models and its top-`n` overlap count."""
    shared_tokens = materialize(join_shared_tokens(previous, current))
    models = shared_tokens.selectExpr(
        "token", "stack(2, 'old', old, 'new', new) AS (lang, vector)"
    )
    nearest_template = (
        "max(if(lang = '{0}' AND position = 1, neighbour, NULL)) AS {0}_nearest"
    )
    drift = (
        build_neighbour_table(models, n, None)
        .groupBy("token")
        .agg(
            F.expr(nearest_template.format("old")),
            F.expr(nearest_template.format("new")),
            F.expr("int(count(*) - size(collect_set(neighbour))) AS n_shared"),
        )
    )
    return shared_tokens.select("token").join(drift, "token", "left").fillna(0)


def align_model(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Align all of `previous` to `current` using orthogonal Procrustes (rotation or reflection)."""
    rotation = solve_orthogonal_procrustes(
        join_shared_tokens(previous, current), "old", "new"
    )
    return (
        previous
        if rotation is None
        else previous.withColumn("vector", mapped("vector", rotation))
    )


def agreement(aligned: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each shared token's vectors in two aligned models."""
    return join_shared_tokens(aligned, current).select(
        "token", dot("old", "new").alias("agreement")
    )
