"""Row-wise transformations of embedding models.

A model has one row per `token`, with its popularity `rank` and its `vector`. Several models
can share a DataFrame, keyed by `lang`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.vectors import is_nonzero
from trailvec.operators.ranking import number_rows, top_n_per_group
from trailvec.operators.sitelinks import item_titles
from trailvec.operators.skew import join_dimension
from trailvec.rules import ALL_LANGUAGES


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize each `vector` and add its original `norm`. Zero vectors stay zero."""
    # Dividing by a power of two near max(abs(x)) is exact and avoids overflow or underflow when squaring.
    max_abs = "greatest(array_max(vector), -array_min(vector), 1e-300)"
    sum_of_squares = (
        "aggregate(vector, 0D, (total, x) -> total + (x / _scale) * (x / _scale))"
    )
    unit_vector = "transform(vector, x -> if(_length = 0, 0D, x / _scale / _length))"
    return (
        vectors.withColumn(
            "_scale", F.expr(f"power(2, least(floor(log2({max_abs})), 1000))")
        )
        .withColumn("_length", F.expr(f"sqrt({sum_of_squares})"))
        .withColumn("norm", F.expr("_scale * _length"))
        .withColumn("vector", F.expr(unit_vector))
        .drop("_scale", "_length")
    )


def to_unit_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize each `vector` so that dot products are cosine similarities. Adds no columns."""
    return normalize_vectors(vectors).drop("norm")


def to_nonzero_unit_vectors(vectors: DataFrame) -> DataFrame:
    """Drop zero vectors and normalize the rest with `to_unit_vectors`."""
    return to_unit_vectors(vectors.filter(is_nonzero("vector")))


def top_tokens(models: DataFrame, n: int) -> DataFrame:
    """Return the `n` most popular tokens of each model, with their `position`."""
    return top_n_per_group(models, ["lang"], ["rank"], n)


def with_labels(models: DataFrame, sitelinks: DataFrame, lang: str = "en") -> DataFrame:
    """Add a readable `label`: an item's title in `lang`, or the token itself in a title model."""
    titles = item_titles(sitelinks.filter(F.col("lang") == lang)).selectExpr(
        "id AS token", "title"
    )
    label = F.when(F.col("lang") == ALL_LANGUAGES, F.col("title")).otherwise(
        F.col("token")
    )
    return models.join(titles, "token", "left").select(
        *models.columns, label.alias("label")
    )


def build_article_vectors(item_model: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Build one title model per language, assigning each article the vector of its item.

    An article mapped to several items uses the most popular one. Vectors are joined last so that
    the sort only shuffles keys.
    """
    items = item_model.selectExpr("token AS id", "rank AS item_rank", "vector")
    articles = (
        join_dimension(sitelinks, items.drop("vector"), ["id"])
        .groupBy("lang", "title")
        .agg(F.expr("min(struct(item_rank, id)) AS item"))
        .select("lang", "title", "item.*")
    )
    ranked = number_rows(articles, ["lang"], ["item_rank", "title"], "rank")
    with_vectors = join_dimension(ranked, items.drop("item_rank"), ["id"])
    return with_vectors.select("lang", "title", "id", "rank", "vector")
