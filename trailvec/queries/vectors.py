"""Queries on the stored models: file I/O, search, recommendations, comparisons and 2D layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.functions.text import underscores_to_spaces, spaces_to_underscores
from trailvec.operators import (
    clustering,
    comparison,
    graphs,
    index,
    layout,
    linear,
    neighbours,
    published,
    recommendations,
    vector_text,
    vectors,
)
from trailvec.operators.ranking import number_rows, sort_globally
from trailvec.operators.skew import join_dimension
from trailvec.plans import models
from trailvec.queries.current import read_item_model
from trailvec.rules import ALL_LANGUAGES
from trailvec.sources import text
from trailvec.sources.index_files import read_index
from trailvec.sources.scratch import materialize, create_scratch_folder
from trailvec.sources.tables import EMBEDDING_DIM, read_language, read_table

ARCHIVE_LAYOUT_COMPONENTS = 10


def export_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model as text and read its lines back in order."""
    path = models.export_text(
        read_table(spark, data_dir, "token_vectors"), create_scratch_folder(spark)
    )
    return text.read_documents(spark, path).withColumnRenamed("file_name", "lang")


def load_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the archived text models as unit vectors with their ranks."""
    archive = read_table(spark, data_dir, "vector_lines")
    scratch_dir = create_scratch_folder(spark)
    models.load_text(spark, _unpack_archive(archive, scratch_dir), scratch_dir)
    return _with_lang(models.read_loaded(spark, scratch_dir), archive)


def search_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the archived text models by each lookup's item id, title, and title's item id."""
    lookups, sitelinks = (
        read_table(spark, data_dir, name) for name in ("lookups", "sitelinks")
    )
    return published.search_models(
        _load_archived_models(spark, data_dir), lookups, sitelinks
    )


def map_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a nonlinear 2D layout of each archived model from its top 10 principal components."""
    return published.compute_model_layouts(
        _load_archived_models(spark, data_dir), ARCHIVE_LAYOUT_COMPONENTS
    )


def compact_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archived text models to binary and report the completeness of each."""
    scratch_dir = create_scratch_folder(spark)
    text_dir = _unpack_archive(read_table(spark, data_dir, "vector_lines"), scratch_dir)
    return models.load_text(spark, text_dir, scratch_dir, normalize=False)


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize every stored vector and return it with its original norm."""
    normalized = vectors.normalize_vectors(read_table(spark, data_dir, "token_vectors"))
    return normalized.select("lang", "token", "rank", "norm", "vector")


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 20 most frequent tokens with a readable label."""
    top_vectors = vectors.top_tokens(read_table(spark, data_dir, "token_vectors"), 20)
    labelled = vectors.with_labels(
        top_vectors, read_table(spark, data_dir, "sitelinks")
    )
    return labelled.select("lang", "position", "token", "label", "vector")


def article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a title model for each language by joining articles to their item vectors."""
    sitelinks = read_table(spark, data_dir, "sitelinks")
    return vectors.build_article_vectors(read_item_model(spark, data_dir), sitelinks)


def similar_to_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours of each item id and English title in `lookups`."""
    lookups = read_table(spark, data_dir, "lookups").withColumn(
        "title", spaces_to_underscores("title")
    )
    unpivot_expr = f"stack(2, '{ALL_LANGUAGES}', id, 'en', if(lang = 'en', title, NULL)) AS (lang, token)"
    queries = lookups.selectExpr("lookup_id", unpivot_expr).dropna()
    matches = neighbours.search_by_token(
        queries, read_table(spark, data_dir, "token_vectors")
    )
    return matches.selectExpr(
        "lookup_id", "lang AS model", "position", "neighbour", "score"
    )


def similar_to_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours of each raw query vector, excluding the top match."""
    queries = read_table(spark, data_dir, "lookups").select("lookup_id", "vector")
    return neighbours.search_by_vector(
        queries, read_item_model(spark, data_dir), EMBEDDING_DIM
    )


def neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 10 nearest neighbours of every token in every model."""
    return neighbours.build_neighbour_table(
        read_table(spark, data_dir, "token_vectors")
    )


def approx_neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 10 approximate nearest neighbours without scoring all pairs."""
    matches = index.build_approximate_neighbour_table(read_item_model(spark, data_dir))
    return matches.select("token", "neighbour", "position", "score")


def indexed_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index of the item model and search it for each query vector in `lookups`."""
    index_dir = create_scratch_folder(spark)
    models.store_index(read_item_model(spark, data_dir), index_dir)
    queries = read_table(spark, data_dir, "lookups").select("lookup_id", "vector")
    matches = index.search_index(read_index(spark, index_dir), queries, ["lookup_id"])
    return matches.select("lookup_id", "neighbour", "position", "score")


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar articles in the same language for each title in `lookups`."""
    lookups, sitelinks = (
        read_table(spark, data_dir, name) for name in ("lookups", "sitelinks")
    )
    return recommendations.find_similar_titles(
        lookups, sitelinks, read_item_model(spark, data_dir)
    )


def related_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three related articles for every article in every language."""
    sitelinks = read_table(spark, data_dir, "sitelinks")
    return recommendations.recommend_related_articles(
        sitelinks, read_item_model(spark, data_dir)
    )


def translation_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest articles similar to each lookup's seed that are missing from its target language."""
    lookups, sitelinks = (
        read_table(spark, data_dir, name) for name in ("lookups", "sitelinks")
    )
    return recommendations.suggest_translations(
        lookups, sitelinks, read_item_model(spark, data_dir)
    )


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest nearest neighbours that an article mentions but does not link to yet."""
    table_names = ("site_pages", "sitelinks", "redirects")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return recommendations.suggest_links(*tables, read_item_model(spark, data_dir))


def model_neighbour_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each English article's neighbour overlap between the English and item models."""
    token_vectors = read_table(spark, data_dir, "token_vectors")
    return comparison.compute_neighbour_overlap(
        token_vectors, read_table(spark, data_dir, "sitelinks"), "en"
    )


def release_neighbour_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's neighbour drift between the archived and current models."""
    archived = _load_archived_item_model(spark, data_dir)
    return comparison.compute_neighbour_drift(
        archived, read_item_model(spark, data_dir)
    )


def align_release_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the archived item model to the current one, store it and report per-item agreement."""
    archived = _load_archived_item_model(spark, data_dir)
    current = read_item_model(spark, data_dir)
    aligned = models.store_aligned(archived, current, create_scratch_folder(spark))
    return comparison.agreement(aligned, current)


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the items into 20 broad topics."""
    return clustering.cluster_tokens(read_item_model(spark, data_dir))


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the items' mutual nearest-neighbour graph."""
    return graphs.find_similarity_components(read_item_model(spark, data_dir))


def reduce_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the item model onto its top 20 principal components."""
    return linear.project_onto_principal_components(
        read_item_model(spark, data_dir).drop("lang")
    )


def layout_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a labelled 2D layout of the English model by linear projection."""
    return linear.compute_linear_layout(
        read_language(spark, data_dir, "token_vectors", "en")
    )


def neighbour_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a neighbour-preserving 2D layout of the item model that separates topic clusters."""
    return layout.compute_neighbour_layout(read_item_model(spark, data_dir))


def title_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a labelled nonlinear 2D layout of the English model's top 20 principal components."""
    points = layout.compute_component_layout(
        read_language(spark, data_dir, "token_vectors", "en")
    )
    return points.select(
        "token", underscores_to_spaces("token").alias("label"), "rank", "x", "y"
    )


def _load_archived_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = vector_text.parse_lines(read_table(spark, data_dir, "vector_lines"))
    is_comparable = (F.col("lang") == ALL_LANGUAGES) & (F.col("width") == EMBEDDING_DIM)
    return vector_text.as_model(
        vector_text.accepted_lines(parsed).filter(is_comparable)
    )


def _load_archived_models(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_table(spark, data_dir, "vector_lines")
    loaded_vectors = models.read_text(
        spark, _unpack_archive(archive, create_scratch_folder(spark))
    )
    return materialize(_with_lang(loaded_vectors, archive))


def _with_lang(loaded_vectors: DataFrame, archive: DataFrame) -> DataFrame:
    """Add the `lang` column, which identifies each line's model and exists only in the archive.

    The join key is `file_name`. Only if a file contains multiple models are the archived lines
    renumbered and joined on `rank` as well.
    """
    lang_lookup = archive.select("file_name", "lang").distinct()
    join_keys = ["file_name"]
    if not lang_lookup.groupBy("file_name").count().filter("count > 1").isEmpty():
        numbered_lines = number_rows(
            archive.drop("line"), ["file_name"], ["line_no"], "place"
        )
        lang_lookup = numbered_lines.selectExpr(
            "file_name", "place - 1 AS rank", "lang"
        )
        join_keys = [*join_keys, "rank"]
    return join_dimension(loaded_vectors, lang_lookup, join_keys).select(
        "file_name", "rank", "lang", "token", "vector"
    )


def _unpack_archive(archive: DataFrame, output_dir: str) -> str:
    """Recreate the original text files from the archived lines and return their directory."""
    sorted_lines = sort_globally(archive, ["file_name", "line_no"])
    lines = sorted_lines.select(
        "file_name", F.btrim("line", F.lit(text.LINE_END)).alias("line")
    )
    text.replace_text(lines, f"{output_dir}/text", ["file_name"])
    return f"{output_dir}/text"
