"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.llm import (
    credentials,
    decontamination,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    token_counts,
    toxicity,
    warc,
)
from trailvec.llm.spans import span_summary_columns
from trailvec.llm.tables import (
    is_held_out,
    read_table,
    tokenizer_path,
    read_training_labels,
)
from trailvec.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
QUERY_ID_MODULUS = 100


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ID is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(embeddings, queries)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts, a digest, the spans and the highest score."""
    detections = personal_data.find_pii(read_table(spark, data_dir, "documents"))
    summary_columns = span_summary_columns(personal_data.CORE_KINDS)
    return detections.selectExpr(
        "doc_id", *summary_columns, "array_max(spans.score) AS top_score"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_columns)
        .drop("payload")
    )
    return warc.resolve_revisits(records, list(payload_columns)).select(
        "page_id", *payload_columns, "record_type", "refers_to", "status"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(
        quality.score_quality(documents, model), "quality", quality.MIN_SCORE
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_documents(documents, tokenizer_path(PACKING_TOKENIZER))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and minimum edit distance."""
    tables = (
        read_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(*tables).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "leaks.item_id AS item_ids",
        "array_min(leaks.edits) AS fewest_edits",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over 512 tokens."""
    documents = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER))
    is_over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", is_over_limit.alias("over_limit")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def credentials_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts, a digest, the spans and how many are paired."""
    detections = credentials.find_credentials(read_table(spark, data_dir, "documents"))
    n_linked = "bigint(size(array_compact(spans.partner))) AS n_linked"
    return detections.selectExpr(
        "doc_id", *span_summary_columns(credentials.CORE_KINDS), n_linked
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        toxicity.score_toxicity(documents, model), "toxic", toxicity.MAX_SCORE
    )


def _select_predictions(
    scored_documents: DataFrame, label_col: str, threshold: float
) -> DataFrame:
    prediction = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_documents.select(
        "doc_id", is_held_out(label_col).alias("held_out"), "score", prediction
    )
