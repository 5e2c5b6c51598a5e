"""Tests that each pipeline stage is applied and retains clean documents. All text is synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import corpus, random_text, with_conflicting_columns
from tests.support import rows


def write_tables(spark, data_dir, texts, toxic_ids, benchmark_items):
    documents = corpus(spark, texts).selectExpr(
        "*", "'en' AS lang", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    is_toxic = F.col("doc_id").isin(toxic_ids).cast("int").alias("toxic")
    tables = {
        "documents": documents,
        "labels": documents.select("doc_id", F.lit(1).alias("quality"), is_toxic),
        "benchmark": corpus(spark, benchmark_items).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return documents


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_item = random_text(-1, 30)
    clean = [random_text(i + 2, 120) for i in range(100)] + [
        random_text(0, 30_000),
        None,
    ]
    with_pii = [f"{random_text(200, 50)} ann@mail.invalid"]
    contaminated = [f"{random_text(201, 50)} {benchmark_item}"]
    duplicates = [clean[0], f"{clean[1]} more", ""]
    toxic = [
        f"{random_text(seed, 60)} you stupid worthless idiot"
        for seed in range(300, 315)
    ]
    texts = clean + with_pii + contaminated + duplicates + toxic
    docs = with_conflicting_columns(
        write_tables(spark, tmp_path, texts, [*range(107, 122)], [benchmark_item])
    )
    columns = docs.columns
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, (107, 104, 103, 103)
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns and rows(docs, "doc_id") == list(
            range(expected_count)
        )
    expected = [*clean, f"{random_text(200, 50)} [EMAIL]"]
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, text and len(text)) for doc_id, text in enumerate(expected)
    ]
    layout = rows(corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)))
    assert {row[0] for row in layout} == set(range(103))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == layout


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
