"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the columns of the `documents` table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    toxicity,
)
from trailvec.llm.queries import PACKING_TOKENIZER
from trailvec.llm.tables import read_table, tokenizer_path, read_training_labels
from trailvec.session import get_session
from trailvec.sources.scratch import IterationCheckpointer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a weakly supervised classifier on the documents and drop those it predicts as toxic."""
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with a few words edited."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and adjust `n_chars` by the change in length. No rows are dropped."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked_df = personal_data.redact_pii(
        docs.withColumn("n_chars", docs.n_chars - text_length)
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 2,048-token training sequence."""
    return packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--out", required=True, help="a new folder for the layout")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.out)
