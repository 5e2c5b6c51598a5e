"""Training corpus table readers and the train/holdout split for labels."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
}

# Maps each label to (number of folds, fold held out for evaluation).
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, selecting the columns listed in `COLUMNS`."""
    return spark.read.parquet(table_path(data_dir, table_name)).select(
        *COLUMNS[table_name]
    )


def is_held_out(label_col: str) -> Column:
    """Return whether `doc_id` is in the label's held-out fold; false for a null ID."""
    n_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label` for the rows in the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(label_col))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
