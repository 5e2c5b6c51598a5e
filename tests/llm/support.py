"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "spans score row digest label node bucket tile piece length key start end parts place id "
    "vector payload n_tokens _word _bits"
).split()


def random_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def corpus(spark, texts, ids=None):
    """Create a DataFrame of `doc_id` and `text`. IDs default to a sequence starting at 0."""
    pairs = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_column(data_dir, table, column):
    return pq.read_table(Path(data_dir) / f"{table}.parquet")[column].to_pylist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
