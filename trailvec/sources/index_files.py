"""Storage for a vector search index: entries sorted by cell, and the cell centroids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from trailvec.functions.matrices import to_lists, to_matrix
from trailvec.operators.index import VectorIndex
from trailvec.sources import files

ENTRY_SCHEMA = "token string, vector array<double>, cell int"
CENTROID_SCHEMA = "cell bigint, centre array<double>, shards bigint"


def write_index(index: VectorIndex, folder: str) -> None:
    """Write `index` under `folder`, overwriting any existing index."""
    n_cells = len(index.centres)
    columns = {
        "cell": np.arange(n_cells),
        "centre": to_lists(index.centres),
        "shards": np.full(n_cells, index.shards),
    }
    centroids = index.entries.sparkSession.createDataFrame(
        pa.table(columns), CENTROID_SCHEMA
    )
    # Write centroids last, inside the entries folder, so new entries never get stale centroids.
    files.replace_table(index.entries.orderBy("cell", "token"), f"{folder}/index")
    files.replace_table(centroids, f"{folder}/index/_cells/centres")


def read_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Read an index written by `write_index`."""
    path = files.require_complete(
        spark, f"{folder}/index/_cells/centres", "build the index first"
    )
    centroids = (
        spark.read.schema(CENTROID_SCHEMA).parquet(path).toArrow().sort_by("cell")
    )
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(f"{folder}/index")
    if not len(centroids):
        return VectorIndex(entries, np.empty((0, 0)), 1)
    return VectorIndex(
        entries, to_matrix(centroids["centre"]), centroids["shards"][0].as_py()
    )
