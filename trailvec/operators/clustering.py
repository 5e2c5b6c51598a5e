"""Group tokens into broad topics with k-means on a model's unit vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.matrices import to_matrix
from trailvec.functions.vectors import distance
from trailvec.operators.vectors import to_nonzero_unit_vectors
from trailvec.sources.scratch import materialize

MAX_ITERATIONS = 60
CONVERGENCE_TOLERANCE = 2e-3


def fit_centres(points: DataFrame, k: int, **options: object) -> np.ndarray:
    """Fit k-means on the `vector` column, weighted by `weight`, and return up to `k` centroids."""
    features = points.select(
        array_to_vector(F.col("vector")).alias("features"), "weight"
    )
    kmeans_model = KMeans(k=max(2, k), weightCol="weight", **options).fit(features)
    return np.array(kmeans_model.clusterCenters())[:k]


def cluster_tokens(model: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Return each token's `cluster`, `cluster_size` and `distance` from the cluster mean.

    Zero vectors have no direction and are excluded.
    """
    unit_vectors = to_nonzero_unit_vectors(model.select("token", "rank", "vector"))
    points = materialize(
        unit_vectors.groupBy("vector").agg(F.expr("double(count(*)) AS weight"))
    )
    cluster = F.lit(0)
    if not points.isEmpty():
        centroids = fit_centres(
            points, k, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
        )
        cluster = _nearest_centroid(_reseed_empty_clusters(points, centroids, k))[
            "cluster"
        ]
    assignments = materialize(unit_vectors.withColumn("cluster", cluster))
    means = (
        assignments.selectExpr("cluster", "posexplode(vector) AS (axis, x)")
        .groupBy("cluster", "axis")
        .agg(F.expr("avg(x) AS x"), F.expr("count(*) AS size"))
        .groupBy("cluster")
        .agg(
            F.expr("sort_array(collect_list(struct(axis, x))).x AS mean"),
            F.expr("max(size) AS cluster_size"),
        )
    )
    # Safe to broadcast: there are at most k means.
    return assignments.join(F.broadcast(means), "cluster").select(
        "token",
        "rank",
        "cluster",
        "cluster_size",
        distance("vector", "mean").alias("distance"),
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    for _ in range(k):
        assignments = points.select(
            "vector", _nearest_centroid(centroids).alias("nearest")
        )
        nonempty_ids = sorted(
            row.cluster
            for row in assignments.select("nearest.cluster").distinct().collect()
        )
        if len(nonempty_ids) == k:
            break
        farthest_points = assignments.filter("nearest.distance > 0").orderBy(
            F.desc("nearest.distance")
        )
        new_centroids = [
            row.vector for row in farthest_points.limit(k - len(nonempty_ids)).collect()
        ]
        centroids = np.vstack([centroids[nonempty_ids], *new_centroids])
        if not new_centroids:
            break
    return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @F.arrow_udf("cluster int, distance double")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        scores = 2 * points @ centroids.T - (centroids**2).sum(axis=1)
        cluster_ids = scores.argmax(axis=1).astype(np.int32)
        distances = np.linalg.norm(points - centroids[cluster_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids, distances], ["cluster", "distance"]
        )

    return assign_clusters("vector")
