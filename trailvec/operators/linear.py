"""Linear transformations of models: PCA and orthogonal Procrustes alignment between releases.

Executors aggregate a matrix with one row and column per dimension. Only that matrix is decomposed
on the driver, and the resulting transformation is applied to all rows in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.matrices import to_lists, to_matrix
from trailvec.functions.text import underscores_to_spaces
from trailvec.operators.vectors import to_unit_vectors

DEFAULT_COMPONENTS = 20


def sum_outer_products(df: DataFrame, left: Column, right: Column) -> np.ndarray | None:
    """Sum the outer product of two vector columns over all rows. Return None if `df` is empty."""

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            to_matrix(batch[0]).T @ to_matrix(batch[1])
            for batch in batches
            if len(batch)
        )
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch({"i": i, "j": j, "x": total.ravel()})

    entries = (
        df.select(left.alias("left"), right.alias("right"))
        .mapInArrow(compute_partial_sum, "i bigint, j bigint, x double")
        .groupBy("i", "j")
        .sum("x")
        .collect()
    )
    if not entries:
        return None
    entries.sort()
    return np.array([total for _, _, total in entries]).reshape(entries[-1].i + 1, -1)


def mapped(
    vector: Column | str, matrix: np.ndarray, origin: np.ndarray | float = 0.0
) -> Column:
    """Subtract `origin` from each vector and multiply the result by `matrix`."""

    @F.arrow_udf("array<double>")
    def transform_vectors(vectors: pa.Array) -> pa.Array:
        return to_lists(np.einsum("ij,jk->ik", to_matrix(vectors) - origin, matrix))

    return transform_vectors(vector)


def project_onto_principal_components(
    model: DataFrame, k: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Replace `vector` with `coords`, its projection onto the top `k` principal components.

    Vectors are normalized and centred first. Each component's sign is chosen so that its
    largest-magnitude entry is positive.
    """
    return reduce_model(model, k)[0]


def reduce_model(model: DataFrame, k: int) -> tuple[DataFrame, float | None]:
    """Return the PCA projection and its explained variance ratio (None if there is no variance).

    See `project_onto_principal_components` for details of the projection.
    """
    if k < 1:
        raise ValueError(f"the number of components must be positive, not {k}")
    unit_vectors = to_unit_vectors(model)
    # Compute moments about one of the vectors to avoid precision loss on tightly clustered data.
    shift = unit_vectors.select(F.min("vector")).first()[0]
    if not shift:
        return unit_vectors.withColumnRenamed("vector", "coords"), None
    # Prepend a 1 to each vector so that the same aggregation also yields the count and vector sum.
    augmented = F.concat(
        F.array(F.lit(1.0)), F.zip_with("vector", F.lit(shift), lambda x, y: x - y)
    )
    moments = sum_outer_products(unit_vectors, augmented, augmented)
    moments /= moments[0, 0]
    mean = moments[0, 1:]
    variances, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    axes = axes[:, ::-1][:, :k]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    reduced = unit_vectors.withColumn(
        "coords", mapped("vector", axes * signs, mean + shift)
    )
    variance_ratio = (
        min(1.0, variances[-k:].sum() / variances.sum())
        if variances.sum() > 0
        else None
    )
    return reduced.drop("vector"), variance_ratio


def compute_linear_layout(model: DataFrame) -> DataFrame:
    """Return each token's display `label` and first two principal components as `x` and `y`."""
    labelled = project_onto_principal_components(model, 2).withColumn(
        "label", underscores_to_spaces("token")
    )
    return labelled.selectExpr(
        "token", "label", "rank", "coords[0] AS x", "coords[1] AS y"
    )


def solve_orthogonal_procrustes(
    pairs: DataFrame, source_col: str, target_col: str
) -> np.ndarray | None:
    """Return the orthogonal matrix that best maps `source_col` to `target_col`; None if no rows."""
    cross_covariance = sum_outer_products(pairs, F.col(source_col), F.col(target_col))
    if cross_covariance is None:
        return None
    u, _, vt = np.linalg.svd(cross_covariance)
    return u @ vt
