"""Conversions between Arrow columns and NumPy matrices, for use in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    n_rows, dim = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * dim
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Encode each row as float32 bytes, which Spark can transfer without conversion."""
    n_rows, dim = matrix.shape
    data = pa.py_buffer(np.ascontiguousarray(matrix, dtype=np.float32).ravel())
    return pa.Array.from_buffers(pa.binary(4 * dim), n_rows, [None, data]).cast(
        pa.binary()
    )


def unpack_vectors(packed: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Decode a binary column produced by `pack_vectors` into a float32 matrix."""
    if not len(packed):
        return np.zeros((0, dim), np.float32)
    fixed_binary = packed.cast(pa.binary(4 * dim))
    if isinstance(fixed_binary, pa.ChunkedArray):
        fixed_binary = fixed_binary.combine_chunks()
    data = fixed_binary.buffers()[1].slice(
        4 * dim * fixed_binary.offset, 4 * dim * len(fixed_binary)
    )
    return np.frombuffer(data, np.float32).reshape(-1, dim)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing each once it reaches `target_size`."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.Table.from_batches(buffer)
