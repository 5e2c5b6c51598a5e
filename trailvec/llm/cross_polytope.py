"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

See Andoni et al. (2015), "Practical and Optimal LSH for Angular Distance". Each hash applies a
pseudo-random rotation to a unit vector and returns the nearest signed axis. A table's bucket id
concatenates several hashes.
"""

from collections.abc import Iterator

import numpy as np

ROTATION_STEPS = 3

_VALUES_PER_BATCH = 1 << 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(n log n) time."""
    dim = len(columns)
    result = columns.copy(order="C")
    stride = 1
    while stride < dim:
        pairs = result.reshape(dim // (2 * stride), 2, -1)
        differences = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = differences
        stride *= 2
    return result * dim**-0.5


class CrossPolytopeTables:
    """LSH tables of `2 ** bits` buckets each, hashing vectors by their direction from `centre`.

    Bucket ids are unique across tables. The last hash of a table uses only as many axes as the
    remaining bits allow.
    """

    def __init__(
        self, centre: np.ndarray, n_tables: int, bits: int, seed: int = 0
    ) -> None:
        self.centre = centre
        self.n_tables = n_tables
        self.bits = bits
        self._height = 1 << (len(centre) - 1).bit_length()
        bits_per_hash = self._height.bit_length()
        self._hash_bits = [
            min(bits_per_hash, bits - offset)
            for offset in range(0, bits, bits_per_hash)
        ]
        shape = n_tables, len(self._hash_bits), ROTATION_STEPS, self._height, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table."""
        return self.probes(vectors, 1)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` buckets per table most likely to hold each vector's neighbours.

        An axis's cost is the squared gap between its projection and the largest one, and a bucket's
        cost is the sum over its hashes. Each table's buckets are sorted by ascending cost.
        """
        directions = self._directions(vectors)
        table_probes = []
        for table_idx, rotations in enumerate(self._signs):
            buckets = np.full((len(vectors), 1), table_idx)
            costs = np.zeros((len(vectors), 1), np.float32)
            for signs, bits in zip(rotations, self._hash_bits):
                rotated = directions
                for sign_flips in signs:
                    rotated = hadamard_transform(rotated * sign_flips)
                projections = np.hstack(
                    [sign * rotated[: 1 << bits - 1].T for sign in (1, -1)]
                )
                gaps = projections.max(axis=1, keepdims=True) - projections
                axes, axis_costs = _select_lowest_costs(gaps**2, n_probes)
                # Prune rank pairs whose product exceeds n_probes: they cannot make the top n_probes.
                ranks = np.arange(1, costs.shape[1] + 1), np.arange(
                    1, axes.shape[1] + 1
                )
                prefix_idx, axis_idx = np.nonzero(np.outer(*ranks) <= n_probes)
                best_idx, costs = _select_lowest_costs(
                    costs[:, prefix_idx] + axis_costs[:, axis_idx], n_probes
                )
                buckets = np.take_along_axis(
                    buckets[:, prefix_idx] << bits | axes[:, axis_idx], best_idx, axis=1
                )
            table_probes.append(buckets)
        return np.hstack(table_probes)

    def probes_in_steps(
        self, vectors: np.ndarray, n_probes: int
    ) -> Iterator[np.ndarray]:
        """Yield the rows of `probes` in batches to bound memory usage."""
        batch_size = max(1, _VALUES_PER_BATCH // max(n_probes, self._height))
        for start in range(0, len(vectors), batch_size):
            yield self.probes(vectors[start : start + batch_size], n_probes)

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        """Return centred unit vectors as columns padded to a power of two. `centre` maps to zero."""
        centred = vectors - self.centre
        tiny = np.finfo(float).tiny
        centred /= np.maximum(np.abs(centred).max(axis=1, keepdims=True), tiny)
        centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), tiny)
        directions = np.zeros((self._height, len(vectors)), np.float32)
        directions[: len(self.centre)] = centred.T
        return directions


def _select_lowest_costs(costs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = (
        costs.argmin(axis=1)[:, None]
        if n == 1
        else np.argsort(costs, kind="stable")[:, :n]
    )
    return order, np.take_along_axis(costs, order, axis=1)
