"""Multi-probe locality-sensitive hashing on the E8 lattice (Jégou et al., 2008).

Each hash table projects a unit vector onto random directions, in blocks of eight, and quantises
each block to its nearest E8 point (Conway and Sloane, 1982). Together these points identify the
vector's primary cell. The nearest neighbouring cells are probed as well.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from tallyworks.llm.arrays import hash_pairs


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-D row. E8 is the union of D8 and D8 + 1/2."""
    integer = _nearest_d8_points(points)
    half_integer = _nearest_d8_points(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_idx]
    )
    return rounded


def _build_neighbor_offsets() -> np.ndarray:
    """Return the zero vector and E8's 240 shortest vectors, the offsets to face-adjacent cells."""
    integer_offsets = [
        offset for offset in product((0, 1, -1), repeat=8) if offset.count(0) in (6, 8)
    ]
    half_integer_offsets = [
        offset for offset in product((0.5, -0.5), repeat=8) if sum(offset) % 2 == 0
    ]
    return np.array(integer_offsets + half_integer_offsets)


NEIGHBOR_OFFSETS = _build_neighbor_offsets()


@dataclass(frozen=True)
class LatticeHash:
    """Parameters of the LSH index.

    ``width`` is the lattice scale relative to the standard deviation of the projected difference
    between two vectors at the similarity threshold. Wider cells, more ``tables`` and more
    ``probes`` (including the primary cell) increase recall; more ``blocks`` reduce random
    collisions. With the defaults, each table finds a third of the pairs at the threshold, and at a
    cosine of 0.95 about three unrelated pairs per million collide in any table.
    """

    tables: int = 18
    blocks: int = 3
    probes: int = 8
    width: float = 6.0
    seed: int = 42

    def cells(
        self, unit_vectors: np.ndarray, table: int, min_cosine: float
    ) -> np.ndarray:
        """Return the ids of the cells to probe for each unit vector, primary cell first."""
        count, dimensions = unit_vectors.shape
        stddev = np.sqrt(max(2 - 2 * min_cosine, 1e-6))
        rng = np.random.default_rng([self.seed, table, dimensions])
        points = (
            unit_vectors
            @ _sample_projection_matrix(rng, dimensions, 8 * self.blocks)
            / (self.width * stddev)
        )
        points += rng.uniform(0, 2, 8 * self.blocks)

        offsets = NEIGHBOR_OFFSETS if self.probes > 1 else NEIGHBOR_OFFSETS[:1]
        cell_ids = np.zeros((count, 1), np.uint64)
        distances = np.zeros((count, 1))
        for block in np.split(points, self.blocks, axis=1):
            primary = nearest_e8_points(block)
            # Squared distance to each neighbour minus squared distance to the primary point.
            extra_distances = (offsets**2).sum(axis=1) - 2 * (
                block - primary
            ) @ offsets.T
            nearest_idx = self._smallest(extra_distances)
            coefficients = rng.integers(1 << 63, size=8, dtype=np.uint64)
            hashes = (
                _hash_points(primary, coefficients)[:, None]
                + _hash_points(offsets, coefficients)[nearest_idx]
            )
            total_distances = (
                distances[:, :, None]
                + np.take_along_axis(extra_distances, nearest_idx, 1)[:, None]
            )
            best_idx = self._smallest(total_distances.reshape(count, -1))
            distances = np.take_along_axis(
                total_distances.reshape(count, -1), best_idx, 1
            )
            prefix_idx, probe_idx = np.divmod(best_idx, nearest_idx.shape[1])
            cell_ids = hash_pairs(
                np.take_along_axis(cell_ids, prefix_idx, 1),
                np.take_along_axis(hashes, probe_idx, 1),
            )
        return cell_ids.view(np.int64)

    def _smallest(self, values: np.ndarray) -> np.ndarray:
        """Return the column indices of each row's ``probes`` smallest values, smallest first."""
        count = min(self.probes, values.shape[1])
        columns = np.argpartition(values, count - 1, axis=1)[:, :count]
        return np.take_along_axis(
            columns, np.take_along_axis(values, columns, 1).argsort(1), 1
        )


def _sample_projection_matrix(
    rng: np.random.Generator, dimensions: int, count: int
) -> np.ndarray:
    """Sample random columns of norm sqrt(dimensions), orthogonal in groups of up to ``dimensions``."""
    size = min(dimensions, count)
    bases = [
        np.linalg.qr(rng.normal(size=(dimensions, size))).Q
        for _ in range(0, count, size)
    ]
    return np.hstack(bases)[:, :count] * np.sqrt(dimensions)


def _hash_points(points: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Hash lattice points linearly, so that hash(point + offset) = hash(point) + hash(offset)."""
    return (2 * points).astype(np.int64).view(np.uint64) @ coefficients
