"""Locality-sensitive hashing (LSH) of unit vectors with E8 lattices (Jégou et al., 2008)."""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np

_BLOCK_DIM = 8
# Quantizing to these grids makes projections exact, so they are identical across tasks and batches.
_VECTOR_GRID, _DIRECTION_GRID = 2.0**24, 2.0**16
_CELLS_PER_BLOCK = 300
_NUM_TRIALS = 20_000


def _shortest_vectors() -> np.ndarray:
    integers = product((-1, 0, 1), repeat=_BLOCK_DIM)
    half_integers = product((-0.5, 0.5), repeat=_BLOCK_DIM)
    points = np.array([*integers, *half_integers])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# Offsets from a lattice point to the 240 points with adjacent Voronoi cells.
NEIGHBOUR_OFFSETS = _shortest_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    use_integers = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dim = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dim] += np.where(
        points[odd_rows, max_error_dim] >= rounded[odd_rows, max_error_dim], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeTables:
    """Multi-probe LSH tables, each with ``blocks`` E8 lattices of eight random projections.

    A larger ``width`` gives larger cells. Each vector hashes to one cell per table and also probes
    the ``probes`` neighbouring cells with the closest boundaries.
    """

    tables: int
    blocks: int
    width: float
    probes: int
    seed: int = 0

    @classmethod
    def plan(
        cls, n_cells: float, threshold: float, recall: float, probes: int, seed: int = 0
    ) -> "LatticeTables":
        """Tune tables of about ``n_cells`` cells to reach ``recall`` at similarity ``threshold``.

        Recall is higher for more similar pairs. The joint distribution of two vectors' projections
        depends only on their cosine similarity, so the Monte Carlo estimates of the collision
        probabilities hold for any dataset.
        """
        n_cells = max(n_cells, 2)
        blocks = math.ceil(math.log(n_cells, _CELLS_PER_BLOCK))
        rng = np.random.default_rng(seed)
        anchor, unrelated = rng.standard_normal((2, _NUM_TRIALS, 1, blocks, _BLOCK_DIM))
        similar = threshold * anchor + math.sqrt(1 - threshold**2) * unrelated
        shift = rng.uniform(0, 2, anchor.shape)

        def hash_to_cells(
            projected: np.ndarray, width: float, n_blocks: int, n_probes: int
        ) -> np.ndarray:
            return _compute_cell_ids(
                (projected / width + shift)[:, :, :n_blocks], n_probes, [seed]
            )[:, 0]

        low, high = 0.5, 64.0
        while high > 1.02 * low:
            width = math.sqrt(low * high)
            collision_rate = np.mean(
                hash_to_cells(anchor, width, 1, 0)
                == hash_to_cells(unrelated, width, 1, 0)
            )
            low, high = (
                (low, width) if collision_rate**blocks * n_cells > 1 else (width, high)
            )
        anchor_cells = hash_to_cells(anchor, high, blocks, probes)
        similar_cells = hash_to_cells(similar, high, blocks, probes)
        collided = (anchor_cells == similar_cells[:, :1]).any(axis=1) | (
            similar_cells == anchor_cells[:, :1]
        ).any(axis=1)
        miss_rate = (np.count_nonzero(~collided) + 1) / (_NUM_TRIALS + 2)
        return cls(
            max(2, math.ceil(math.log(1 - recall, miss_rate))),
            blocks,
            high,
            probes,
            seed,
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit IDs of the primary and probed cells for each vector and table."""
        seed = (self.seed, unit_vectors.shape[1])
        directions, shift = _random_projection(
            seed, self.tables * self.blocks * _BLOCK_DIM, self.width
        )
        points = _quantize(unit_vectors, _VECTOR_GRID) @ directions + shift
        return _compute_cell_ids(
            points.reshape(-1, self.tables, self.blocks, _BLOCK_DIM), self.probes, seed
        )


def _quantize(values: np.ndarray, grid: float) -> np.ndarray:
    return np.rint(values * grid) / grid


@lru_cache(maxsize=4)
def _random_projection(
    seed: tuple[int, int], outputs: int, width: float
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((seed[1], outputs)) / width
    shift = rng.uniform(0, 2, outputs)
    return _quantize(directions, _DIRECTION_GRID), _quantize(shift, _DIRECTION_GRID)


def _compute_cell_ids(
    points: np.ndarray, probes: int, seed: tuple | list
) -> np.ndarray:
    """Compute the primary and probed cell IDs for points of shape (vectors, tables, blocks, 8).

    A cell ID is a linear hash of its lattice point, so a neighbour's ID takes only one addition.
    """
    n_vectors, n_tables, n_blocks, _ = points.shape
    rng = np.random.default_rng([*seed, 1])
    coefficients = rng.integers(-(2**63), 2**63, (n_tables, n_blocks, _BLOCK_DIM))
    centres = nearest_e8(points.reshape(-1, _BLOCK_DIM)).reshape(points.shape)
    centre_hashes = ((2 * centres).astype(np.int64) * coefficients).sum(axis=(2, 3))
    cell_ids = [centre_hashes + rng.integers(-(2**63), 2**63, n_tables)]
    if probes:
        id_deltas = (coefficients @ (2 * NEIGHBOUR_OFFSETS.T).astype(np.int64)).reshape(
            n_tables, -1
        )
        probe_scores = (points - centres).reshape(-1, _BLOCK_DIM) @ NEIGHBOUR_OFFSETS.T
        probe_scores = probe_scores.reshape(n_vectors, n_tables, id_deltas.shape[1])
        for _ in range(probes):
            nearest = probe_scores.argmax(axis=2)
            cell_ids.append(cell_ids[0] + id_deltas[np.arange(n_tables), nearest])
            np.put_along_axis(probe_scores, nearest[..., None], -np.inf, axis=2)
    return np.stack(cell_ids, axis=2)
