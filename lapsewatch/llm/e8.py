"""Locality-sensitive hashing (LSH) of unit vectors into the cells of the E8 lattice.

E8 is the densest packing in eight dimensions, so its cells are rounder than cubes and separate fewer similar pairs.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from lapsewatch.llm.arrays import splitmix64_mix

# Projections are scaled so that a pair exactly at the threshold differs by this standard deviation per coordinate.
_NEAR_DEVIATION = 0.1
# Approximate number of cells per vector. The target is about one false-positive collision across all of them.
_CELLS_PER_VECTOR = 32
_MOST_BLOCKS = 8


def build_neighbour_offsets() -> np.ndarray:
    """Return the 240 shortest vectors of E8, the offsets from a cell to those that share a face with it."""
    integer_offsets = [
        offset for offset in product((-1, 0, 1), repeat=8) if offset.count(0) == 6
    ]
    half_integer_offsets = [
        offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0
    ]
    return np.array(integer_offsets + half_integer_offsets)


_NEIGHBOUR_OFFSETS = build_neighbour_offsets()


def find_nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row of eight coordinates (Conway and Sloane, 1982)."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    worst_dims = np.abs(points[odd_rows] - nearest[odd_rows]).argmax(axis=1)
    nearest[odd_rows, worst_dims] += np.where(
        points[odd_rows, worst_dims] >= nearest[odd_rows, worst_dims], 1, -1
    )
    return nearest


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` independent projections, each onto `blocks` copies of E8."""

    tables: int
    blocks: int
    probes: int
    scale: float
    seed: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, group_size: int, probes: int, seed: int
    ) -> "LatticeHash":
        """Choose enough blocks to separate `group_size` unrelated vectors and enough tables for `recall` at `threshold`.

        Under a Gaussian projection, the offset between two vectors is Gaussian and depends only on their distance.
        The per-table collision probability can therefore be estimated from random offsets, independently of the data.
        """
        scale = _NEAR_DEVIATION / math.sqrt(max(2 - 2 * threshold, 1e-9))
        block_false_positive_rate = min(0.5, (4 * math.pi * scale**2) ** -4)
        required_blocks = math.log(_CELLS_PER_VECTOR * max(group_size, 1)) / -math.log(
            block_false_positive_rate
        )
        blocks = min(math.ceil(required_blocks), _MOST_BLOCKS)
        rng = np.random.default_rng(seed)
        single_table = cls(1, blocks, probes, scale, seed)
        points = rng.uniform(0, 2, (2000, 8 * blocks))
        neighbours = points + rng.normal(0, _NEAR_DEVIATION, points.shape)
        miss_rate = (
            1
            - (single_table._cells(points)[:, :1] == single_table._cells(neighbours))
            .any(axis=1)
            .mean()
        )
        return cls(
            math.ceil(math.log(1 - recall) / math.log(max(miss_rate, 0.01))),
            blocks,
            probes,
            scale,
            seed,
        )

    def cells(
        self, unit_vectors: np.ndarray, group: np.ndarray, tables: range
    ) -> np.ndarray:
        """Return cell keys indexed by vector, table and probe. Probe 0 is the home cell; groups share no cells."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        keys = []
        for table in range(tables.stop):
            projection = rng.normal(
                0, self.scale, (unit_vectors.shape[1], 8 * self.blocks)
            )
            shift = rng.uniform(0, 2, 8 * self.blocks)
            if table in tables:
                keys.append(
                    splitmix64_mix(
                        self._cells(unit_vectors @ projection + shift)
                        + splitmix64_mix(group + table)[:, None]
                    )
                )
        return np.stack(keys, axis=1).view(np.int64)

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Return the keys of each point's home cell and of the cells across its nearest faces.

        Keys are linear in the doubled lattice coordinates.
        """
        coefficients = np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, (self.blocks, 8)
        )
        centres = find_nearest_lattice_points(points.reshape(-1, 8))
        home_keys = (2 * centres).astype(np.int64).reshape(
            points.shape
        ) @ coefficients.ravel()
        face_scores = (
            (points.reshape(-1, 8) - centres) @ _NEIGHBOUR_OFFSETS.T
        ).reshape(len(points), -1)
        key_deltas = (
            coefficients @ (2 * _NEIGHBOUR_OFFSETS).astype(np.int64).T
        ).ravel()
        keys = [home_keys]
        for _ in range(self.probes):
            face = face_scores.argmax(axis=1)
            face_scores[np.arange(len(points)), face] = -np.inf
            keys.append(home_keys + key_deltas[face])
        return np.stack(keys, axis=1).view(np.uint64)
