"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each table randomly projects a vector into a few 8-dimensional blocks, and its cell is the nearest
lattice point in each (Jégou et al., "Query-Adaptative Locality Sensitive Hashing", 2008).
E8's Voronoi cells are rounder than cubes, so close vectors collide more often at equal selectivity.
"""

import math
from collections.abc import Iterator
from itertools import count, product
from typing import NamedTuple

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to the cells that share a facet with it.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Lattice scale as a multiple of the threshold distance, and number of neighbouring cells to probe.
_WIDTH = 4.8
_PROBES = 3
# Blocks are added until a vector has at most this many false-positive candidates across all tables.
_MAX_FALSE_CANDIDATES = 8
_TRIALS = 4000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    errors = [
        ((points - candidate) ** 2).sum(-1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round, and if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(-1, keepdims=True)
    return rounded + is_max_error * (rounded.sum(-1, keepdims=True) % 2) * np.copysign(
        1, errors
    )


class LatticeHash(NamedTuple):
    """A family of LSH tables. Projections are seeded by table index, so they need not be stored."""

    tables: int
    blocks: int
    width: float

    def cells(
        self, unit_vectors: np.ndarray, probing: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield each vector's cell key per table, plus the nearest cells' keys if ``probing``."""
        for table in range(self.tables):
            rng = np.random.RandomState(table)
            shift, weights = _sample_shift_and_weights(rng, self.blocks)
            projection = (
                rng.normal(size=(unit_vectors.shape[1], self.blocks * 8)) / self.width
            )
            points = (unit_vectors @ projection).reshape(-1, self.blocks, 8) + shift
            yield _cell_keys(points, weights, _PROBES if probing else 0)


def tune_lattice_hash(
    threshold: float, recall: float, num_rows: int, baseline_cosine: float = 0.0
) -> LatticeHash:
    """Return the smallest hash family that achieves ``recall`` at the cosine ``threshold``.

    A larger ``num_rows`` needs more blocks, so that unrelated pairs (at ``baseline_cosine``) rarely
    collide, and then more tables to maintain recall. Projected differences are Gaussian regardless
    of the data, so both probabilities are estimated by simulation.
    """
    if not (baseline_cosine < threshold <= 1 and 0 < recall < 1):
        raise ValueError("need unrelated < threshold <= 1 and 0 < recall < 1")
    near_dist, far_dist = (
        max(math.sqrt(2 - 2 * cosine), 1e-3) for cosine in (threshold, baseline_cosine)
    )
    width = _WIDTH * near_dist
    rng = np.random.RandomState(0)
    unrelated_pairs = _sample_pairs(rng, 25 * _TRIALS, 1, far_dist / width)
    false_positive_rate = np.equal(*map(nearest_points, unrelated_pairs)).all(-1).mean()
    for blocks in count(1):
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-_estimate_collision_probability(rng, blocks))
        )
        if num_rows * false_positive_rate**blocks * tables * (1 + _PROBES) <= max(
            _MAX_FALSE_CANDIDATES, tables
        ):
            return LatticeHash(tables, blocks, width)


def _estimate_collision_probability(rng: np.random.RandomState, blocks: int) -> float:
    """Estimate the per-table collision probability at the threshold, minus one standard error."""
    _, weights = _sample_shift_and_weights(rng, blocks)
    pairs = _sample_pairs(rng, _TRIALS, blocks, 1 / _WIDTH)
    keys_a, keys_b = (_cell_keys(points, weights, _PROBES) for points in pairs)
    collisions = ((keys_a == keys_b[:, :1]) | (keys_b == keys_a[:, :1])).any(1).sum()
    if collisions < 10:
        raise ValueError(
            "unrelated vectors are too near the threshold to hash so many rows"
        )
    return (collisions - math.sqrt(collisions)) / _TRIALS


def _sample_pairs(
    rng: np.random.RandomState, trials: int, blocks: int, distance: float
) -> list:
    points = rng.uniform(0, 2, (trials, blocks, 8))
    return [points, points + distance * rng.normal(size=points.shape)]


def _sample_shift_and_weights(
    rng: np.random.RandomState, blocks: int
) -> list[np.ndarray]:
    return [
        rng.uniform(0, 2, (blocks, 8)),
        rng.randint(0, 2**63, (blocks, 8), np.int64),
    ]


def _cell_keys(points: np.ndarray, weights: np.ndarray, probes: int) -> np.ndarray:
    """Compute the hash keys of each point's cell and its ``probes`` nearest neighbouring cells.

    Keys are linear in the lattice point, so each neighbour's key takes a single addition.
    """
    centres = nearest_points(points)
    keys = [((2 * centres).astype(np.int64) * weights).sum((1, 2))]
    if probes:
        key_offsets = (weights @ (2 * ROOTS.T).astype(np.int64)).ravel()
        # The larger the residual's projection onto a root, the closer the point is to that facet.
        projections = ((points - centres).reshape(-1, 8) @ ROOTS.T).reshape(
            len(points), -1
        )
        for _ in range(probes):
            nearest_facet = projections.argmax(1)
            keys.append(keys[0] + key_offsets[nearest_facet])
            projections[np.arange(len(points)), nearest_facet] = -np.inf
    return np.stack(keys, 1)
