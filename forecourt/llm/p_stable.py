"""LSH for unit vectors using Gaussian projections (Datar et al., 2004) and multi-probe ordering (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class PStableHash:
    """Multi-probe p-stable LSH with ``tables`` hash tables.

    Each table quantizes ``projections`` random projections into slots of size ``width``; a bucket is a combination of
    one slot per projection. Vectors are L2-normalized, so Euclidean and cosine distance give the same ranking. A query
    checks ``probes`` buckets per table. Vectors of different dimensions never share a bucket.
    """

    tables: int
    projections: int
    width: float
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        return self._locate(vectors)[0]

    def probe_sequence(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's own bucket per table, then the adjacent buckets most likely to hold its neighbours."""
        base_buckets, slot_offsets, strides = self._locate(vectors)
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=2),
            axis=2,
            kind="stable",
        )
        deltas = np.take_along_axis(
            np.concatenate([-strides, strides], axis=1)[None], boundary_order, axis=2
        )
        return base_buckets[:, :, None] + deltas @ self.perturbations.T

    @cached_property
    def perturbations(self) -> np.ndarray:
        """A 0/1 matrix of the slot boundaries each probe crosses, with boundaries ranked by distance to the query.

        The larger a perturbation set's sum of squared boundary distances, the less likely it is to find a neighbour.
        The sum is estimated from the ranks, so the same probe order applies to all queries.
        """
        num_boundaries = 2 * self.projections
        rank = np.arange(1, self.projections + 1)
        near_costs = (
            rank * (rank + 1) / (4 * (self.projections + 1) * (self.projections + 2))
        )
        costs = np.concatenate(
            [near_costs, (1 - rank / (self.projections + 1) + near_costs)[::-1]]
        )
        selected = [()]
        heap = [(costs[0], (0,))] if num_boundaries else []
        while heap and len(selected) < self.probes:
            _, crossed = heapq.heappop(heap)
            if not any(
                num_boundaries - 1 - boundary in crossed for boundary in crossed
            ):
                selected.append(crossed)
            if (next_boundary := crossed[-1] + 1) < num_boundaries:
                for successor in (*crossed[:-1], next_boundary), (
                    *crossed,
                    next_boundary,
                ):
                    heapq.heappush(heap, (costs[list(successor)].sum(), successor))
        return np.array(
            [[i in crossed for i in range(num_boundaries)] for crossed in selected],
            np.int64,
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket ids, the fractional offsets within each slot, and the bucket id stride per projection."""
        dimension = vectors.shape[1]
        shape = (self.tables, self.projections)
        rng = np.random.default_rng([self.seed, dimension])
        directions = rng.standard_normal((dimension, *shape))
        shifts = rng.random(shape)
        strides, table_offsets = (
            rng.integers(-(2**63), 2**63, size) for size in (shape, self.tables)
        )
        slots, slot_offsets = np.divmod(
            np.tensordot(normalize_vectors(vectors), directions, 1) / self.width
            + shifts,
            1,
        )
        return (
            table_offsets + (slots.astype(np.int64) * strides).sum(axis=2),
            slot_offsets,
            strides,
        )


# With no projections, all vectors hash to the same bucket, which makes the search exact.
EXHAUSTIVE = PStableHash(tables=1, projections=0, width=1.0, probes=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in float64, first scaling by an exact power of two to avoid overflow when squaring."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
