"""NumPy representations of an Arrow batch of vectors.

Comparing every row with hundreds of others is a matrix multiplication, which is much faster in BLAS than in Spark
array expressions. These helpers run inside executor tasks and operate on a single batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tolerance for bounds, needed because dense dot products are rounded to single precision.
FLOAT32_TOLERANCE = 1e-6

# Approximate rounding error from expanding |x - c|^2 into dot products, relative to |x|^2 + |c|^2.
_EXPANSION_ERROR = 1e-13
# Squared distances below this, relative to |x|^2, are just rounding error from averaging copies of x.
_ZERO_DISTANCE = 1e-24
_ELEMENTS_PER_CHUNK = 1 << 16


def to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return (
        vectors.flatten().to_numpy().astype(dtype, copy=False).reshape(len(vectors), -1)
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def steps(num_rows: int, num_columns: int) -> list[slice]:
    """Return row slices that split a ``num_rows`` by ``num_columns`` matrix into chunks that fit in the CPU cache."""
    chunk_size = max(_ELEMENTS_PER_CHUNK // num_columns, 8)
    return [
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    ]


def chunk_slices(lists: pa.Array) -> list[slice]:
    """Return slices that split a list column into chunks that, excluding their last list, fit in the CPU cache."""
    offsets = lists.offsets.to_numpy()
    starts = np.unique(
        (offsets[:-1] - offsets[0]) // _ELEMENTS_PER_CHUNK, return_index=True
    )[1].tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(lists)])]


def squared_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def scatter_add(
    shape: tuple[int, int], flat_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Accumulate ``values`` into a zero matrix at the given row-major ``flat_indices``."""
    return (
        np.bincount(flat_indices, values, shape[0] * shape[1])
        .astype(np.float64, copy=False)
        .reshape(shape)
    )


def solve_positive_definite(systems: np.ndarray) -> np.ndarray:
    """Solve small linear systems stacked on the last axis, each a symmetric matrix above its right-hand side row.

    The Cholesky decomposition is vectorised across systems to avoid one LAPACK call per system. Only systems with a
    non-positive pivot due to rounding fall back to LAPACK.
    """
    size = systems.shape[1]
    lower = np.empty_like(systems)
    with np.errstate(all="ignore"):
        for i in range(size):
            column = systems[i:, i] - np.einsum(
                "ijk,jk->ik", lower[i:, :i], lower[i, :i]
            )
            np.multiply(column, 1 / np.sqrt(column[0]), out=lower[i:, i])
        solutions = lower[size]
        for i in reversed(range(size)):
            solutions[i] /= lower[i, i]
            solutions[:i] -= lower[i, :i] * solutions[i]
    for failed in np.flatnonzero(~np.isfinite(solutions).all(axis=0)):
        solutions[:, failed] = np.linalg.solve(
            systems[:size, :, failed], systems[size, :, failed]
        )
    return solutions


@dataclass(frozen=True)
class DensePoints:
    """Points stored as ``array<double>``."""

    matrix: np.ndarray

    def dot_products(self, others: DensePoints) -> np.ndarray:
        """Return dot products with ``others``, rounded so equal vectors tie regardless of BLAS summation order."""
        return (self.matrix @ others.matrix.T).astype(np.float32)

    def distance_ranking(self, centres: np.ndarray) -> np.ndarray:
        """Return squared distances to all centres minus the point's squared norm, which does not affect ranking."""
        scores = self.matrix @ (-2 * centres.T)
        scores += squared_lengths(centres)
        return scores

    def squared_distances(self, centres: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return squared distances to the assigned centres, using direct subtraction for precision near a centre."""
        sq_distances = squared_lengths(self.matrix - centres[labels])
        return np.where(
            sq_distances < _ZERO_DISTANCE * squared_lengths(self.matrix),
            0,
            sq_distances,
        )

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return each point's nearest centre (lowest index on ties). Near-ties are resolved by direct subtraction."""
        chunks = (
            DensePoints(self.matrix[rows])
            for rows in steps(len(self.matrix), len(centres))
        )
        return np.concatenate([chunk._nearest(centres) for chunk in chunks])

    def nearest_other(
        self, centres: np.ndarray, penalties: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the centre minimising squared distance plus penalty for each point, excluding its assigned centre."""
        other_labels = []
        for rows in steps(len(labels), len(centres)):
            scores = (
                DensePoints(self.matrix[rows]).distance_ranking(centres) + penalties
            )
            scores[np.arange(len(scores)), labels[rows]] = np.inf
            other_labels.append(scores.argmin(axis=1))
        return np.concatenate(other_labels)

    def sums(self, labels: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sum the points assigned to each centre."""
        return scatter_add(
            shape,
            (labels[:, None] * shape[1] + np.arange(shape[1])).ravel(),
            self.matrix.ravel(),
        )

    def _nearest(self, centres: np.ndarray) -> np.ndarray:
        scores = self.distance_ranking(centres)
        row_indices = np.arange(len(self.matrix))
        labels = scores.argmin(axis=1)
        tolerance = _EXPANSION_ERROR * (
            squared_lengths(self.matrix) + squared_lengths(centres)[labels]
        )
        is_candidate = scores <= (scores[row_indices, labels] + tolerance)[:, None]
        if np.count_nonzero(is_candidate) > len(row_indices):
            rows, candidates = np.nonzero(is_candidate)
            scores.fill(np.inf)
            scores[rows, candidates] = DensePoints(self.matrix[rows]).squared_distances(
                centres, candidates
            )
            labels = scores.argmin(axis=1)
        return labels


@dataclass(frozen=True)
class FixedWidthSparsePoints:
    """Points stored as ``struct<slots, values>`` with a fixed entry count, such as numeric and one-hot features.

    Regardless of dimensionality, a chunk of a few hundred points uses only a few slots. Each chunk is densified over
    its active slots, and a centre's remaining slots are collapsed into a single coordinate holding their L2 norm.
    """

    slots: np.ndarray
    values: np.ndarray

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return each point's nearest centre (lowest index on ties)."""
        return np.concatenate(
            [chunk.nearest(reduced) for _, chunk, reduced in self._against(centres)]
        )

    def nearest_other(
        self, centres: np.ndarray, penalties: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the centre minimising squared distance plus penalty for each point, excluding its assigned centre."""
        chunks = self._against(centres)
        return np.concatenate(
            [
                chunk.nearest_other(reduced, penalties, labels[rows])
                for rows, chunk, reduced in chunks
            ]
        )

    def squared_distances(self, centres: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its assigned centre."""
        chunks = self._against(centres)
        return np.concatenate(
            [
                chunk.squared_distances(reduced, labels[rows])
                for rows, chunk, reduced in chunks
            ]
        )

    def sums(self, labels: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sum the points assigned to each centre."""
        return scatter_add(
            shape,
            (labels[:, None] * shape[1] + self.slots).ravel(),
            self.values.ravel(),
        )

    @cached_property
    def _parts(self) -> list[tuple[slice, DensePoints, np.ndarray]]:
        chunks = []
        for rows in steps(*self.slots.shape):
            is_active = np.bincount(self.slots[rows].ravel()) > 0
            shape = rows.stop - rows.start, np.count_nonzero(is_active) + 1
            flat_indices = (
                np.arange(shape[0])[:, None] * shape[1]
                + np.cumsum(is_active)[self.slots[rows]]
            )
            dense = scatter_add(shape, flat_indices.ravel(), self.values[rows].ravel())
            chunks.append((rows, DensePoints(dense), np.flatnonzero(is_active)))
        return chunks

    def _against(
        self, centres: np.ndarray
    ) -> Iterator[tuple[slice, DensePoints, np.ndarray]]:
        for rows, chunk, active_slots in self._parts:
            residual_norms = np.sqrt(
                squared_lengths(np.delete(centres, active_slots, axis=1))
            )
            yield rows, chunk, np.column_stack(
                [residual_norms, centres[:, active_slots]]
            )


@dataclass(frozen=True)
class Neighbourhoods:
    """Points stored as ``struct<used, matrix>``, with one row per chunk from :func:`to_neighbourhoods`.

    Each chunk has a small bounding ball, so centres that cannot be nearest anywhere in that ball are pruned.
    """

    parts: list[DensePoints]
    used: list[np.ndarray]

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return each point's nearest centre (lowest index on ties)."""
        labels = []
        for chunk, slots, candidates in zip(
            self.parts, self.used, self.rivals(centres), strict=True
        ):
            if len(candidates) == 1:
                labels.append(np.repeat(candidates, len(chunk.matrix)))
                continue
            residual_norms = np.sqrt(
                squared_lengths(np.delete(centres[candidates], slots, axis=1))
            )
            labels.append(
                candidates[
                    chunk.nearest(
                        np.column_stack([residual_norms, centres[candidates][:, slots]])
                    )
                ]
            )
        return np.concatenate(labels)

    def rivals(self, centres: np.ndarray) -> list[np.ndarray]:
        """Return the candidate centres for each chunk.

        These are the centre nearest to the chunk's mean and all centres whose decision boundary with that centre
        intersects the chunk's bounding ball.
        """
        means = np.zeros((len(self.parts), centres.shape[1]))
        sq_norms = squared_lengths(centres)
        for mean, chunk, slots, total in zip(
            means, self.parts, self.used, self._totals, strict=True
        ):
            mean[slots] = total[1:] / len(chunk.matrix)
        scores = DensePoints(means).distance_ranking(centres)
        best = scores.argmin(axis=1)
        tolerance = _EXPANSION_ERROR * (
            (squared_lengths(means) + self._radii**2 + sq_norms[best])[:, None]
            + sq_norms
        )
        distances = np.sqrt(
            np.abs(
                DensePoints(centres[best]).distance_ranking(centres)
                + sq_norms[best, None]
            )
            + tolerance
        )
        is_pruned = (
            scores - scores.min(axis=1, keepdims=True)
            > 2 * self._radii[:, None] * distances + tolerance
        )
        return [np.flatnonzero(~row) for row in is_pruned]

    def sums(self, labels: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sum the points assigned to each centre."""
        sums = np.zeros(shape)
        labels_by_chunk = np.split(
            labels, np.cumsum([len(chunk.matrix) for chunk in self.parts])[:-1]
        )
        for chunk, slots, total, chunk_labels in zip(
            self.parts, self.used, self._totals, labels_by_chunk, strict=True
        ):
            centres = np.bincount(chunk_labels).nonzero()[0][:, None]
            sums[centres, slots] += (
                total[1:]
                if len(centres) == 1
                else ((centres == chunk_labels) @ chunk.matrix)[:, 1:]
            )
        return sums

    @cached_property
    def _totals(self) -> list[np.ndarray]:
        return [chunk.matrix.sum(axis=0) for chunk in self.parts]

    @cached_property
    def _radii(self) -> np.ndarray:
        chunks = zip(self.parts, self._totals, strict=True)
        return np.sqrt(
            [
                squared_lengths(chunk.matrix - total / len(chunk.matrix)).max()
                for chunk, total in chunks
            ]
        )


def to_neighbourhoods(
    points: DensePoints | FixedWidthSparsePoints, anchors: np.ndarray
) -> pa.StructArray:
    """Group points into chunks with the same nearest anchor and a similar distance to it."""
    if isinstance(points, DensePoints):
        points = FixedWidthSparsePoints(
            np.broadcast_to(np.arange(points.matrix.shape[1]), points.matrix.shape),
            points.matrix,
        )
    labels = points.nearest(anchors)
    order = np.lexsort((points.squared_distances(anchors, labels), labels))
    groups = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
    chunks = (
        chunk
        for rows in groups
        for chunk in FixedWidthSparsePoints(
            points.slots[rows], points.values[rows]
        )._parts
    )
    rows = [
        (active_slots.tolist(), dense.matrix.tobytes())
        for _, dense, active_slots in chunks
    ]
    return pa.array(
        rows, pa.struct({"used": pa.list_(pa.int32()), "matrix": pa.binary()})
    )


@dataclass(frozen=True)
class SparsePoints:
    """``count`` points stored as ``struct<indices, values>``, flattened to coordinate (COO) format."""

    count: int
    owners: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return each point's dot products with the rows of a dense matrix."""
        return np.column_stack(
            [self._per_point(self.values * row[self.indices]) for row in matrix]
        )

    def weighted_units(self, weights: np.ndarray) -> SparsePoints:
        """Multiply each value by the weight for its index, then L2-normalise each point."""
        values = self.values * weights[self.indices]
        return replace(
            self, values=values / np.sqrt(self._per_point(values * values))[self.owners]
        )

    def products_with_next(self, window_sizes: np.ndarray, width: int) -> np.ndarray:
        """Return dot products of each point ``i`` with the next ``window_sizes[i]`` points, zero-padded to ``width``.

        Sorting by feature index groups the entries that points have in common, so only those are multiplied.
        """
        keys = self.indices * self.count + self.owners
        order = np.argsort(keys)
        keys = keys[order]
        row_indices = self.owners[order]
        values = self.values[order]
        ends = np.searchsorted(keys, keys + window_sizes[row_indices], side="right")
        match_counts = ends - np.arange(1, len(keys) + 1)
        match_indices = np.repeat(
            ends - np.cumsum(match_counts), match_counts
        ) + np.arange(match_counts.sum())
        flat_indices = (
            np.repeat(row_indices * (width - 1) - 1, match_counts)
            + row_indices[match_indices]
        )
        return scatter_add(
            (self.count, width),
            flat_indices,
            np.repeat(values, match_counts) * values[match_indices],
        )

    def squared_distances(self, centres: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its assigned centre."""
        sparse_terms = self._per_point(
            self.values * (self.values - 2 * centres[labels[self.owners], self.indices])
        )
        return np.maximum(sparse_terms + squared_lengths(centres)[labels], 0)

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return each point's nearest centre (lowest index on ties)."""
        return (squared_lengths(centres) - 2 * self.times(centres)).argmin(axis=1)

    def sums(self, labels: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sum the points assigned to each centre."""
        return scatter_add(
            shape, labels[self.owners] * shape[1] + self.indices, self.values
        )

    def _per_point(self, terms: np.ndarray) -> np.ndarray:
        return scatter_add((1, self.count), self.owners, terms)[0]


Points = DensePoints | FixedWidthSparsePoints | Neighbourhoods | SparsePoints


def to_points(vectors: pa.Array) -> Points:
    """Convert a non-empty vector column to the ``Points`` representation that matches its schema."""
    if not pa.types.is_struct(vectors.type):
        return DensePoints(to_matrix(vectors))
    if "slots" in vectors.type.names:
        return FixedWidthSparsePoints(
            to_matrix(vectors.field("slots"), np.intp),
            to_matrix(vectors.field("values")),
        )
    if "used" in vectors.type.names:
        active_slots = [slots.values.to_numpy() for slots in vectors.field("used")]
        chunks = zip(
            (np.frombuffer(matrix.as_buffer()) for matrix in vectors.field("matrix")),
            active_slots,
            strict=True,
        )
        return Neighbourhoods(
            [DensePoints(flat.reshape(-1, len(slots) + 1)) for flat, slots in chunks],
            active_slots,
        )
    indices = vectors.field("indices")
    values = vectors.field("values")
    row_indices = indices.value_parent_indices().to_numpy()
    return SparsePoints(
        len(vectors),
        row_indices,
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
