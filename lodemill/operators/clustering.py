"""Euclidean k-means and cluster assignment over a ``features`` column of dense or sparse points.

Centres are a NumPy matrix with one row per cluster. Points are never broadcast, collected or shuffled. Each partition
emits partial sums, so a task only processes its own partition regardless of skew in cluster sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodemill import DEFAULT_SEED
from lodemill.functions.vectors import to_mllib_vector
from lodemill.operators.batches import (
    Points,
    scatter_add,
    squared_lengths,
    to_list_array,
    to_neighbourhoods,
    to_points,
)
from lodemill.plans.local import create_local_df

MAX_ITERATIONS = 40
TOLERANCE = 1e-5

# Partial sums with up to this many values in total are merged on the driver; larger ones are merged by a shuffle.
_MAX_COLLECTED_NUMBERS = 2_000_000

_BATCHES_PER_SORT = 11


def fit_kmeans(
    points: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Fit at most ``k`` centres using MLlib with k-means|| initialisation. ``points`` must not be empty."""
    # MLlib's block solver fails when initialisation yields fewer than k centres.
    estimator = KMeans(
        k=k, maxIter=max_iterations, tol=TOLERANCE, seed=seed, solver="row"
    )
    return np.array(estimator.fit(to_mllib_points(points)).clusterCenters())


def to_mllib_points(points: DataFrame) -> DataFrame:
    """Select ``features`` as MLlib vectors, like :func:`to_mllib_vector` but without a round trip through strings."""
    if not isinstance(points.schema["features"].dataType, StructType):
        return points.select(to_mllib_vector(points))

    def to_sparse_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features in (batch["features"] for batch in batches):
            batch = to_points(features)
            nonzero = batch.values != 0
            lists = [
                to_list_array(array[nonzero], nonzero.sum(axis=1))
                for array in (batch.slots.astype("i4"), batch.values)
            ]
            fields = [np.zeros(len(features), np.int8), features.field("size"), *lists]
            yield pa.record_batch(
                {
                    "features": pa.StructArray.from_arrays(
                        fields, VectorUDT.sqlType().names
                    )
                }
            )

    return points.select("features").mapInArrow(
        to_sparse_vectors, StructType().add("features", VectorUDT())
    )


def fit_kmeans_sweep(
    points: DataFrame, cluster_counts: Sequence[int], seed: int = DEFAULT_SEED
) -> list[np.ndarray]:
    """Fit k-means for each k in ``cluster_counts``, using only as many passes over the data as a single fit.

    k-means|| initialisation runs once, for the largest k. Its centres are ordered by farthest-first traversal,
    weighted by cluster size, and each fit is initialised with the first k of them.
    """
    candidates = fit_kmeans(points, max(cluster_counts), seed, max_iterations=0)
    [totals] = compute_cluster_totals(points, [candidates])
    order = [totals.sizes.argmax()]
    min_sq_distances = np.inf
    while len(order) < np.count_nonzero(totals.sizes):
        min_sq_distances = np.minimum(
            min_sq_distances, squared_lengths(candidates - candidates[order[-1]])
        )
        order.append((totals.sizes * min_sq_distances).argmax())
    neighbourhoods = pack_neighbourhoods(points, totals.means()).persist()
    try:
        return refine_centres(
            neighbourhoods, [candidates[order[:k]] for k in cluster_counts]
        )
    finally:
        neighbourhoods.unpersist()


def pack_neighbourhoods(points: DataFrame, anchors: np.ndarray) -> DataFrame:
    """Pack nearby points within each partition into rows, so most centres can be pruned for a whole row at once."""
    broadcast_anchors = points.sparkSession.sparkContext.broadcast(anchors)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_SORT):
            batch = to_points(pa.concat_batches(batch_group)["features"])
            yield pa.record_batch(
                {"features": to_neighbourhoods(batch, broadcast_anchors.value)}
            )

    return points.select("features").mapInArrow(
        pack_partition, "features struct<used: array<int>, matrix: binary>"
    )


def refine_centres(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[np.ndarray]:
    """Run k-means from given initial centres, which MLlib's estimator does not support. ``points`` should be cached.

    All centre sets are updated in the same passes over the data. A set converges after the first iteration in which
    none of its centres moves more than ``tolerance``.
    """
    centre_sets = list(initial_centres)
    unconverged = list(range(len(initial_centres)))
    for _ in range(max_iterations):
        all_totals = compute_cluster_totals(
            points, [centre_sets[i] for i in unconverged]
        )
        for i, totals in zip(list(unconverged), all_totals, strict=True):
            centre_sets[i] = totals.means()
            if squared_lengths(centre_sets[i] - totals.centres).max() <= tolerance**2:
                unconverged.remove(i)
        if not unconverged:
            break
    return centre_sets


@dataclass(frozen=True)
class ClusterTotals:
    """The count and sum of the points assigned to each centre."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray

    def means(self) -> np.ndarray:
        """Return the mean of each cluster. Empty clusters keep their current centre."""
        return np.divide(
            self.sums,
            self.sizes[:, None],
            out=self.centres.copy(),
            where=self.sizes[:, None] > 0,
        )


def compute_cluster_totals(
    points: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[ClusterTotals]:
    """Compute cluster totals for several sets of centres in a single pass."""

    def aggregate_batch(batch: Points, models: Sequence[np.ndarray]) -> np.ndarray:
        blocks = []
        for centres in models:
            labels = batch.nearest(centres)
            sizes = np.bincount(labels, minlength=len(centres))
            blocks.append(np.column_stack([sizes, batch.sums(labels, centres.shape)]))
        return np.concatenate(blocks)

    ends = np.cumsum([len(centres) for centres in centre_sets])
    totals = sum_over_points(
        points, aggregate_batch, centre_sets, (ends[-1], 1 + centre_sets[0].shape[1])
    )
    blocks = zip(centre_sets, np.split(totals, ends[:-1]), strict=True)
    return [
        ClusterTotals(centres, block[:, 0], block[:, 1:]) for centres, block in blocks
    ]


def sum_over_points(
    points: DataFrame,
    batch_fn: Callable[[Points, Any], np.ndarray],
    model: Any,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``batch_fn(batch, model)``, a matrix of ``shape``, over all batches. Each partition emits one partial sum."""
    broadcast_model = points.sparkSession.sparkContext.broadcast(model)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                batch_fn(to_points(batch.column(0)), broadcast_model.value)
                for batch in batches
            ),
            np.zeros(shape),
        )
        flat_indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": flat_indices, "total": total.flat[flat_indices]})

    totals = points.select("features").mapInArrow(
        sum_partition, "cell bigint, total double"
    )
    if points.rdd.getNumPartitions() * shape[0] * shape[1] > _MAX_COLLECTED_NUMBERS:
        totals = totals.groupBy("cell").agg(F.sum("total").alias("total"))
    collected = totals.toArrow()
    broadcast_model.destroy()
    return scatter_add(
        shape, collected["cell"].to_numpy(), collected["total"].to_numpy()
    )


def assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest ``cluster`` and the ``distance`` to its centre. Both are null when ``features`` is null."""
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres)

    def assign_batch(features: pa.Array) -> pa.Array:
        is_valid = features.is_valid().to_numpy(zero_copy_only=False)
        labels = np.zeros(len(features), np.int32)
        sq_distances = np.zeros(len(features))
        if is_valid.any():
            batch = to_points(features.drop_null())
            labels[is_valid] = batch.nearest(broadcast_centres.value)
            sq_distances[is_valid] = batch.squared_distances(
                broadcast_centres.value, labels[is_valid]
            )
        return pa.StructArray.from_arrays(
            [labels, np.sqrt(sq_distances)],
            ["cluster", "distance"],
            mask=pa.array(~is_valid),
        )

    assignment = F.arrow_udf(assign_batch, "cluster int, distance double")("features")
    return points.withColumn("_nearest", assignment).select(
        *points.columns, "_nearest.*"
    )


def centres_to_df(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Convert the centres to a ``(cluster, centre)`` DataFrame."""
    return create_local_df(
        spark, enumerate(centres.tolist()), "cluster int, centre array<double>"
    )
