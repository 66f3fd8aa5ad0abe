"""Cosine nearest-neighbour search for low-dimensional dense vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill.functions.vectors import norm, l2_normalize
from lodemill.operators.batches import (
    FLOAT32_TOLERANCE,
    steps,
    to_list_array,
    to_matrix,
)
from lodemill.operators.neighbours import blocks
from lodemill.plans.layout import get_shuffle_partitions
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize

_FEW_BLOCKS = 32


def best_by_cosine(
    vectors: DataFrame, k: int, tolerance: float = 0.005, block_size: int | None = None
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``(id, vector)`` by cosine similarity (0 for a zero vector).

    No omitted vector outscores the last returned neighbour by more than ``tolerance``; 0 makes the search exact.

    The unit sphere is split into Voronoi cells around sampled vectors. Each query searches one block of its own cell,
    then all other blocks of every cell close enough to contain a better match. The denser the data, the more queries
    finish after the first step. A query is shuffled once per cell it probes, so unless ``block_size`` is given, cells
    grow with the data until their blocks reach the maximum size.
    """
    vectors = vectors.toDF("candidate", "vector")
    unit_vectors = vectors.withColumns(
        {"length": F.signum(norm("vector")), "vector": l2_normalize("vector")}
    )
    num_vectors = vectors.count()
    if not num_vectors:
        return blocks.no_lists(vectors.sparkSession)
    block_size = block_size or min(
        max(num_vectors // _FEW_BLOCKS, blocks.BLOCK_SIZE), blocks.MAX_BLOCK_SIZE
    )
    cells = _VoronoiCells.sample(unit_vectors, math.ceil(2 * num_vectors / block_size))
    assigned = materialize(
        unit_vectors.withColumn("cell", F.arrow_udf(cells.nearest, "bigint")("vector"))
    )
    block_counts = assigned.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks_per_cell = Lookup.bounded(block_counts, "cell", max_rows=len(cells.centres))
    # Number the blocks of cell c as c, c + stride, c + 2 * stride, ... so that they map to consecutive partitions.
    stride = len(cells.centres) * get_shuffle_partitions(vectors.sparkSession) + 1
    own_block = (
        F.col("cell") + F.pmod(F.xxhash64("candidate"), F.col("blocks")) * stride
    )
    all_blocks = F.sequence("cell", F.col("blocks") * stride - 1, F.lit(stride))
    members = blocks_per_cell.join(assigned).withColumn("block", own_block)
    own_matches = blocks.search_own_blocks(members, k)

    queries = members.selectExpr(
        "candidate AS query", "vector", "length", "block AS home"
    )
    threshold = F.coalesce(F.col("score") + tolerance - FLOAT32_TOLERANCE, F.lit(-1.0))
    candidate_cells = F.arrow_udf(cells.within_reach, "array<bigint>")(
        "vector", threshold
    )
    query_cells = (
        blocks.with_last_match(queries, own_matches, k)
        .filter(threshold < F.col("length"))
        .select("query", "home", F.explode(candidate_cells).alias("cell"))
    )
    probes = (
        blocks_per_cell.join(query_cells)
        .withColumn("block", F.explode(all_blocks))
        .filter("block != home")
    )
    probe_matches = blocks.search_visited_blocks(
        probes.select("query", "block"), members, k, block_size
    )
    return blocks.best(own_matches.unionByName(probe_matches), k)


@dataclass(frozen=True)
class _VoronoiCells:
    """A Voronoi partition of the unit sphere, in which each point belongs to its nearest centre."""

    centres: np.ndarray

    @classmethod
    def sample(cls, unit_vectors: DataFrame, max_cells: int) -> _VoronoiCells:
        """Sample the centres from the data, so that dense regions get small cells."""
        rows = (
            unit_vectors.orderBy(F.desc("length"), F.xxhash64("candidate"))
            .limit(max_cells)
            .select("vector")
            .toArrow()
        )
        centres = np.unique(to_matrix(rows["vector"].combine_chunks()), axis=0)
        return cls(centres[centres.any(axis=1)] if centres.any() else centres)

    def nearest(self, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        cell_ids = [
            (matrix[rows] @ self.centres.T).argmax(axis=1)
            for rows in steps(len(matrix), len(self.centres))
        ]
        return pa.array(np.concatenate(cell_ids))

    def within_reach(self, vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        """For each vector, return the cells that may contain a point with cosine similarity above its threshold.

        Any other cell lies beyond the hyperplane halfway between its centre and the vector's nearest centre. If the
        vector is at distance ``d`` from that hyperplane, no similarity beyond it exceeds ``sqrt(1 - d**2)``.
        """
        matrix = to_matrix(vectors)
        radii = np.sqrt(1 - np.clip(thresholds.to_numpy(), 0, 1) ** 2)
        cell_ids, lengths = [], []
        for rows in steps(len(matrix), len(self.centres)):
            cosines = matrix[rows] @ self.centres.T
            centre_dists = np.sqrt(
                np.maximum(
                    2 - 2 * self.centres[cosines.argmax(axis=1)] @ self.centres.T, 0
                )
            )
            mask = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= radii[rows, None] * centre_dists + FLOAT32_TOLERANCE
            )
            cell_ids.append(np.nonzero(mask)[1])
            lengths.append(mask.sum(axis=1))
        return to_list_array(np.concatenate(cell_ids), np.concatenate(lengths))
