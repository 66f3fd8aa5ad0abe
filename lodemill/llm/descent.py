"""Build an approximate nearest-neighbour graph with NN-descent, which iteratively compares neighbours of neighbours.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011).
Nodes are ``(node, space, vector, length)`` rows and are only compared within the same ``space``. All comparisons run in
groups of bounded size, so a dense cluster of similar vectors costs no more per vector than the rest of the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodemill import DEFAULT_SEED
from lodemill.llm.arrays import sizes_to_offsets, is_run_start, build_star_edges
from lodemill.operators.batches import to_list_array, to_matrix
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import Lookup
from lodemill.plans.numbering import top_per_group
from lodemill.plans.storage import RollingCheckpoint, materialize

_CANDIDATE_SCHEMA = "node bigint, other bigint, cosine double"
_CODE_BITS = 48
_CELLS_PER_STEP = 1 << 18
_COSINE_SENTINEL = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for NN-descent. A *link* is a pair whose cosine similarity is at least ``threshold``.

    Each neighbour list starts with capacity ``neighbours`` and doubles when links fill it, up to ``max_neighbours``.
    Seeding sorts the vectors by their codes in ``tables`` random-hyperplane LSH tables and compares them in blocks of
    ``block_size``. Refinement stops after ``max_iterations``, or once the fraction of links added by an iteration is at
    most ``min_gain``, both overall and among unsaturated nodes.
    """

    threshold: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 64
    tables: int = 8
    block_size: int = 256
    max_iterations: int = 10
    min_gain: float = 0.001
    seed: int = DEFAULT_SEED


class NeighbourGraph:
    """The current neighbour lists, stored in ``edges`` as ``(node, other, cosine, fresh, links, worst)``.

    ``fresh`` flags edges added in the last step, ``links`` counts the links in the node's list, and ``worst`` is the
    cosine a new candidate must exceed. Every step is checkpointed to a table, so work can resume after executor loss.
    """

    def __init__(self, nodes: DataFrame, config: NNDescentConfig):
        self._nodes = nodes
        self._settings = config
        self._steps = 0
        self._passes = RollingCheckpoint(nodes.sparkSession)
        self._vectors = Lookup.measure(nodes.select("node", "vector", "length"), "node")
        self._ties = create_local_df(
            nodes.sparkSession, [], "node bigint, other bigint"
        )
        self.edges = create_local_df(
            nodes.sparkSession,
            [],
            f"{_CANDIDATE_SCHEMA}, fresh boolean, links bigint, worst double",
        )

    def links(self) -> DataFrame:
        """Return ``(node, other, cosine)`` for all edges that meet the similarity threshold."""
        return self.edges.filter(F.col("cosine") >= self._settings.threshold).select(
            "node", "other", "cosine"
        )

    def connections(self) -> DataFrame:
        """Return ``(node, other)`` edges that connect the endpoints of every link seen, even if no list retained it."""
        return self.links().drop("cosine").unionByName(self._ties)

    def saturated(self) -> DataFrame:
        """Return each ``node`` that may be missing links because it or a linked neighbour has the maximum number."""
        is_full = F.col("links") >= self._settings.max_neighbours
        full_nodes = Lookup.build(
            self.edges.filter(is_full).select("node").distinct(), "node"
        )
        linked_to_full_df = full_nodes.renamed(node="other").join(
            self.links(), "left_semi"
        )
        return full_nodes.table.union(linked_to_full_df.select("node")).distinct()

    def seed(self) -> None:
        """Add candidate neighbours by sorting on new random LSH codes, which tends to make similar vectors adjacent."""
        config = self._settings
        seed = (self._settings.seed, self._steps)
        candidates_per_table = math.ceil(2 * config.neighbours / config.tables)

        @F.arrow_udf("array<bigint>")
        def compute_lsh_codes(vectors: pa.Array) -> pa.Array:
            return _hyperplane_codes(vectors, config.tables, seed)

        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts = np.flatnonzero(
                    is_run_start(batch["space"].to_numpy())
                    | is_run_start(batch["table"].to_numpy())
                )
                runs = np.split(np.arange(len(batch)), starts[1:])
                blocks = [
                    block
                    for run in runs
                    for block in np.array_split(run, -(-len(run) // config.block_size))
                ]
                yield from _compare_within_groups(
                    batch, np.array([*map(len, blocks)]), candidates_per_table, config
                )

        codes_df = self._nodes.select(
            "node",
            "space",
            "vector",
            "length",
            F.posexplode(compute_lsh_codes("vector")),
        )
        codes_df = codes_df.withColumnRenamed("pos", "table").orderBy(
            "space", "table", "col", "node"
        )
        members_df = codes_df.withColumns(
            {"fresh": F.lit(True), "worst": F.lit(_COSINE_SENTINEL)}
        )
        self._absorb(members_df.mapInArrow(compare_blocks, _CANDIDATE_SCHEMA))

    def refine(self) -> None:
        """Run local joins until the link count converges or ``max_iterations`` is reached."""
        link_count = self.links().count()
        for _ in range(self._settings.max_iterations):
            self._absorb(self._local_joins())
            previous_count = link_count
            link_count = self.links().count()
            if (
                link_count - previous_count <= self._settings.min_gain * link_count
                and self._settled_outside_crowds()
            ):
                return

    def _settled_outside_crowds(self) -> bool:
        """Check convergence on unsaturated nodes only, since dense clusters dominate the total link count."""
        links_df = self.edges.filter(F.col("cosine") >= self._settings.threshold)
        unsaturated_df = Lookup.build(self.saturated(), "node").join(
            links_df, "left_anti"
        )
        new_count, total_count = unsaturated_df.agg(
            F.count_if("fresh"), F.count("*")
        ).first()
        return new_count <= self._settings.min_gain * total_count

    def _local_joins(self) -> DataFrame:
        """Compare a sample of each pivot's forward and reverse neighbours, preferring links and then new edges."""
        config = self._settings
        symmetric_df = self.edges.selectExpr(
            "stack(2, node, other, other, node) AS (pivot, node)", "cosine", "fresh"
        )
        is_link = (F.max("cosine") >= config.threshold).alias("is_link")
        neighbours_df = symmetric_df.groupBy("pivot", "node").agg(
            is_link, F.bool_or("fresh").alias("fresh")
        )
        sort_keys = [
            F.desc("is_link"),
            F.desc("fresh"),
            F.xxhash64("pivot", "node", F.lit(self._steps)),
        ]
        members_df = top_per_group(
            neighbours_df, ["pivot"], sort_keys, 2 * config.neighbours
        )
        cutoff_lookup = Lookup.build(
            self.edges.select("node", "worst").distinct(), "node"
        )
        member = F.struct(
            "node",
            "vector",
            "length",
            "fresh",
            F.coalesce("worst", F.lit(_COSINE_SENTINEL)).alias("worst"),
        )
        members_df = self._vectors.join(cutoff_lookup.join(members_df, "left"))
        groups_df = members_df.groupBy("pivot").agg(
            F.collect_list(member).alias("members")
        )

        def compare_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for member_lists in (batch["members"] for batch in batches):
                members = pa.RecordBatch.from_struct_array(member_lists.flatten())
                yield from _compare_within_groups(
                    members,
                    member_lists.value_lengths().to_numpy(),
                    config.neighbours,
                    config,
                )

        return groups_df.mapInArrow(compare_members, _CANDIDATE_SCHEMA)

    def _absorb(self, candidates: DataFrame) -> None:
        """Merge candidates into each neighbour list, keeping the most similar and growing the list if links fill it."""
        config = self._settings
        candidates = materialize(candidates)
        self._ties = self._ties.unionByName(
            candidates.filter("cosine IS NULL").drop("cosine")
        )
        existing_df = self.edges.selectExpr("node", "other", "cosine", "false AS fresh")
        merged_df = existing_df.unionByName(
            candidates.filter("cosine IS NOT NULL").withColumn("fresh", F.lit(True))
        )
        merged_df = merged_df.groupBy("node", "other").agg(
            F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
        )
        ranked_df = top_per_group(
            merged_df, ["node"], [F.desc("cosine"), "other"], config.max_neighbours
        )
        node_window = Window.partitionBy("node")
        doublings = F.greatest(
            F.ceil(F.log2((F.col("links") + 0.5) / config.neighbours)), F.lit(0)
        )
        capacity = F.least(
            config.neighbours * F.pow(F.lit(2), doublings), F.lit(config.max_neighbours)
        )
        edges_df = ranked_df.withColumn(
            "links", F.count_if(F.col("cosine") >= config.threshold).over(node_window)
        )
        cutoff = F.when(
            F.max("place").over(node_window) == capacity,
            F.min("cosine").over(node_window),
        ).otherwise(_COSINE_SENTINEL)
        self.edges = self._passes.store(
            edges_df.filter(F.col("place") <= capacity)
            .withColumn("worst", cutoff)
            .drop("place")
        )
        self._steps += 1


def unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Normalize each ``vector`` by its ``length`` in double precision. All vectors must have the same dimension."""
    return to_matrix(batch["vector"]) / batch["length"].to_numpy()[:, None]


def _hyperplane_codes(
    vectors: pa.Array, num_tables: int, seed: tuple[int, int]
) -> pa.ListArray:
    """Compute an LSH code per vector and table, with one sign bit per random hyperplane."""
    dimensions = vectors.value_lengths().to_numpy()
    codes = np.zeros((len(vectors), num_tables), np.int64)
    for dimension in np.unique(dimensions):
        matrix = to_matrix(vectors.filter(dimensions == dimension))
        rng = np.random.default_rng(seed)
        for table in range(num_tables):
            sign_bits = matrix @ rng.standard_normal((dimension, _CODE_BITS)) > 0
            codes[dimensions == dimension, table] = sign_bits @ (
                1 << np.arange(_CODE_BITS)
            )
    return to_list_array(codes.ravel(), np.full(len(vectors), num_tables))


def _compare_within_groups(
    members: pa.RecordBatch,
    group_sizes: np.ndarray,
    top_k: int,
    config: NNDescentConfig,
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise cosines within consecutive groups, batching matrix products by group size and vector dimension.

    A member's candidates are its links, or its ``top_k`` nearest if it has fewer links, and must exceed its ``worst``.
    A full list may drop links, so extra null-cosine rows, at most one per member, preserve the group's connectivity.
    """
    group_starts = sizes_to_offsets(group_sizes)[:-1]
    shapes = np.column_stack(
        [group_sizes, members["vector"].value_lengths().to_numpy()[group_starts]]
    )
    for shape in np.unique(shapes[group_sizes > 1], axis=0):
        size, starts = shape[0], group_starts[(shapes == shape).all(axis=1)]
        for chunk_starts in np.array_split(
            starts, min(len(starts), -(-len(starts) * size**2 // _CELLS_PER_STEP))
        ):
            chunk = members.take((chunk_starts[:, None] + np.arange(size)).ravel())
            nodes, is_new, worst_cosines = (
                np.asarray(chunk[name]).reshape(-1, size)
                for name in ("node", "fresh", "worst")
            )
            normalized = unit_vectors(chunk).reshape(len(chunk_starts), size, -1)
            cosines = normalized @ normalized.transpose(0, 2, 1)
            cosines[
                np.eye(size, dtype=bool) | ~(is_new[:, :, None] | is_new[:, None, :])
            ] = _COSINE_SENTINEL
            is_link = cosines >= config.threshold
            candidate_counts = (
                is_link.sum(axis=2).clip(top_k, config.max_neighbours).clip(max=size)
            )
            cutoffs = np.take_along_axis(
                np.sort(cosines, axis=2), size - candidate_counts[:, :, None], axis=2
            )
            is_candidate = (cosines >= cutoffs) & (cosines > worst_cosines[:, :, None])
            group, src, dst = np.nonzero(
                is_candidate
                & (is_candidate.cumsum(axis=2, dtype=np.int32) <= config.max_neighbours)
            )
            yield _build_candidate_batch(
                nodes[group, src], nodes[group, dst], cosines[group, src, dst]
            )
            group, src, dst = np.nonzero(np.triu(is_link))
            leaves, roots = build_star_edges(nodes[group, src], nodes[group, dst])
            yield _build_candidate_batch(
                leaves, roots, pa.nulls(len(leaves), pa.float64())
            )


def _build_candidate_batch(
    nodes: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({"node": nodes, "other": neighbours, "cosine": cosines})
