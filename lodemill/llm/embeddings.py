"""Near-duplicate detection for embeddings: vectors with the same label whose cosine similarity meets a threshold."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.llm.descent import NNDescentConfig, NeighbourGraph, unit_vectors
from lodemill.operators.batches import steps
from lodemill.operators.graphs import connected_components
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize

_TILE_VECTORS = 512
# Approximate number of vector elements in each block of audit queries sent to the tasks.
_AUDIT_BLOCK_VALUES = 1 << 20


class RecallTooLowError(RuntimeError):
    """Raised when the estimated recall is still below the configured minimum after the last round."""


@dataclass(frozen=True)
class RecallAuditConfig:
    """Settings for the brute-force recall audit, run on a fresh sample after each round of seeding and refinement.

    The audit samples a ``share`` of all vectors, with a minimum of roughly ``sample``. If duplicates are rare, the
    sample grows until it contains ``linked`` unsaturated vectors that have a link, or all unsaturated vectors.

    Recall is the fraction of a sampled vector's links to other distinct vectors that the search found. It is averaged
    per stratum (saturated vectors, vectors with one neighbour, and vectors with several), and the lowest average is
    used. The search repeats until recall reaches ``target``, and fails if it is below ``minimum`` after ``max_rounds``.
    """

    sample: int = 2000
    target: float = 0.99
    minimum: float = 0.9
    max_rounds: int = 10
    share: float = 0.02
    linked: int = 500


@dataclass(frozen=True)
class NearDuplicates:
    """Result of a near-duplicate search.

    ``groups`` contains ``(vec_id, n_links, component_id, kept)`` for every input row. ``recall`` is the estimate from
    the last audit, or None if its sample contained no links.
    """

    groups: DataFrame
    recall: float | None


def find_embedding_duplicates(
    embeddings: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    audit: RecallAuditConfig = RecallAuditConfig(),
) -> NearDuplicates:
    """Cluster ``(vec_id, embedding, label)`` rows with NN-descent and mark each component's smallest id as kept.

    Cosine similarity is computed in double precision, and pairs below the threshold are never linked. Identical vectors
    are deduplicated for the search, but every copy is counted, including repeated rows. A row has no links if its label
    is null, or if its vector is null, empty, zero or contains a null or non-finite element. Vectors of different
    dimensions are never linked. A row with a null id is kept only if its component has no non-null id.
    """
    norm = _l2_norm(F.col("embedding"))
    rows = embeddings.select(
        "vec_id", "label", F.col("embedding").alias("vector"), norm.alias("length")
    )
    is_valid = (
        F.col("label").isNotNull()
        & (F.col("length") > 0)
        & (F.col("length") < math.inf)
    )
    content_key = F.struct(F.xxhash64("space", "vector").alias("hash"), F.col("length"))
    rows = rows.withColumn("space", F.xxhash64("label", F.size("vector")))
    rows = rows.withColumn("content", F.when(is_valid, content_key))
    vector_aggs = [
        F.any_value(name).alias(name) for name in ("space", "vector", "length")
    ]
    duplicate_aggs = F.count("*").alias("copies"), F.min("vec_id").alias("id")
    nodes = rows.filter(is_valid).groupBy("content").agg(*vector_aggs, *duplicate_aggs)
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    graph = NeighbourGraph(nodes, descent)
    for attempt in range(max(audit.max_rounds, 1)):
        graph.seed()
        graph.refine()
        components = Lookup.measure(
            connected_components(graph.connections(), "node", "other"), "node"
        )
        members = components.join(nodes, "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        saturated = Lookup.build(
            graph.saturated().withColumn("saturated", F.lit(True)), "node"
        )
        link_counts = _count_linked_vectors(
            graph, members, saturated, descent.threshold
        )
        members = materialize(saturated.join(members, "left").join(link_counts, "node"))
        recall = _estimate_recall(members, descent.threshold, audit, attempt)
        if recall is None or recall >= audit.target:
            break
    if recall is not None and recall < audit.minimum:
        raise RecallTooLowError(
            f"only {recall:.1%} of the links were found in {audit.max_rounds} rounds"
        )

    min_ids = Lookup.build(
        members.groupBy("component").agg(F.min("id").alias("component_id")), "component"
    )
    assignments = Lookup.build(
        min_ids.join(members).select("content", "component_id", "reached"), "content"
    )
    component_id = F.coalesce("component_id", "vec_id")
    groups = assignments.join(rows, "left").select(
        "vec_id",
        F.coalesce(F.col("reached") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
    return NearDuplicates(groups, recall)


def _l2_norm(vector: Column) -> Column:
    """Compute the L2 norm without overflow. A null or non-finite element gives a null or non-finite result."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def _estimate_recall(
    members: DataFrame, threshold: float, audit: RecallAuditConfig, seed: int
) -> float | None:
    """Return the lowest per-stratum recall, so that a large, easy stratum cannot mask misses in a small one."""
    found_expr = "reached - copies AS found"
    saturated_expr = "saturated IS NOT NULL AS crowded"
    members = members.selectExpr(
        "node", "space", "vector", "length", "copies", found_expr, saturated_expr
    )
    n_nodes, avg_dim = members.agg(F.count("*"), F.avg(F.size("vector"))).first()
    sample_bucket = F.pmod(F.xxhash64("space", "vector", F.lit(seed)), F.lit(n_nodes))
    min_samples = max(audit.sample, math.ceil(audit.share * n_nodes), 1)
    offset = 0
    linked_counts = Counter()
    recall_sums = Counter()
    while offset < n_nodes and (
        offset < min_samples
        or linked_counts.total() - linked_counts["crowd"] < audit.linked
    ):
        pool, n_needed = (
            (members, min_samples - offset)
            if offset < min_samples
            else (members.filter("NOT crowded"), offset)
        )
        block_size = min(n_needed, math.ceil(_AUDIT_BLOCK_VALUES / avg_dim))
        queries = pool.filter(
            sample_bucket.between(offset, offset + block_size - 1)
        ).toArrow()
        for stratum, n_linked, recall_sum in (
            _compute_recall_stats(members, queries, threshold).collect()
            if len(queries)
            else []
        ):
            linked_counts[stratum] += n_linked
            recall_sums[stratum] += recall_sum
        offset += block_size
    return min(
        (recall_sums[stratum] / linked_counts[stratum] for stratum in linked_counts),
        default=None,
    )


def _compute_recall_stats(
    members: DataFrame, queries: pa.Table, threshold: float
) -> DataFrame:
    """Return, per stratum, the number of ``queries`` that have links and the sum of their recalls.

    Each query is compared with every member of the same ``space``. Only per-query, per-batch counts are shuffled.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in np.intersect1d(batch["space"], queries["space"]):
                query_batch = (
                    queries.filter(queries["space"].to_numpy() == space)
                    .combine_chunks()
                    .to_batches()[0]
                )
                candidates = batch.filter(batch["space"].to_numpy() == space)
                query_vectors = unit_vectors(query_batch)
                query_nodes = query_batch["node"].to_numpy()
                vectors = unit_vectors(candidates)
                nodes = candidates["node"].to_numpy()
                copies = candidates["copies"].to_numpy()
                link_counts, neighbour_counts = np.zeros(
                    (2, len(query_batch)), np.int64
                )
                for rows in steps(len(candidates), len(query_batch)):
                    match_idx, query_idx = np.divmod(
                        np.flatnonzero(vectors[rows] @ query_vectors.T >= threshold),
                        len(query_batch),
                    )
                    not_self = nodes[rows][match_idx] != query_nodes[query_idx]
                    np.add.at(
                        link_counts,
                        query_idx[not_self],
                        copies[rows][match_idx[not_self]],
                    )
                    neighbour_counts += np.bincount(
                        query_idx[not_self], minlength=len(query_batch)
                    )
                counts = query_batch.select(["node", "found", "crowded"]).append_column(
                    "links", pa.array(link_counts)
                )
                yield counts.append_column(
                    "partners", pa.array(neighbour_counts)
                ).filter(link_counts > 0)

    counts = members.mapInArrow(
        count_links, "node long, found long, crowded boolean, links long, partners long"
    )
    stratum = (
        F.when(F.col("crowded"), "crowd")
        .when(F.sum("partners") == 1, "pair")
        .otherwise("group")
        .alias("kind")
    )
    recalls = counts.groupBy("node", "found", "crowded").agg(
        stratum, (F.col("found") / F.sum("links")).alias("share")
    )
    return recalls.groupBy("kind").agg(F.count("*"), F.sum("share"))


def _count_linked_vectors(
    graph: NeighbourGraph, members: DataFrame, saturated: Lookup, threshold: float
) -> DataFrame:
    """Return ``(node, reached)``, where ``reached`` counts the node's own copies plus the rows linked to it."""
    neighbours = (
        graph.links()
        .selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .distinct()
    )
    copies = Lookup.measure(
        members.select(F.col("node").alias("other"), "copies"), "other"
    )
    partial_counts = (
        copies.join(neighbours)
        .select("node", "copies")
        .union(members.select("node", "copies"))
    )
    if saturated.size_bytes:
        exact_counts = _count_exact_neighbours(
            saturated.join(members, "left"), threshold
        )
        partial_counts = saturated.join(partial_counts, "left_anti").union(exact_counts)
    return partial_counts.groupBy("node").agg(F.sum("copies").alias("reached"))


def _count_exact_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial ``(node, copies)`` counts of each ``saturated`` node's matches in its component, itself included.

    Members within half the threshold angle of the component's centroid form its core. Any two of them are linked, so
    links within the core are counted without comparisons. Only pairs with a non-core member are compared, tile by tile.
    """
    saturated_components = Lookup.build(
        members.filter("saturated").select("component").distinct(), "component"
    )
    members = saturated_components.join(members, "left_semi")
    elements = members.select("component", "length", F.posexplode("vector"))
    sums = elements.groupBy("component", "pos").agg(
        F.sum(F.col("col") / F.col("length")).alias("sum")
    )
    centroids = sums.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    products = F.zip_with(
        "vector", "centre", lambda value, weight: value / F.col("length") * weight
    )
    dot = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    in_core = dot > (math.sqrt((1 + threshold) / 2) + 1e-9) * _l2_norm(F.col("centre"))
    members = materialize(
        Lookup.build(centroids, "component")
        .join(members)
        .withColumn("core", in_core)
        .drop("centre")
    )

    queries = members.filter("saturated")
    core_sizes = Lookup.build(
        members.filter("core").groupBy("component").agg(F.sum("copies").alias("size")),
        "component",
    )
    tile_pairs = _tile_pairs(queries, members.filter("NOT core"))
    tile_pairs = tile_pairs.union(
        _tile_pairs(queries.filter("NOT core"), members.filter("core"))
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        ):
            query_batch, candidates = (
                pa.RecordBatch.from_struct_array(tile.values) for tile in tiles
            )
            is_linked = (
                unit_vectors(query_batch) @ unit_vectors(candidates).T >= threshold
            )
            is_linked |= np.equal.outer(query_batch["node"], candidates["node"])
            yield pa.record_batch(
                {
                    "node": query_batch["node"],
                    "copies": is_linked @ candidates["copies"].to_numpy(),
                }
            )

    core_counts = core_sizes.join(queries.filter("core")).select("node", "size")
    return tile_pairs.mapInArrow(count_links, "node bigint, copies bigint").union(
        core_counts
    )


def _tile_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join the tiles of ``left`` and ``right`` within each component, using a distinct join key per pair."""
    n_tiles = F.ceil(F.count("*") / _TILE_VECTORS)
    grids = left.groupBy("component").agg(n_tiles.alias("rows"))
    grids = Lookup.build(
        grids.join(
            right.groupBy("component").agg(n_tiles.alias("columns")), "component"
        ),
        "component",
    )

    def build_tiles(df: DataFrame, tile_axis: str, replica_axis: str) -> DataFrame:
        return (
            grids.join(df)
            .groupBy(
                "component",
                replica_axis,
                F.pmod(F.xxhash64("node"), tile_axis).alias(tile_axis),
            )
            .agg(
                F.collect_list(F.struct("node", "vector", "length", "copies")).alias(
                    f"{tile_axis}_tile"
                )
            )
            .withColumn(
                replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
            )
        )

    pairs = build_tiles(left, "rows", "columns").join(
        build_tiles(right, "columns", "rows"), ["component", "rows", "columns"]
    )
    return pairs.select("rows_tile", "columns_tile")
