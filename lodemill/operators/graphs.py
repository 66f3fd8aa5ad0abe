"""Pointer resolution and connected components, in a number of iterations logarithmic in the path length.

Neighbours are only aggregated and joined, never collected, so arbitrarily skewed node degrees are supported.
Each iteration writes a checkpoint table for recovery from executor loss and releases the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import RollingCheckpoint

# Every broadcast is first collected to the driver, so the lookups of all iterations share one size limit.
_LOOKUPS_PER_GRAPH = 8


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` pointers, one row per node, to a terminal node that has no pointer or points at itself.

    Returns ``(node, end, hops, looped)``. Nodes on or leading into a longer cycle have null ``end`` and ``hops``.
    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    first_hops = pointers.selectExpr(
        "node", "target", "bigint(node != target) AS hops", "node = target AS ended"
    )
    checkpoint = RollingCheckpoint(pointers.sparkSession)
    paths = checkpoint.store(first_hops)
    node_count, unresolved_count = paths.agg(
        F.count("*"), F.count_if(~F.col("ended"))
    ).first()
    while unresolved_count:
        target_lookup = Lookup.bounded(
            paths.toDF("target", "next", "next_hops", "next_ended"),
            "target",
            max_rows=node_count,
        )
        paths = checkpoint.store(
            target_lookup.join(paths, "left").selectExpr(
                "node",
                "coalesce(next, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("ended")).count()
        if unresolved_count == previous_count:
            # Each iteration resolves at least one node if any can reach an end, so no progress means only cycles remain.
            break
    return paths.selectExpr(
        "node",
        "if(ended, target, NULL) AS end",
        "if(ended, hops, NULL) AS hops",
        "NOT ended AS looped",
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every node of an undirected graph except the smallest in each component.

    ``component`` is that smallest node. The algorithm alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    edge_checkpoint = RollingCheckpoint(edges.sparkSession)
    node_checkpoint = RollingCheckpoint(edges.sparkSession)
    edges = edge_checkpoint.store(
        _orient_edges(edges, F.col(left), F.col(right)).distinct()
    )
    max_nodes = 2 * edges.count()
    while True:
        nodes = node_checkpoint.store(_summarize_neighbours(edges))
        if nodes.filter("smaller > 1 OR (smaller = 1 AND larger > 0)").isEmpty():
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        # Large-star: reconnect each node's larger neighbours to the minimum node in its neighbourhood.
        min_lookup = _build_iteration_lookup(
            nodes.select(F.col("node").alias("low"), "least"), "low", max_nodes
        )
        edges = min_lookup.join(edges).select("high", F.col("least").alias("low"))
        # Small-star: keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours there.
        min_lookup = _build_iteration_lookup(
            edges.groupBy("high").agg(F.min("low").alias("least")), "high", max_nodes
        )
        endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = edge_checkpoint.store(
            _orient_edges(min_lookup.join(edges), endpoint, F.col("least")).distinct()
        )


def _build_iteration_lookup(table: DataFrame, key: str, max_nodes: int) -> Lookup:
    return Lookup.bounded(table, key, max_rows=max_nodes).one_of(_LOOKUPS_PER_GRAPH)


def _orient_edges(edges: DataFrame, left: Column, right: Column) -> DataFrame:
    return edges.filter(left != right).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """For each node, find the minimum of itself and its neighbours, and count its smaller and larger neighbours."""
    is_high_end = F.col("node") == F.col("high")
    return (
        edges.withColumn("node", F.explode(F.array("high", "low")))
        .groupBy("node")
        .agg(
            F.min("low").alias("least"),
            F.count_if(is_high_end).alias("smaller"),
            F.count_if(~is_high_end).alias("larger"),
        )
    )
