"""Tests for connected components and pointer resolution against pure-Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from lodemill.operators.graphs import connected_components, resolve_pointers
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import BROADCAST_SETTING
from tests.support import collect_sorted_rows, settings


def expected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_connected_components_of_path_star_and_random_graphs(spark, broadcast_bytes):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(-100, 0), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *[(node, node + 1) for node in range(70)],
        *[(2**40, node) for node in range(200, 300)] * 2,
        *[(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)],
        (5000, 5000),
    ]
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        actual = collect_sorted_rows(
            connected_components(
                create_local_df(spark, edges, "a bigint, b bigint"), "a", "b"
            )
        )
    assert sorted(actual) == sorted(expected_components(edges).items())


def test_resolve_pointers_finds_roots_and_detects_cycles(spark):
    rng = random.Random(4)
    pointers = {node: node + 1 for node in range(70)} | {
        node: rng.randrange(100, 310) for node in range(100, 300)
    }
    pointers |= {400 + step: 400 + (step + 1) % 8 for step in range(8)} | {
        410: 400,
        420: 420,
        421: 420,
    }

    def follow_pointers(node: int) -> tuple:
        path = [node]
        while pointers.get(path[-1], path[-1]) != path[-1]:
            if pointers[path[-1]] in path:
                return node, None, None, True
            path.append(pointers[path[-1]])
        return node, path[-1], len(path) - 1, False

    resolved_df = resolve_pointers(
        create_local_df(spark, pointers.items(), "node bigint, target bigint")
    )
    assert sorted(collect_sorted_rows(resolved_df)) == sorted(
        map(follow_pointers, pointers)
    )


def test_iterations_do_not_broadcast_tables_near_the_threshold(spark, monkeypatch):
    edges = [(node, node + 1) for node in range(4)]
    monkeypatch.setattr(
        F, "broadcast", lambda _: pytest.fail("a table near the limit was broadcast")
    )
    with settings(spark, {BROADCAST_SETTING: 500}):
        components_df = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), "a", "b"
        )
    assert dict(collect_sorted_rows(components_df)) == expected_components(edges)
