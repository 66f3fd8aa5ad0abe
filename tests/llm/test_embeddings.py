"""Test NN-descent against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from lodemill.llm import queries
from lodemill.llm.descent import NNDescentConfig
from lodemill.llm.embeddings import (
    RecallAuditConfig,
    RecallTooLowError,
    find_embedding_duplicates,
)
from lodemill.plans.local import create_local_df
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "vec_id bigint, embedding array<double>, label int"
        )
    )


def brute_force(rows):
    groups, edges = {}, []
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and 0 < math.hypot(*vector) < math.inf
        ):
            groups.setdefault((label, len(vector)), {})[i] = np.divide(
                vector, math.hypot(*vector)
            )
    for group in groups.values():
        indices, unit_vectors = list(group), np.array(list(group.values()))
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)
            if a != b
        ]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows))
    components = brute_force_components(range(len(rows)), edges)
    min_ids = [
        min({rows[j][0] for j in components[i]} - {None}, default=None)
        for i in range(len(rows))
    ]
    return [
        (row[0], degree, min_id, row[0] == min_id)
        for row, degree, min_id in zip(rows, degrees.tolist(), min_ids)
    ]


def make_clusters(rng, cluster_specs, dimensions=32):
    """Generate a Gaussian cluster around a random centre for each ``(size, std)`` pair."""
    vectors = [
        rng.normal(rng.standard_normal(dimensions), std, (size, dimensions))
        for size, std in cluster_specs
    ]
    return [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(rng.permutation(np.vstack(vectors)).tolist())
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        fetch_sql_rows(sample_dir, "SELECT vec_id, embedding, label FROM embeddings")
    )
    assert_same_rows(
        collect_sorted_rows(
            queries.embedding_near_duplicates(spark, sample_dir).drop("audited_recall")
        ),
        expected,
    )


def test_handles_duplicates_edge_cases_and_clusters_exceeding_neighbour_limit(spark):
    rows = make_clusters(
        np.random.default_rng(1),
        [(700, 0.17), (120, 0.05), (30, 0.1), *[(2, 0.2)] * 40, *[(1, 0)] * 300],
    )
    vector = rows[0][1]
    rows += [(5000 + i, vector, 1) for i in range(20)] + [
        (5019, vector, 1),
        (None, vector, 1),
    ]
    rows += [
        (6000, vector, 2),
        (6001, vector, None),
        (6002, vector, None),
        (6003, vector[:5], 1),
        (None, None, None),
    ]
    rows += [
        (6004, [value * 1e200 for value in vector], 1),
        (6005, [value * 1e-200 for value in vector], 1),
    ]
    invalid_vectors = [[value, *vector[1:]] for value in (None, math.nan, math.inf)]
    for i, invalid_vector in enumerate([None, [], [0.0] * 32, *invalid_vectors]):
        rows += [(7000 + i, invalid_vector, 1), (7100 + i, invalid_vector, 1)]
    result = find_embedding_duplicates(make_embeddings_df(spark, rows))
    assert result.recall == 1
    assert_same_rows(collect_sorted_rows(result.groups), brute_force(rows))


def test_finds_all_edges_for_vectors_at_dense_cluster_boundary(spark):
    rng = np.random.default_rng(3)
    orthogonal = rng.standard_normal((2040, 63))
    cosines = np.repeat([0.997, 0.925], [2000, 40])[:, None]
    vectors = np.hstack(
        [
            cosines,
            np.sqrt(1 - cosines**2)
            * orthogonal
            / np.linalg.norm(orthogonal, axis=1, keepdims=True),
        ]
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    actual_degrees = dict(
        collect_sorted_rows(
            find_embedding_duplicates(make_embeddings_df(spark, rows)).groups.select(
                "vec_id", "n_links"
            )
        )
    )
    expected_degrees = (vectors[2000:] @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        np.mean(
            [
                actual_degrees[2000 + i] == degree
                for i, degree in enumerate(expected_degrees)
            ]
        )
        >= 0.9
    )


def test_poor_initialization_fails_audit_and_descent_recovers_recall(spark):
    rows = make_clusters(np.random.default_rng(2), [(1, 0)] * 1500, dimensions=6)
    poor_init = {"tables": 2, "block_size": 12}
    single_round_audit = RecallAuditConfig(max_rounds=1)
    with pytest.raises(RecallTooLowError):
        find_embedding_duplicates(
            make_embeddings_df(spark, rows),
            NNDescentConfig(max_iterations=0, **poor_init),
            single_round_audit,
        )
    result = find_embedding_duplicates(
        make_embeddings_df(spark, rows),
        NNDescentConfig(**poor_init),
        single_round_audit,
    )
    expected_degrees = {vec_id: degree for vec_id, degree, _, _ in brute_force(rows)}
    actual_degrees = dict(
        collect_sorted_rows(result.groups.select("vec_id", "n_links"))
    )
    assert all(
        actual_degrees[vec_id] <= degree for vec_id, degree in expected_degrees.items()
    )
    assert sum(actual_degrees.values()) >= 0.98 * sum(expected_degrees.values())


def test_dense_cluster_does_not_mask_missed_isolated_pairs(spark):
    rng = np.random.default_rng(4)
    rows = make_clusters(rng, [(2500, 0.02), *[(1, 0)] * 1500])
    for i in range(10):
        anchor, orthogonal = np.linalg.qr(rng.standard_normal((32, 2))).Q.T
        near_duplicate = 0.935 * anchor + math.sqrt(1 - 0.935**2) * orthogonal
        rows += [(5000 + i, anchor.tolist(), 1), (6000 + i, near_duplicate.tolist(), 1)]
    # Small blocks make a single initialization miss pairs, as it would on a large table.
    result = find_embedding_duplicates(
        make_embeddings_df(spark, rows),
        NNDescentConfig(tables=2, block_size=70, max_iterations=1),
    )
    pairs = collect_sorted_rows(
        result.groups.filter(
            "vec_id >= 6000 AND n_links = 1 AND component_id = vec_id - 1000"
        )
    )
    assert (len(pairs), result.recall) == (10, 1)


def test_audit_expands_sample_until_it_finds_rare_duplicates(spark):
    rows = make_clusters(np.random.default_rng(5), [*[(2, 0.2)] * 5, *[(1, 0)] * 2000])
    low_recall_config = NNDescentConfig(tables=1, block_size=2, max_iterations=0)
    with pytest.raises(RecallTooLowError):
        find_embedding_duplicates(
            make_embeddings_df(spark, rows),
            low_recall_config,
            RecallAuditConfig(sample=20, max_rounds=1),
        )


def test_recall_is_none_without_duplicates(spark):
    result = find_embedding_duplicates(
        make_embeddings_df(
            spark, make_clusters(np.random.default_rng(6), [(1, 0)] * 50)
        )
    )
    assert result.recall is None
