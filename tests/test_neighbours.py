"""Tests for pruned nearest-neighbour search against brute force. Small block sizes exercise every search step."""

import numpy as np
import pyarrow as pa
import pytest
from lodemill.operators.neighbours import best_by_cosine
from lodemill.plans.local import create_local_df

TOP_K = 5


def make_dense_df(spark, matrix):
    return create_local_df(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )


def collect_neighbour_lists(matches_df) -> dict[int, list[tuple[int, float]]]:
    neighbours = {}
    for row in sorted(matches_df.collect(), key=lambda row: row.place):
        neighbours.setdefault(row.query, []).append((row.candidate, row.score))
        assert row.place == len(neighbours[row.query])
    return neighbours


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def assert_exact_top_k(neighbours, similarities, tolerance, threshold=-np.inf):
    for query, row in enumerate(similarities):
        expected_scores = sorted(
            (score for score in np.delete(row, query) if score > threshold),
            reverse=True,
        )[:TOP_K]
        actual = dict(neighbours.get(query, []))
        assert query not in actual
        assert list(actual.values()) == pytest.approx(
            row[list(actual)].tolist(), abs=1e-6
        )
        assert list(actual.values()) == pytest.approx(
            expected_scores, abs=tolerance + 1e-6
        )


def assert_approximate_top_k(neighbours, similarities):
    """Assert that scores are correct and descending, and that recall@k is at least 90%, counting ties as hits."""
    num_hits = num_expected = 0
    for query, row in enumerate(similarities):
        expected_scores = np.sort(np.delete(row, query)[np.delete(row, query) > 0])[
            ::-1
        ][:TOP_K]
        actual = dict(neighbours.get(query, []))
        scores = list(actual.values())
        assert query not in actual and len(actual) == len(
            neighbours.get(query, [])
        ) <= len(expected_scores)
        assert scores == pytest.approx(
            row[list(actual)].tolist(), abs=1e-12
        ) and scores == sorted(scores, reverse=True)
        num_hits = num_hits + sum(
            score >= expected_scores[-1] - 1e-9 for score in scores
        )
        num_expected = num_expected + len(expected_scores)
    assert num_hits >= 0.9 * num_expected


@pytest.mark.parametrize("tolerance", [0.0, 0.02])
def test_cosine_search_stays_within_tolerance_with_many_duplicate_vectors(
    spark, tolerance
):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(450, 4)) * rng.choice([1e-20, 1, 50], (450, 1))
    vectors[:150], vectors[150:153] = vectors[0], 0
    neighbours = collect_neighbour_lists(
        best_by_cosine(make_dense_df(spark, vectors), TOP_K, tolerance, block_size=24)
    )
    assert_exact_top_k(
        neighbours, normalize_rows(vectors) @ normalize_rows(vectors).T, tolerance
    )


def test_cosine_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors = np.array([[1.0, 0], [-1, 0], [0, 1]])
    assert collect_neighbour_lists(
        best_by_cosine(make_dense_df(spark, vectors), TOP_K, block_size=2)
    )[0] == [(2, 0.0), (1, -1.0)]
