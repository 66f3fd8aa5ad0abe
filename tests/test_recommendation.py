"""Check latent factors against their normal equations, and recommendations against brute force and future plays."""

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lodemill.music import sql
from lodemill.operators import batches
from tests.support import collect_sorted_rows, fetch_sql_rows

PLAYS_SCHEMA = "user_id bigint, artist_id bigint, play_count int"


def collect_factors(factors_df) -> dict[int, np.ndarray]:
    return {key: np.array(factors) for key, factors in collect_sorted_rows(factors_df)}


def top_unseen_items(scores: dict[int, float], seen_items=()) -> list[int]:
    return heapq.nsmallest(
        5, scores.keys() - set(seen_items), key=lambda item: (-scores[item], item)
    )


def make_two_group_plays() -> list[tuple[int, int, int]]:
    """Generate plays in two groups by user and artist ID parity, with artist 0 and user 0 as hot keys."""
    rng = np.random.default_rng(8)
    plays = [
        (user, int(2 * rng.integers(1, 16) + user % 2), 3)
        for user in range(1, 61)
        for _ in range(10)
    ]
    return (
        plays
        + [(user, 0, 1) for user in range(61)]
        + [(0, 0, 2)] * 300
        + [(1, 2, -4), (70, 70, 0), (71, 3, -1)]
    )


@pytest.fixture(scope="module")
def stored(sample_dir):
    return fetch_sql_rows(
        sample_dir,
        f"SELECT user_id, artist_id, play_count FROM ({sql.CANONICAL_PLAYS})",
    )


@pytest.fixture(scope="module")
def delivered(sample_dir):
    return fetch_sql_rows(
        sample_dir,
        f"SELECT user_id, artist_id, play_count FROM ({sql.CANONICAL_INCOMING_PLAYS})",
    )


@pytest.fixture(scope="module")
def heard(stored):
    artists_by_user = defaultdict(set)
    for user, artist, _ in stored:
        artists_by_user[user].add(artist)
    return dict(artists_by_user)


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_solver_handles_non_positive_pivot():
    systems = np.array(
        [[[4.0, 2], [2, 3], [8, 8]], [[0, 1], [1, 0], [2, 3]]]
    ).transpose(1, 2, 0)
    np.testing.assert_allclose(
        batches.solve_positive_definite(systems).T, [[1, 2], [3, 2]]
    )
