"""Tests for SimHash fingerprints, near-duplicate grouping and threshold allocation against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from lodemill.llm import hamming, queries
from lodemill.llm.simhash import drop_near_copies, simhash_groups
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import BROADCAST_SETTING
from tests.llm.support import (
    brute_force_components,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    fetch_sql_rows,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def brute_force(documents):
    fingerprints = [fingerprint(text) for _, text in documents]
    indices = range(len(documents))
    components = brute_force_components(
        indices,
        (
            (a, b)
            for a, b in combinations(indices, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )
    member_ids = [
        [documents[j][0] for j in components[i] if documents[j][0] is not None]
        for i in indices
    ]
    return [
        (documents[i][0], f"{fingerprints[i]:016x}", min(member_ids[i], default=None))
        for i in indices
    ]


def make_corpus():
    near_duplicates = [
        (doc_id, random_text(doc_id % 3, 900) + f" ending {doc_id}")
        for doc_id in range(30)
    ]
    return [*near_duplicates, (40, random_text(0, 900).upper()), *edge_case_documents()]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert_same_rows(
        collect_sorted_rows(queries.simhash_near_duplicates(spark, sample_dir)),
        expected,
    )


def test_handles_edge_cases_with_broadcast_disabled(spark):
    with settings(spark, {BROADCAST_SETTING: -1}):
        assert_same_rows(
            collect_sorted_rows(
                simhash_groups(make_documents_df(spark, make_corpus()))
            ),
            brute_force(make_corpus()),
        )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    documents_df = make_documents_df(spark, make_corpus())
    deduplicated_df = drop_near_copies(documents_df)
    representatives = {
        row
        for row, (doc_id, _, group_id) in zip(make_corpus(), brute_force(make_corpus()))
        if doc_id == group_id
    }
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        list(
            {
                row
                for row in collect_sorted_rows(documents_df)
                if row[:2] in representatives
            }
        ),
    )


@pytest.mark.parametrize(("distance", "parts"), [(3, 2), (3, 3), (5, None), (0, None)])
def test_hamming_components_match_brute_force_on_skewed_data(spark, distance, parts):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(100)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(2000)
    )
    unsigned = {
        rng.choice([centres[0], rng.choice(centres)]) ^ mask for mask in flip_masks
    }
    values = np.array(list(unsigned), np.uint64)
    signed = values.view(np.int64).tolist()
    matching_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance)
    components = brute_force_components(
        signed, ((signed[a], signed[b]) for a, b in matching_pairs)
    )
    fingerprints_df = create_local_df(
        spark, [(value,) for value in signed], "fingerprint bigint"
    )
    expected = [
        (value, min(components[value]))
        for value in signed
        if min(components[value]) != value
    ]
    assert_same_rows(
        collect_sorted_rows(
            hamming.hamming_components(fingerprints_df, distance, parts)
        ),
        expected,
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(hamming.allocate_thresholds(list(costs)).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), query].sum(),
        )


def test_correlated_bits_are_grouped_together():
    correlation = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * -0.9
    assert sorted(map(sorted, hamming.group_correlated_bits(correlation, 4))) == [
        [*range(n, 64, 4)] for n in range(4)
    ]
