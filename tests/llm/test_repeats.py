"""Tests for repeated substring removal against a brute-force count of all byte windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from lodemill.llm import queries
from lodemill.llm.repeats import remove_repeats, find_repeated_suffixes
from lodemill.plans.lookup import BROADCAST_SETTING
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    physical_plan,
    collect_sorted_rows,
    settings,
    fetch_sql_rows,
)


def brute_force(documents, depth):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    window_counts = Counter(
        data[offset : offset + depth]
        for _, data in encoded_docs
        for offset in range(len(data) - depth + 1)
    )
    for doc_id, data in encoded_docs:
        repeat_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - depth + 1):
            if window_counts[data[offset : offset + depth]] > 1:
                repeat_mask[offset : offset + depth] = True
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask.tobytes())]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~repeat_mask
        ].tobytes()


def assert_matches_brute_force(spark, documents, depth, **options):
    rows = collect_sorted_rows(
        remove_repeats(make_documents_df(spark, documents), depth, **options)
    )
    actual = [
        (doc_id, size, [tuple(span.values()) for span in spans], deduplicated)
        for doc_id, size, spans, deduplicated in rows
    ]
    assert_same_rows(actual, list(brute_force(documents, depth)))


def test_query_matches_brute_force(spark):
    data_dir = sample_data_dir("sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            fetch_sql_rows(data_dir, "SELECT doc_id, text FROM documents"), 400
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(
        collect_sorted_rows(queries.repeated_span_removal(spark, data_dir)), expected
    )


def test_texts_are_shuffled_once(spark):
    result_df = queries.repeated_span_removal(spark, sample_data_dir("sf0.001"))
    result_df.collect()
    assert re.search(
        r"ReusedExchange \[document#\d+, content#\d+\]", physical_plan(result_df)
    )


def test_handles_length_threshold_multibyte_characters_overlaps_and_edge_cases(spark):
    passage = random_text(1, 200)
    documents = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"A{passage[500:899]}B"),
        (4, f"C{passage[500:899]}D"),
        (5, random_text(5, 100) + "é"),
        (6, random_text(5, 100) + "è"),
        (7, "-" * 401),
        (8, "=" * 400),
        (9, f"{random_text(9, 90)} between {random_text(9, 90)}"),
        (10, random_text(10, 200)[:300]),
        (11, random_text(10, 200)[300:600]),
        (12, random_text(10, 200)[:600]),
        (13, random_text(9007, 30_000)[65_300:65_900]),
    ]
    assert_matches_brute_force(spark, [*documents, *edge_case_documents()], 400)


@pytest.mark.parametrize(
    ("depth", "broadcast_bytes"), [(40, 1 << 20), (9, -1), (1, 1 << 20)]
)
def test_splitting_oversized_buckets_finds_all_repeats(spark, depth, broadcast_bytes):
    rng = random.Random(depth)
    shared_text = random_text(depth, 12)
    noise = ["".join(rng.choices("ab\x00", k=rng.randrange(60))) for _ in range(200)]
    documents = [
        (doc_id, noise[doc_id] + shared_text[doc_id % 5 :] + noise[-doc_id])
        for doc_id in range(100)
    ]
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        assert_matches_brute_force(
            spark,
            [*documents, (200, "xy" * 500), (201, "z")],
            depth,
            bucket_bytes=30 + 2 * depth,
        )


@pytest.mark.parametrize("depth", [3, 8, 13, 37, 300])
def test_radix_sort_returns_repeated_suffixes_in_sorted_order(depth):
    rng = np.random.default_rng(depth)
    data = np.tile(rng.choice(np.array([0, 1, 255], np.uint8), 700), 4)
    data[rng.integers(len(data), size=4)] = 7
    windows = [
        data[offset : offset + depth].tobytes()
        for offset in range(len(data) - depth + 1)
    ]
    offsets = find_repeated_suffixes(
        data, np.arange(len(windows)), np.zeros(len(windows)), depth
    )
    window_counts = Counter(windows)
    assert [windows[offset] for offset in offsets] == sorted(
        window for window in windows if window_counts[window] > 1
    )
