"""Test leak detection against injected and brute-force matches, and its helpers against reference implementations."""

import random
import re

import numpy as np

from lodemill.llm import queries
from lodemill.llm.decontamination import (
    MatchingConfig,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from lodemill.llm.latent import SparseMatrix, randomized_svd
from lodemill.plans.local import create_local_df
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows

# Synthetic benchmark question.
QUESTION = "Which copper lighthouse did the Velmorian cartographer Oskel Brandt repaint after the great herring storm?"


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string, solution string")
    )


def test_query_matches_brute_force(spark, sample_dir):
    def fetch_normalized_texts(query):
        return [
            (key, f" {' '.join(re.findall(r'\w+', text.lower()))} ")
            for key, text in fetch_sql_rows(sample_dir, query)
        ]

    documents = fetch_normalized_texts("SELECT doc_id, text FROM documents")
    items = fetch_normalized_texts("SELECT item_id, text FROM benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
        ),
        expected,
    )


def test_paraphrases_match_only_when_answer_is_present(spark):
    paraphrase = "After the great herring storm, Oskel Brandt, a Velmorian cartographer, did repaint a copper lighthouse"
    documents = [
        *[(doc_id, random_text(doc_id, 300)) for doc_id in range(10, 60)],
        (
            1,
            f"{random_text(1, 500)} {QUESTION.upper().replace(' ', ',\n')} {random_text(2, 500)}",
        ),
        (
            2,
            f"{random_text(3, 90)} {paraphrase}: the Tower of Quillan. {random_text(4, 90)}",
        ),
        (
            3,
            f"{random_text(5, 90)} {paraphrase}, but nobody knows which. {random_text(6, 90)}",
        ),
        (
            4,
            f"{random_text(7, 90)} We saw the Tower of Quillan in a storm. {random_text(8, 90)}",
        ),
        (
            5,
            f"{random_text(9, 90)} {' '.join(reversed(QUESTION.split()))}: the Tower of Quillan.",
        ),
        *edge_case_documents(),
    ]
    items = [(7, QUESTION, "Tower of Quillan")] * 2 + [
        (8, None, None),
        (None, "", "x"),
        (9, "one", None),
    ]
    documents_df = make_documents_df(spark, documents)
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = find_leaks(documents_df, benchmark_df, "solution").select(
        "doc_id", "item_id", "kind", "answer_found"
    )
    assert collect_sorted_rows(leaks_df) == [
        (1, 7, "copy", False),
        (2, 7, "paraphrase", True),
    ]
    clean_rows = [
        row for row in collect_sorted_rows(documents_df) if row[0] not in (1, 2)
    ]
    assert_same_rows(
        collect_sorted_rows(drop_contaminated(documents_df, benchmark_df, "solution")),
        clean_rows,
    )


def test_recall_holds_with_edits_long_items_and_more_items_than_dimensions(spark):
    rng = random.Random(2)
    items = [
        (item_id, random_text(5000 + item_id, rng.choice([15, 30, 60, 200])), None)
        for item_id in range(600)
    ]
    documents = [(doc_id, random_text(doc_id, 400)) for doc_id in range(1000, 1400)]
    for item_id, text, _ in items[:200]:
        edited = " ".join(
            word if rng.random() > 0.1 else "changed" for word in text.split()
        )
        documents.append(
            (
                item_id,
                f"{random_text(item_id, rng.randrange(300))} {edited} {random_text(-item_id - 300, 100)}",
            )
        )
    config = MatchingConfig(rank=192, block_passages=700)
    leaks_df = find_leaks(
        make_documents_df(spark, documents),
        make_benchmark_df(spark, items),
        matching=config,
    )
    matches = set(collect_sorted_rows(leaks_df.select("doc_id", "item_id")))
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.95 * 200


def test_partial_verbatim_match_is_classified_as_excerpt(spark):
    words = random_text(77, 60).split()
    documents = [
        (length, f"{random_text(length, 200)} {' '.join(words[10 : 10 + length])}")
        for length in (0, 5, 9, 25, 30)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, documents),
        make_benchmark_df(spark, [(1, " ".join(words), None)]),
    )
    assert collect_sorted_rows(leaks_df.select("doc_id", "kind")) == [
        (25, "excerpt"),
        (30, "excerpt"),
    ]


def test_finds_all_verbatim_excerpts_in_large_benchmark(spark):
    rng = random.Random(3)
    items = [
        random_text(5000 + item_id, rng.randrange(45, 60)).split()
        for item_id in range(2000)
    ]
    documents = [(doc_id, random_text(doc_id, 400)) for doc_id in range(3000, 3200)]
    for item_id, words in enumerate(items[:400]):
        start = rng.randrange(25)
        excerpt = " ".join(words[start : start + 13 + item_id % 8])
        documents.append(
            (
                item_id,
                f"{random_text(item_id, rng.randrange(90))} {excerpt} {random_text(1000 + item_id, 60)}",
            )
        )
    benchmark_df = make_benchmark_df(
        spark, [(item_id, " ".join(words), None) for item_id, words in enumerate(items)]
    )
    leaks = collect_sorted_rows(
        find_leaks(make_documents_df(spark, documents), benchmark_df).select(
            "doc_id", "item_id"
        )
    )
    assert len(leaks) == 400
    assert_same_rows(leaks, [(item_id, item_id) for item_id in range(400)])


def test_ngram_matches_bypass_cosine_threshold_and_report_all_items(spark):
    ngram = random_text(1, 13).split()
    short_text = random_text(2, 9)
    items = [
        (1, f"{random_text(3, 150)} {' '.join(ngram)}", None),
        (2, f"{' '.join(ngram)} {random_text(4, 40)}", None),
    ]
    documents = [
        (1, " ".join(ngram)),
        (2, " ".join(ngram[:12])),
        (3, ngram[12]),
        (4, f"{random_text(5, 70)} {short_text}"),
    ]
    documents_df = create_local_df(
        spark, documents, "doc_id bigint, text string"
    ).coalesce(1)
    leaks_df = find_leaks(
        documents_df,
        make_benchmark_df(spark, [*items, (3, short_text, None)]),
        matching=MatchingConfig(min_cosine=2),
    )
    expected = [(1, 1, "excerpt"), (1, 2, "excerpt"), (4, 3, "copy")]
    assert_same_rows(
        collect_sorted_rows(leaks_df.select("doc_id", "item_id", "kind")), expected
    )


def test_short_items_require_full_match_with_rare_words_or_answer(spark):
    # The questions and answers are synthetic.
    items = [
        (1, "Who repainted Velmoria's copper lighthouse?", None),
        (2, "Is it red or blue?", "deep green"),
    ]
    items += [(3, "Is it red", "red"), (4, "Quillan", None)]
    snippets = [
        "WHO repainted Velmoria's copper lighthouse",
        "Who repainted Velmoria's old copper lighthouse?",
    ]
    snippets += [
        "Is it red or blue? Deep green.",
        "Is it red or blue? Quillan",
        "It is red or blue or deep green.",
    ]
    snippets += ["blue or red it is"] * 100
    documents = [
        (i, f"{random_text(i, 14)} {snippet} {random_text(500 + i, 40)}")
        for i, snippet in enumerate(snippets)
    ]
    documents_df = make_documents_df(spark, documents)
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = find_leaks(documents_df, benchmark_df, "solution").select(
        "doc_id", "item_id", "kind", "answer_found"
    )
    assert collect_sorted_rows(leaks_df) == [
        (0, 1, "copy", False),
        (2, 2, "copy", True),
    ]
    assert (
        drop_contaminated(documents_df, benchmark_df, "solution").count()
        == len(documents) - 2
    )


def test_empty_benchmark_drops_no_documents(spark):
    documents_df = make_documents_df(spark, edge_case_documents())
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == len(
        edge_case_documents()
    )


def test_randomized_svd_finds_the_leading_singular_triplets():
    rng = np.random.default_rng(4)
    rows = rng.integers(2000, size=20_000)
    columns = rng.integers(200, size=20_000)
    values = (rng.standard_normal(20_000) * 0.9**columns).astype(np.float32)
    dense = np.zeros((2000, 200))
    np.add.at(dense, (rows, columns), values)
    singular_values, right_vectors = randomized_svd(
        SparseMatrix(rows, columns, values, dense.shape).gram_times, 200, 5, 1, seed=1
    )
    exact_svd = np.linalg.svd(dense, full_matrices=False)
    np.testing.assert_allclose(singular_values, exact_svd.S[:5], rtol=1e-3)
    np.testing.assert_allclose(
        np.abs(exact_svd.Vh[:5] @ right_vectors), np.eye(5), atol=1e-2
    )


def test_common_subsequence_length_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(100):
        left, right = (rng.choices(range(6), k=rng.randrange(90)) for _ in range(2))
        dp = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            dp[i + 1, j + 1] = max(
                dp[i, j] + (left[i] == right[j]), dp[i, j + 1], dp[i + 1, j]
            )
        assert common_subsequence_length(left, right) == dp[-1, -1]
