"""Test boilerplate removal against SQL and brute-force references, and the line index lifecycle."""

import re
from collections import Counter

import pytest

from lodemill.llm import queries, sql
from lodemill.llm.lines import LineIndex, drop_frequent_lines
from lodemill.plans.lookup import BROADCAST_SETTING
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    settings,
)


def brute_force(documents, min_documents):
    def normalize(line):
        return line.encode().strip(b" \t\n\v\f\r").lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in documents]
    doc_freqs = Counter(
        key
        for _, lines in doc_lines
        for key in {normalize(line) for line in lines}
        if key
    )
    retained_lines = [
        [line for line in lines if doc_freqs[normalize(line)] < min_documents]
        for _, lines in doc_lines
    ]
    return [
        (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        for (doc_id, lines), retained in zip(doc_lines, retained_lines)
    ]


def make_corpus():
    variants = [
        "Read more",
        "  READ MORE\r",
        "\tread more\x0b",
        "read  more",
        "read more\u00a0",
        "Äh",
        "äh",
    ]
    documents = [
        (doc_id, f"{variants[doc_id % 7]}\n\n{random_text(doc_id, 20)}\nFooter")
        for doc_id in range(14)
    ]
    return [
        *documents,
        (20, "thrice\nthrice\nthrice"),
        (21, "footer\nFOOTER"),
        *edge_case_documents(),
    ]


def collect_cleaned_rows(cleaned_df):
    return collect_sorted_rows(
        cleaned_df.select("row.doc_id", "text", "n_lines", "n_dropped")
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_deduplication(spark, sample_dir),
        sample_dir,
        sql.LINES_WITHOUT_BOILERPLATE,
    )


@pytest.mark.parametrize(
    ("min_documents", "batches", "broadcast_bytes"), [(3, 4, 1 << 20), (2, 1, -1)]
)
def test_drops_frequent_lines_from_all_documents(
    spark, min_documents, batches, broadcast_bytes
):
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        cleaned_df = drop_frequent_lines(
            make_documents_df(spark, make_corpus()), min_documents, batches
        )
        assert_same_rows(
            collect_cleaned_rows(cleaned_df), brute_force(make_corpus(), min_documents)
        )


def test_index_reopens_compacts_and_reads_without_shuffle(spark, tmp_path):
    index_dir = str(tmp_path / "line's index")
    documents = make_corpus()
    levels = []
    for day in range(5):
        batch_df = make_documents_df(spark, documents[day::5])
        index = LineIndex.open(spark, index_dir, min_documents=3, fanout=2).add(
            batch_df, f"day {day}"
        )
        levels.append([level for level, _ in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert_same_rows(
        collect_cleaned_rows(index.clean(make_documents_df(spark, documents))),
        brute_force(documents, 3),
    )
    assert not re.search("Exchange", physical_plan(index.settled()))


def test_empty_index_drops_no_lines(spark, tmp_path):
    cleaned_df = LineIndex.open(spark, str(tmp_path)).clean(
        make_documents_df(spark, [(1, "a\nb")])
    )
    assert collect_cleaned_rows(cleaned_df) == [(1, "a\nb", 2, 0)]


def test_known_frequent_lines_are_not_reindexed(spark, tmp_path):
    batch_df = make_documents_df(spark, [(1, "footer\nfirst"), (2, "footer")])
    index = (
        LineIndex.open(spark, str(tmp_path), min_documents=2)
        .add(batch_df, "first")
        .add(batch_df, "second")
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for _, name in index.runs
    ] == [2, 1]
    assert index.settled().count() == 2
