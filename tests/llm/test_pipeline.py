"""End-to-end tests for the corpus pipeline on sample data, edge-case rows and empty input."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lodemill.llm import queries
from lodemill.plans.storage import OUTPUT_SETTING, materialize
from lodemill.sources.tables import read_table
from tests.llm import test_lines, test_simhash
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    edge_case_documents,
)
from tests.support import collect_sorted_rows, settings, fetch_sql_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, sample_dir):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    with settings(spark, {OUTPUT_SETTING: tmp_path}):
        token_ids = dict(
            collect_sorted_rows(
                corpus_pipeline.run(spark, sample_dir)
                .where("round_trip")
                .select("doc_id", "ids")
            )
        )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/corpus_pipeline/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, sample_dir, "documents").dtypes
        for df in stage_dfs
    )
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()
    non_toxic, stripped, deduplicated, decontaminated = (
        dict(collect_sorted_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )

    labels = fetch_sql_rows(sample_dir, "SELECT doc_id, toxic FROM labels")
    assert sum(
        (doc_id in non_toxic) == bool(toxic) for doc_id, toxic in labels
    ) <= 0.04 * len(labels)
    assert (
        stripped
        == {
            doc_id: text
            for doc_id, text, *_ in test_lines.brute_force(non_toxic.items(), 10)
        }
        != non_toxic
    )
    canonical_ids = {
        canonical_id
        for *_, canonical_id in test_simhash.brute_force(list(stripped.items()))
    }
    assert (
        deduplicated
        == {doc_id: stripped[doc_id] for doc_id in canonical_ids}
        != stripped
    )
    items = [
        text for (text,) in fetch_sql_rows(sample_dir, "SELECT text FROM benchmark")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in items)
    }
    assert (
        contaminated_ids
        and not contaminated_ids & decontaminated.keys()
        and len(decontaminated) >= len(deduplicated) - 1.5 * len(contaminated_ids)
    )
    processor = SentencePieceProcessor(model_proto=queries.piece_model().serialized)
    assert token_ids == {
        doc_id: processor.encode(text) for doc_id, text in decontaminated.items()
    }


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, sample_dir):
    rows = [
        *edge_case_documents(),
        *fetch_sql_rows(
            sample_dir, "SELECT doc_id, text FROM documents WHERE doc_id < 300"
        ),
    ]
    documents_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = documents_df
        documents_df = materialize(stage(spark, documents_df, sample_dir))
        assert documents_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(
            documents_df.select(CONFLICTING_COLUMN_NAMES).distinct()
        ) == [tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)]
    encoded_pdf = corpus_pipeline.STAGES[-1][1](
        spark, documents_df, sample_dir
    ).toPandas()
    assert len(encoded_pdf) == documents_df.count() and encoded_pdf.round_trip.all()
    assert sorted(encoded_pdf.doc_id[encoded_pdf.doc_id > 9003]) == [
        9004,
        9005,
        9006,
        9007,
        9008,
        9009,
        9010,
        9010,
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.line_deduplication,
        queries.toxicity_scores,
        queries.quality_resampling,
        queries.simhash_near_duplicates,
        queries.benchmark_leaks,
        queries.repeated_span_removal,
        queries.token_store_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
