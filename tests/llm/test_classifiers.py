"""Tests for the toxicity and quality models on held-out documents. The insults and junk text are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodemill.llm import queries
from lodemill.llm.quality import ImportanceModel, fit_importance, resample
from lodemill.llm.toxicity import Training, fit_toxicity
from lodemill.plans.local import create_local_df
from lodemill.sources.tables import read_table
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support import sample_data_dir, collect_sorted_rows

INSULTS = ("grumbleworm", "snarfhead", "blightnose")


def make_ids_df(spark, ids):
    return create_local_df(spark, [(doc_id,) for doc_id in ids], "doc_id bigint")


def make_toxic_corpus():
    """Build a corpus in which the first 20% of documents are toxic."""
    return [
        (doc_id, f"{random_text(doc_id, 60)} {INSULTS[doc_id % 3] * (doc_id < 200)}")
        for doc_id in range(1000)
    ]


def test_toxicity_query_on_held_out_labels(spark):
    data_dir = sample_data_dir("sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scored_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    )
    assert 0.2 < scored_pdf.held_out.mean() < 0.3
    positive_rates = scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.02


def test_class_prior_enables_detection_of_unlabelled_toxic_documents(spark):
    documents_df = make_documents_df(spark, make_toxic_corpus())
    confirmed_df = make_ids_df(spark, [*range(0, 200, 5), 0, None])

    def predict_toxic_ids(prior, training=Training()):
        score_col = fit_toxicity(documents_df, confirmed_df, prior, training).score(
            "text"
        )
        return {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                documents_df.where(score_col >= 0.5).select("doc_id")
            )
        }

    assert (
        predict_toxic_ids(prior=0.2)
        == predict_toxic_ids(0.2, Training(max_confirmed=30, max_unlabelled=500))
        == set(range(200))
    )
    # A prior equal to the confirmed fraction treats every unlabelled document as non-toxic.
    assert len(predict_toxic_ids(prior=0.04)) < 40


def test_toxicity_scoring_handles_edge_cases(spark):
    rows = [
        *make_toxic_corpus(),
        *edge_case_documents(),
        (5000, f"{random_text(1, 30_000)} SNARFHEAD! {random_text(2, 30_000)}"),
    ]
    documents_df = make_documents_df(spark, rows)
    score_col = fit_toxicity(
        documents_df, make_ids_df(spark, range(0, 200, 2)), 0.2
    ).score("text")
    edge_case_scores = collect_sorted_rows(
        documents_df.where("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 999").select(
            "doc_id", score_col
        )
    )
    assert len(edge_case_scores) == len(edge_case_documents()) + 1
    assert all(
        0.5 < score <= 1 if doc_id == 5000 else 0 <= score < 0.3
        for doc_id, score in edge_case_scores
    )
    untrained_score_col = fit_toxicity(documents_df, make_ids_df(spark, []), 0.2).score(
        "text"
    )
    assert collect_sorted_rows(documents_df.select(untrained_score_col).distinct()) == [
        (0.0,)
    ]


def test_quality_query_prefers_high_quality_documents(spark, sample_dir):
    resampled_df = queries.quality_resampling(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    assert resampled_df.where("selected").count() == round(
        resampled_df.count() * labels_df.agg(F.avg("quality")).first()[0]
    )
    selection_rates = (
        resampled_df.join(labels_df, "doc_id")
        .toPandas()
        .groupby("quality")
        .selected.mean()
    )
    assert selection_rates[1] >= 0.95 and selection_rates[0] <= 0.3


def test_resampling_excludes_junk_outside_target_distribution(spark):
    junk_rows = [
        (doc_id, random_text(doc_id, 100).upper().replace(" ", "!! "))
        for doc_id in range(400, 500)
    ]
    clean_rows = [(doc_id, random_text(doc_id, 100)) for doc_id in range(400)]
    documents_df = make_documents_df(
        spark, [*clean_rows, *junk_rows, *edge_case_documents()]
    )
    model = fit_importance(documents_df, make_ids_df(spark, range(0, 400, 2)))
    ranked_rows = resample(documents_df, model, 410).orderBy("draw").collect()
    assert [row.draw for row in ranked_rows] == [*range(1, documents_df.count() + 1)]
    assert {row.doc_id for row in ranked_rows if row.selected} & set(range(500)) == set(
        range(400)
    )
    assert [row[:2] for row in ranked_rows[-4:]] == [
        (doc_id, -math.inf) for doc_id in (None, 9001, 9002, 9003)
    ]
    assert (
        resample(documents_df.repartition(5), model, 410).orderBy("draw").collect()
        == ranked_rows
    )


def test_sampling_is_proportional_to_importance_weights(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, ("heads", "tails")[doc_id % 2]) for doc_id in range(40_000)]
    )
    model = ImportanceModel(np.random.default_rng(1).uniform(0, 3 / 512, 1 << 10))
    counts_df = (
        resample(documents_df, model, 1500)
        .groupBy("log_weight")
        .agg(F.count_if("selected"))
        .orderBy("log_weight")
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = counts_df.collect()
    assert low_count + high_count == 1500 and high_log_weight - low_log_weight > 0.3
    assert high_count / low_count == pytest.approx(
        math.exp(high_log_weight - low_log_weight), rel=0.2
    )
