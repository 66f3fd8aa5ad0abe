"""Tests for tree classifiers on training and held-out data, and for their evaluation metrics."""

from collections import Counter

import numpy as np
import pytest

from lodemill.cover import plots
from lodemill.linkage.queries import pair_match_classifier
from lodemill.sources.tables import read_table
from lodemill.traffic.queries import connection_label_quality
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def usable(spark, sample_dir):
    return plots.with_split(
        read_table(spark, sample_dir, "cover_plots").filter(plots.is_usable())
    )


def test_match_classifier_meets_f1_threshold_on_held_out_pairs(spark, sample_dir):
    confusion_matrix = Counter(
        collect_sorted_rows(
            pair_match_classifier(spark, sample_dir).select("is_match", "predicted")
        )
    )
    true_positives = confusion_matrix[True, True]
    misclassified = confusion_matrix[True, False] + confusion_matrix[False, True]
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.85


def test_attack_classifier_meets_accuracy_threshold_on_later_batch(spark, sample_dir):
    assert connection_label_quality(spark, sample_dir).first().accuracy >= 0.9


def make_noisy_df(spark, num_rows):
    label_expr = "if(id % 3 = 0, pmod(hash(id, 4), 3), int(x > 0) + z) AS label"
    feature_exprs = [
        "hash(id, 1) % 500 AS x",
        "pmod(hash(id, 2), 90) / 7 AS y",
        "pmod(hash(id, 3), 2) AS z",
        "0 AS flat",
    ]
    return (
        spark.range(0, num_rows, 1, 4)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", label_expr)
    )
