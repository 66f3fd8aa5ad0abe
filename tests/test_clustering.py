"""Tests for feature encoding, k-means and silhouette scores against NumPy reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodemill.functions.vectors import to_mllib_vector
from lodemill.operators import clustering
from lodemill.operators.batches import to_points
from lodemill.operators.encoding import FeatureEncoding
from lodemill.plans.local import create_local_df
from lodemill.sources.tables import read_table
from lodemill.traffic import queries
from lodemill.traffic.connections import POINTS_PER_TASK, cache_features
from lodemill.traffic.labels import assign_nearest_labels, compute_silhouettes
from lodemill.traffic.sql import LABELLED_VECTORS
from tests.support import physical_plan, collect_sorted_rows, fetch_sql_rows


def squared_distances(points, targets):
    return np.array([((points - target) ** 2).sum(axis=1) for target in targets]).T


def pairwise_silhouettes(points, labels):
    distances = squared_distances(points, points)
    scores = []
    for row, label in zip(distances, labels, strict=True):
        num_other_members = (labels == label).sum() - 1
        intra_distance = row[labels == label].sum() / max(num_other_members, 1)
        inter_distance = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if num_other_members and max(intra_distance, inter_distance)
            else 0
        )
    return np.array(scores)


def make_points_df(spark, points):
    return create_local_df(
        spark,
        [(point,) for point in np.asarray(points, float).tolist()],
        "features array<double>",
    )


def load_labelled_vectors(data_dir):
    ids, labels, vectors = zip(
        *fetch_sql_rows(data_dir, f"{LABELLED_VECTORS} ORDER BY conn_id"), strict=True
    )
    return np.array(ids), np.array(labels, dtype=object), np.array(vectors)


def test_encoding_scales_without_centring_and_round_trips_through_table(spark):
    rows = [
        (1, 0.1, "b", "same"),
        (2, 0.1, "a", "same"),
        (3, 0.1, "c", "same"),
        (6, 0.1, "c", "same"),
    ]
    df = create_local_df(
        spark, rows, "x int, constant double, kind string, only string"
    ).repartition(3)
    encoding = FeatureEncoding.fit(df, ["x", "constant"], ["kind", "only"])
    assert FeatureEncoding.from_table(encoding.to_table(spark)) == encoding
    expected = [
        [0.4629, 0, 0, 0],
        [0.9258, 0, 0, 2],
        [1.3887, 0, 1.7321, 0],
        [2.7775, 0, 1.7321, 0],
    ]
    vectors = [
        vector for _, vector in collect_sorted_rows(df.select("x", encoding.vector()))
    ]
    np.testing.assert_allclose(vectors, expected, atol=1e-4)
    assert collect_sorted_rows(df.select(encoding.one_hot("only")).distinct()) == [
        ([],)
    ]


@pytest.mark.parametrize("scale", [1e160, 5e307, 1e-200])
def test_extreme_finite_values_are_scaled_by_standard_deviation(spark, scale):
    df = create_local_df(spark, [(0.0,), (-scale,), (3 * scale,)], "x double")
    vectors = sorted(
        vector
        for (vector,) in df.select(
            FeatureEncoding.fit(df, ["x"], []).vector()
        ).collect()
    )
    np.testing.assert_allclose(
        vectors, np.array([[-1], [0], [3]]) / np.std([-1, 0, 3], ddof=1)
    )


def test_cluster_assignment_is_exact_far_from_origin_and_breaks_ties_by_lowest_index(
    spark,
):
    centres = 1e9 + np.array([[0.0], [2.0], [2.0]])
    assigned_df = clustering.assign_clusters(
        make_points_df(spark, 1e9 + np.array([[0], [1], [1.25]])), centres
    )
    assert collect_sorted_rows(assigned_df.drop("features")) == [
        (0, 0.0),
        (0, 1.0),
        (1, 0.75),
    ]


def test_large_partial_sums_are_merged_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_COLLECTED_NUMBERS", 0)
    [totals] = clustering.compute_cluster_totals(
        make_points_df(spark, [[1], [2], [9]]), [np.array([[0.0], [10], [99]])]
    )
    assert (totals.sizes.tolist(), totals.means().tolist()) == (
        [2, 1, 0],
        [[1.5], [9], [99]],
    )


def test_kmeans_uses_distinct_points_as_centres_when_fewer_than_k(spark):
    centres = clustering.fit_kmeans(
        make_points_df(spark, [[1, 0], [5, 5], [9, 0]] * 2), k=60
    )
    assert sorted(centres.tolist()) == [[1, 0], [5, 5], [9, 0]]


def test_label_silhouettes_match_pairwise_reference(spark, odd_dir):
    _, labels, points = load_labelled_vectors(odd_dir)
    has_label = np.array([label is not None for label in labels])
    labels, scores = labels[has_label], pairwise_silhouettes(
        points[has_label], labels[has_label]
    )
    rows = queries.connection_label_silhouette(spark, odd_dir).collect()
    assert {row.label for row in rows} == set(labels)
    for label, *actual in rows:
        assert actual == pytest.approx(
            [(labels == label).sum(), scores[labels == label].mean(), scores.mean()]
        )


def test_warm_start_matches_reference_lloyd_iterations(spark, sample_dir):
    _, labels, points = load_labelled_vectors(sample_dir)
    distinct_labels = sorted(set(labels) - {None})
    centres = np.array(
        [points[labels == label].mean(axis=0) for label in distinct_labels]
    )
    for _ in range(40):
        assignments, previous_centres = (
            squared_distances(points, centres).argmin(axis=1),
            centres,
        )
        centres = np.array(
            [
                points[assignments == i].mean(axis=0) if i in assignments else centre
                for i, centre in enumerate(previous_centres)
            ]
        )
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= 1e-5:
            break
    sizes = np.bincount(
        squared_distances(points, centres).argmin(axis=1),
        minlength=len(distinct_labels),
    )
    rows = sorted(queries.connection_kmeans_warm_start(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == list(zip(distinct_labels, sizes, strict=True))
    np.testing.assert_allclose([row.centre for row in rows], centres, atol=1e-9)


def test_cache_features_limits_partition_size(spark):
    points_df = spark.range(0, 7 * POINTS_PER_TASK, 1, 4).selectExpr(
        "array(double(id)) AS features"
    )
    with cache_features(points_df) as features_df:
        partition_sizes = [
            size
            for _, size in features_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 7 * POINTS_PER_TASK
        and max(partition_sizes) <= POINTS_PER_TASK
    )


def test_mllib_conversion_preserves_values_without_json_serialization(spark):
    rows = [
        ((4, [0, 1, 3], [0.1, -1e-200, 2.5]),),
        ((4, [0, 1, 1], [0.0, 7.0, 0.0]),),
        ((4, [0, 1, 2], [0.0] * 3),),
    ]
    points_df = create_local_df(
        spark,
        rows,
        "features struct<size: int, slots: array<int>, values: array<double>>",
    )
    vectors_df = clustering.to_mllib_points(points_df)
    assert (
        vectors_df.collect() == points_df.select(to_mllib_vector(points_df)).collect()
    )
    assert "json" not in physical_plan(vectors_df).lower()


def test_neighbourhoods_prune_most_centres_without_changing_totals(spark):
    rng = np.random.default_rng(3)
    anchors = 10.0 * rng.integers(0, 9, (30, 5))
    matrix = np.vstack(
        [
            anchors[rng.integers(30, size=3000)] + rng.integers(-2, 3, (3000, 5)),
            np.zeros((5, 5)),
        ]
    )
    # Integer coordinates and duplicate centres produce many exact distance ties.
    centres = np.vstack([anchors + 1, anchors - 1, anchors[:5] + 1])
    points_df = create_local_df(
        spark, [(row,) for row in matrix.tolist()], "features array<double>"
    )
    neighbourhoods_df = clustering.pack_neighbourhoods(
        points_df, np.vstack([anchors, np.zeros(5)])
    )
    [totals], assignments = clustering.compute_cluster_totals(
        neighbourhoods_df, [centres]
    ), squared_distances(matrix, centres).argmin(axis=1)
    np.testing.assert_array_equal(
        totals.sizes, np.bincount(assignments, minlength=len(centres))
    )
    np.testing.assert_array_equal(
        totals.sums, [matrix[assignments == i].sum(axis=0) for i in range(len(centres))]
    )
    assert (
        max(
            map(
                len,
                to_points(
                    neighbourhoods_df.toArrow()["features"].combine_chunks()
                ).rivals(centres),
            )
        )
        < 10
    )
