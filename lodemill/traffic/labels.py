"""Label-based analysis of encoded connections. Label comparison is case- and whitespace-sensitive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill import DEFAULT_SEED
from lodemill.functions.literals import string_literals
from lodemill.functions.vectors import to_mllib_vector
from lodemill.operators import clustering, evaluation
from lodemill.operators.silhouette import measure_groups, with_silhouette
from lodemill.operators.trees import ClassificationTask, Classifier, TreeSettings
from lodemill.plans.local import collect_bounded, create_local_df
from lodemill.traffic.connections import EncodedTraffic, cache_features

LABEL_TREE_SETTINGS = TreeSettings(max_depth=10)


def assign_nearest_labels(points: DataFrame) -> DataFrame:
    """Add the label with the nearest centroid and the ``distance`` to that centroid."""
    labels, label_stats = measure_groups(points, "label")
    nearest_label = F.get(string_literals(labels), "cluster")
    return clustering.assign_clusters(points, label_stats.means).withColumn(
        "nearest_label", nearest_label
    )


def compute_silhouettes(points: DataFrame) -> DataFrame:
    """Compute the mean silhouette score per label and across all labelled points."""
    scored = with_silhouette(points, "label")
    per_label = scored.groupBy("label").agg(
        F.count("*").alias("connections"), F.avg("silhouette").alias("silhouette")
    )
    overall = F.expr("sum(silhouette * connections) OVER () / sum(connections) OVER ()")
    return per_label.withColumn("overall_silhouette", overall)


def refine_label_centres(points: DataFrame) -> DataFrame:
    """Run k-means on all points, initialized from the label centroids. The result is deterministic."""
    labels, label_stats = measure_groups(points, "label")
    with cache_features(points) as features:
        [centres] = clustering.refine_centres(features, [label_stats.means])
        [totals] = clustering.compute_cluster_totals(features, [centres])
    rows = zip(labels, totals.sizes.astype(int).tolist(), centres.tolist(), strict=True)
    return create_local_df(
        points.sparkSession,
        rows,
        "start_label string, connections bigint, centre array<double>",
    )


@dataclass(frozen=True)
class LabelClassifier:
    """A decision tree on feature vectors of size ``width``, whose class IDs are indices into ``labels``."""

    labels: list[str]
    width: int
    tree: Classifier

    @classmethod
    def fit(
        cls,
        traffic: EncodedTraffic,
        settings: TreeSettings = LABEL_TREE_SETTINGS,
        seed: int = DEFAULT_SEED,
    ) -> LabelClassifier:
        labelled = traffic.points.filter(F.col("label").isNotNull())
        width = len(traffic.encoding.slots)
        labels = sorted(
            row.label
            for row in collect_bounded(labelled.select("label").distinct(), "labels")
        )
        label_index = F.array_position(string_literals(labels), F.col("label")) - 1
        train_df = labelled.select(
            _vector_with_size_hint(labelled, width), label_index.alias("label")
        )
        task = ClassificationTask(["features"], "label", len(labels))
        return cls(labels, width, task.fit(train_df, settings, seed))

    def predict(self, points: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``prediction`` column containing the predicted label."""
        other_cols = points.drop("features").columns
        predicted = self.tree.predict(
            points.select(*other_cols, _vector_with_size_hint(points, self.width))
        )
        return predicted.select(
            *other_cols,
            F.get(string_literals(self.labels), "prediction").alias("prediction"),
        )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and weighted F1, ignoring unlabelled connections."""
    return evaluation.overall_metrics(
        evaluation.confusion_counts(predictions.dropna(subset="label"), "label")
    )


def _vector_with_size_hint(points: DataFrame, width: int) -> Column:
    """Return ``features`` as an MLlib vector with size metadata, so MLlib need not read the data to infer it."""
    return to_mllib_vector(points).alias(
        "features", metadata={"ml_attr": {"num_attrs": width}}
    )
