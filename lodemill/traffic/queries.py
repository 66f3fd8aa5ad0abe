"""Traffic queries over a data directory containing the ``net_connections`` and ``connection_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.operators import profiling
from lodemill.operators.drift import build_drift_report
from lodemill.operators.encoding import FeatureEncoding, build_category_index
from lodemill.plans.concurrency import run_concurrently
from lodemill.plans.layout import ensure_parallelism
from lodemill.plans.local import empty_if_no_training_data
from lodemill.plans.storage import get_output_path
from lodemill.sources.lines import read_lines
from lodemill.sources.tables import (
    Tables,
    read_table,
    table_path,
    write_table,
    write_tables,
)
from lodemill.traffic import labels
from lodemill.traffic.connections import (
    CATEGORICAL,
    CONNECTION_FORMAT,
    NUMERIC,
    OK,
    EncodedTraffic,
    encode_connections,
    is_complete,
)

PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99, 0.999)
QUANTILE_ACCURACY = 5000
NUM_ANOMALIES = 100


def _read_stored_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "net_connections")


def _encode_stored_traffic(spark: SparkSession, data_dir: str) -> EncodedTraffic:
    return EncodedTraffic.fit(_read_stored_connections(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "connection_lines"))


def _encode_and_ingest_traffic(spark: SparkSession, data_dir: str, output: str) -> list:
    return run_concurrently(
        spark,
        lambda: _encode_stored_traffic(spark, data_dir),
        lambda: CONNECTION_FORMAT.ingest(
            _lines(spark, data_dir), f"{output}/connections"
        ),
    )


def _classify_incoming_connections(
    spark: SparkSession, data_dir: str, output: str
) -> Tables:
    """Fit a decision tree on stored connections, then write ``predictions`` and ``quality`` for incoming ones."""
    traffic, incoming = _encode_and_ingest_traffic(spark, data_dir, output)
    encoded = encode_connections(traffic.encoding, incoming).filter(
        F.col("status") == OK
    )
    predicted = labels.LabelClassifier.fit(traffic).predict(encoded)
    predictions = write_table(
        predicted.select("line_id", "label", "prediction"), f"{output}/predictions"
    )
    return {
        "predictions": predictions,
        **write_tables({"quality": labels.evaluate_predictions(predictions)}, output),
    }


def connections_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming connections into a typed table and quarantine malformed lines."""
    lines = _lines(spark, data_dir)
    return CONNECTION_FORMAT.ingest(
        lines, get_output_path(spark, "connections_ingest")
    ).drop("file_name")


def connection_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each numeric feature to reveal heavy tails that distort scaling and clustering."""
    return profiling.approx_quantiles(
        ensure_parallelism(_read_stored_connections(spark, data_dir)),
        NUMERIC,
        PROBABILITIES,
        QUANTILE_ACCURACY,
    )


def connection_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between stored and incoming connections to help decide whether to retrain."""
    incoming = CONNECTION_FORMAT.ingest(
        _lines(spark, data_dir), get_output_path(spark, "connection_drift_report")
    )
    return build_drift_report(
        _read_stored_connections(spark, data_dir), incoming, NUMERIC, CATEGORICAL
    )


def connection_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the protocols, services and flags of complete connections by descending frequency."""
    complete = _read_stored_connections(spark, data_dir).filter(is_complete())
    return build_category_index(complete, CATEGORICAL).withColumnRenamed(
        "rows", "connections"
    )


def connection_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the protocol, service and flag of each complete connection."""
    complete = _read_stored_connections(spark, data_dir).filter(is_complete())
    encoding = FeatureEncoding.fit(complete, (), CATEGORICAL)
    return complete.select(
        "conn_id",
        *[encoding.one_hot(field).alias(f"{field}_vec") for field in CATEGORICAL],
    )


def connection_feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each feature vector slot, including its mean and the standard deviation used to scale it."""
    return _encode_stored_traffic(spark, data_dir).encoding.slot_table(spark)


def connection_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled vectors for clustering, writing the encoding and incomplete connections as side outputs."""
    traffic = _encode_stored_traffic(spark, data_dir)
    side_tables = {
        "encoding": traffic.encoding.to_table(spark),
        "incomplete": traffic.incomplete,
    }
    write_tables(side_tables, get_output_path(spark, "connection_scaled_features"))
    return (
        _read_stored_connections(spark, data_dir)
        .filter(is_complete())
        .select("conn_id", traffic.encoding.vector().alias("features"))
    )


def connection_encode_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved encoding of stored connections to incoming ones, also quarantining rows it cannot encode."""
    output = get_output_path(spark, "connection_encode_delivery")
    traffic, incoming = _encode_and_ingest_traffic(spark, data_dir, output)
    encoding = FeatureEncoding.from_table(
        write_table(traffic.encoding.to_table(spark), f"{output}/encoding")
    )
    encoded = encode_connections(encoding, incoming)
    write_table(
        encoded.filter(F.col("status") != OK).drop("features"), f"{output}/rejected"
    )
    return encoded.select(
        "line_id",
        "status",
        F.when(F.col("status") == OK, encoding.vector()).alias("features"),
    )


@empty_if_no_training_data("line_id bigint, label string, prediction string")
def connection_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming connections with a decision tree fitted on stored ones, and write its evaluation metrics."""
    return _classify_incoming_connections(
        spark, data_dir, get_output_path(spark, "connection_label_classifier")
    )["predictions"]


@empty_if_no_training_data("connections bigint, accuracy double, weighted_f1 double")
def connection_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy and weighted F1 of :func:`connection_label_classifier` on labelled incoming connections."""
    metrics = _classify_incoming_connections(
        spark, data_dir, get_output_path(spark, "connection_label_quality")
    )["quality"]
    return metrics.withColumnRenamed("rows", "connections")


@empty_if_no_training_data(
    "conn_id bigint, label string, nearest_label string, distance double"
)
def connection_nearest_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each connection's nearest label centroid, to suggest missing labels and spot possible mislabelling."""
    nearest = labels.assign_nearest_labels(
        _encode_stored_traffic(spark, data_dir).points
    )
    return nearest.select("conn_id", "label", "nearest_label", "distance")


@empty_if_no_training_data(
    "label string, connections bigint, silhouette double, overall_silhouette double"
)
def connection_label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the known labels as a baseline for evaluating clusterings."""
    return labels.compute_silhouettes(_encode_stored_traffic(spark, data_dir).points)


@empty_if_no_training_data(
    "start_label string, connections bigint, centre array<double>"
)
def connection_kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored connections with k-means, warm-started from the label centroids."""
    return labels.refine_label_centres(_encode_stored_traffic(spark, data_dir).points)
