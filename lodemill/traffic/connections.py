"""File format and feature encoding for network connections."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.functions.numeric import all_not_null, to_double_array, finite_or_null
from lodemill.operators.encoding import FeatureEncoding
from lodemill.plans.layout import limit_partition_rows
from lodemill.plans.storage import cached_for_fit
from lodemill.sources.records import Field, LineFormat

# The 41 connection features and their types, in source file order. The label is the next field.
FEATURE_TYPES = {
    "duration": "int",
    "protocol_type": "string",
    "service": "string",
    "flag": "string",
    "src_bytes": "bigint",
    "dst_bytes": "bigint",
    "land": "int",
    "wrong_fragment": "int",
    "urgent": "int",
    "hot": "int",
    "num_failed_logins": "int",
    "logged_in": "int",
    "num_compromised": "int",
    "root_shell": "int",
    "su_attempted": "int",
    "num_root": "int",
    "num_file_creations": "int",
    "num_shells": "int",
    "num_access_files": "int",
    "num_outbound_cmds": "int",
    "is_host_login": "int",
    "is_guest_login": "int",
    "conn_count": "int",
    "srv_count": "int",
    "serror_rate": "double",
    "srv_serror_rate": "double",
    "rerror_rate": "double",
    "srv_rerror_rate": "double",
    "same_srv_rate": "double",
    "diff_srv_rate": "double",
    "srv_diff_host_rate": "double",
    "dst_host_count": "int",
    "dst_host_srv_count": "int",
    "dst_host_same_srv_rate": "double",
    "dst_host_diff_srv_rate": "double",
    "dst_host_same_src_port_rate": "double",
    "dst_host_srv_diff_host_rate": "double",
    "dst_host_serror_rate": "double",
    "dst_host_srv_serror_rate": "double",
    "dst_host_rerror_rate": "double",
    "dst_host_srv_rerror_rate": "double",
}
FEATURES = tuple(FEATURE_TYPES)
CATEGORICAL = tuple(name for name in FEATURES if FEATURE_TYPES[name] == "string")
NUMERIC = tuple(name for name in FEATURES if name not in CATEGORICAL)
_RATES = tuple(name for name in FEATURES if FEATURE_TYPES[name] == "double")

CONNECTION_FORMAT = LineFormat(
    fields=(
        *(Field(name, sql_type) for name, sql_type in FEATURE_TYPES.items()),
        Field("label", "string"),
    ),
    separator=",",
    nulls=("",),
)

# Stored connections also include the metadata columns added by the collector.
STORED_SCHEMA = f"conn_id bigint, captured_at timestamp_ntz, {CONNECTION_FORMAT.schema}"

OK = "ok"
INCOMPLETE = "incomplete"
UNSEEN_CATEGORY = "unseen_category"

# A point takes over 500 bytes in memory, about 25 times its size on disk.
POINTS_PER_TASK = 100_000


def is_complete() -> Column:
    """Return a predicate that is true when no feature is null, NaN or infinite. It never evaluates to null."""
    rates = to_double_array(_RATES)
    return (
        all_not_null(FEATURES)
        & finite_or_null(F.array_min(rates)).isNotNull()
        & finite_or_null(F.array_max(rates)).isNotNull()
    )


@dataclass(frozen=True)
class EncodedTraffic:
    """An encoding fitted on complete connections, with their compact ``features`` vectors in ``points``."""

    encoding: FeatureEncoding
    points: DataFrame
    incomplete: DataFrame

    @classmethod
    def fit(cls, connections: DataFrame) -> EncodedTraffic:
        complete = connections.filter(is_complete())
        encoding = FeatureEncoding.fit(complete, NUMERIC, CATEGORICAL)
        points = complete.withColumn("features", encoding.point()).drop(*FEATURES)
        return cls(encoding, points, connections.filter(~is_complete()))


def cache_features(points: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache only ``features`` for the duration of a fit, in bounded-size partitions spread across all cores."""
    return cached_for_fit(
        limit_partition_rows(points.select("features"), POINTS_PER_TASK),
        "complete connections",
    )


def encode_connections(encoding: FeatureEncoding, connections: DataFrame) -> DataFrame:
    """Add ``status`` and ``features`` (null unless the status is ``ok``) to a batch or stream of connections."""
    status = (
        F.when(~is_complete(), INCOMPLETE)
        .when(encoding.knows_categories(), OK)
        .otherwise(UNSEEN_CATEGORY)
    )
    features = F.when(F.col("status") == OK, encoding.point())
    return connections.withColumn("status", status).withColumn("features", features)
