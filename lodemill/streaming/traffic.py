"""Streaming anomaly detection and k-means updates against clusters of historical traffic."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodemill import DEFAULT_SEED
from lodemill.operators import clustering
from lodemill.operators.encoding import FeatureEncoding
from lodemill.plans.local import create_local_df
from lodemill.plans.numbering import number_rows
from lodemill.plans.storage import materialize
from lodemill.sources.tables import Tables
from lodemill.sources.versions import Versions
from lodemill.streaming.job import StreamJob
from lodemill.traffic.clusters import CLUSTERS, TrafficClusters
from lodemill.traffic.connections import (
    CONNECTION_FORMAT,
    OK,
    UNSEEN_CATEGORY,
    EncodedTraffic,
    encode_connections,
)

ALERT_QUANTILE = 0.99
CENTRES_SCHEMA = (
    "cluster int, weight double, connections bigint, drift double, centre array<double>"
)

_QUANTILE_ACCURACY = 10_000
_SCORED_SCHEMA = "line_id bigint, file_name string, status string, distance double, threshold double, alert boolean"


@dataclass(frozen=True)
class Baseline:
    """A model of historical traffic: feature encoding, clusters and 99th-percentile distance threshold."""

    encoding: FeatureEncoding
    centres: np.ndarray
    sizes: np.ndarray
    threshold: float

    @classmethod
    def fit_once(
        cls, history: DataFrame, path: str, k: int = CLUSTERS, seed: int = DEFAULT_SEED
    ) -> Baseline:
        """Load the baseline from ``path``, fitting and saving it if missing, so a restarted stream reuses its model."""
        store = Versions(history.sparkSession, path)
        if not store.numbers():
            traffic = EncodedTraffic.fit(history)
            fitted = TrafficClusters.fit(traffic.points, k, seed)
            clusters = TrafficClusters(
                fitted.centres,
                materialize(fitted.assigned.select("cluster", "distance")),
            )
            threshold = F.percentile_approx(
                "distance", ALERT_QUANTILE, _QUANTILE_ACCURACY
            ).alias("threshold")
            tables = {
                "encoding": traffic.encoding.to_table(store.spark),
                "clusters": clusters.summary(),
                "threshold": clusters.assigned.agg(threshold),
            }
            store.commit(0, tables)
        sizes, centres = _collect_cluster_arrays(
            store.latest("clusters"), "connections", "centre"
        )
        encoding = FeatureEncoding.from_table(store.latest("encoding"))
        return cls(
            encoding, centres, sizes, store.latest("threshold").first().threshold
        )

    def score(self, connections: DataFrame) -> DataFrame:
        """Add each connection's ``status``, its ``distance`` from the nearest centre, ``threshold`` and ``alert``."""
        status = F.col("status")
        alert = F.when(status == OK, F.col("distance") > self.threshold).otherwise(
            status == UNSEEN_CATEGORY
        )
        assigned = clustering.assign_clusters(
            encode_connections(self.encoding, connections), self.centres
        ).drop("features")
        return assigned.withColumns(
            {"threshold": F.lit(self.threshold), "alert": alert}
        )


@dataclass(frozen=True)
class ConnectionAlerts(StreamJob):
    """Flag connections that are far from every cluster of ``history`` or have an unseen category.

    Each micro-batch commits a ``scored`` table with all input fields and a ``quarantine`` table of malformed lines.
    """

    history: DataFrame
    k: int = CLUSTERS

    def start(self) -> list[StreamingQuery]:
        baseline = Baseline.fit_once(self.history, f"{self.output}/baseline", self.k)
        return [
            self._commit_each_delivery(
                CONNECTION_FORMAT, lambda batch, _: {"scored": baseline.score(batch)}
            )
        ]

    def result(self) -> DataFrame:
        empty_df = create_local_df(self.spark, [], _SCORED_SCHEMA)
        batch_ids = self.batches.numbers()
        return (
            self.batches.read("scored", batch_ids).select(empty_df.columns)
            if batch_ids
            else empty_df
        )


@dataclass(frozen=True)
class StreamingCentres(StreamJob):
    """Streaming k-means with exponential decay, initialized from ``history``.

    Each centre is the weighted mean of the connections assigned to it. A connection's weight halves for every
    ``half_life`` subsequent connections, in the same batch or a later one, so the decay rate is independent of batch
    size. ``half_life`` defaults to the number of complete connections in ``history``. Connections that cannot be
    encoded are written to each batch's ``rejected`` table.
    """

    history: DataFrame
    k: int = CLUSTERS
    half_life: float | None = None

    def start(self) -> list[StreamingQuery]:
        baseline = Baseline.fit_once(self.history, f"{self.output}/baseline", self.k)
        return [
            self._commit_each_delivery(
                CONNECTION_FORMAT, partial(self._moved_centres, baseline)
            )
        ]

    def result(self) -> DataFrame:
        """Return each cluster's decayed ``weight``, streamed ``connections`` count and ``drift`` from the baseline."""
        return self._latest("centres", CENTRES_SCHEMA)

    def _moved_centres(
        self, baseline: Baseline, connections: DataFrame, batch_id: int
    ) -> Tables:
        if batch_id:
            weights, prev_counts, centres = _collect_cluster_arrays(
                self.result(), "weight", "connections", "centre"
            )
        else:
            weights = baseline.sizes
            prev_counts = np.zeros_like(baseline.sizes)
            centres = baseline.centres
        encoded = encode_connections(baseline.encoding, connections)
        is_valid = F.col("status") == OK
        half_life = self.half_life or float(baseline.sizes.sum())
        counts, batch_totals = _compute_decayed_totals(
            encoded.filter(is_valid), centres, half_life
        )
        decayed = weights * 0.5 ** (counts.sum() / half_life)
        merged = clustering.ClusterTotals(
            centres,
            decayed + batch_totals.sizes,
            centres * decayed[:, None] + batch_totals.sums,
        )
        new_centres = merged.means()
        drift = np.linalg.norm(new_centres - baseline.centres, axis=1)
        columns = (
            np.arange(len(new_centres)),
            merged.sizes,
            prev_counts + counts,
            drift,
            new_centres,
        )
        rows = zip(*[column.tolist() for column in columns], strict=True)
        return {
            "centres": create_local_df(self.spark, rows, CENTRES_SCHEMA),
            "rejected": encoded.filter(~is_valid).drop("features"),
        }


def _compute_decayed_totals(
    points: DataFrame, centres: np.ndarray, half_life: float
) -> tuple[np.ndarray, clustering.ClusterTotals]:
    """Return per-cluster point counts, and totals in which each point is decayed by its age within the batch."""
    newest_first = number_rows(
        points.select("line_id", "features"), [F.desc("line_id")], "place"
    )
    weight = F.pow(F.lit(0.5), (F.col("place") - 1) / half_life)
    width = centres.shape[1]
    # Append a constant feature of 1 so the same aggregation also sums the weights.
    entries = F.arrays_zip(
        F.array_append("features.slots", width), F.array_append("features.values", 1.0)
    )
    exploded = clustering.assign_clusters(newest_first, centres).select(
        "*", F.inline(entries).alias("slot", "value")
    )
    aggregated = (
        exploded.groupBy("cluster", "slot")
        .agg(F.count("*"), F.sum(weight * F.col("value")))
        .toArrow()
    )
    cluster, slot, *totals = (column.to_numpy() for column in aggregated.columns)
    counts, sums = np.zeros((2, len(centres), width + 1))
    counts[cluster, slot], sums[cluster, slot] = totals
    return counts[:, width].astype(int), clustering.ClusterTotals(
        centres, sums[:, width], sums[:, :width]
    )


def _collect_cluster_arrays(clusters: DataFrame, *columns: str) -> list[np.ndarray]:
    """Collect ``columns`` of a table with one row per cluster into arrays ordered by cluster ID."""
    rows = sorted(clusters.select("cluster", *columns).collect())
    return [np.array([row[column] for row in rows]) for column in columns]
