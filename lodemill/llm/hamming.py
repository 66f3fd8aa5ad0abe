"""Clustering of 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle.

Divide the bits into m partitions and give partition i a threshold t_i >= -1, such that the thresholds sum to d - m + 1.
Two fingerprints within distance d then differ in at most t_i bits in some partition i. Any such allocation finds every
match, so each fingerprint uses the one with the fewest estimated candidates: it skips partitions where its value is
common and uses a larger radius in the others. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill.llm.arrays import flatten_lists, build_star_edges
from lodemill.llm.sums import aggregate_array
from lodemill.operators.graphs import connected_components
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize

_BITS = 64
# Maximum width of a bit partition's slices. Candidate counts are estimated from exact per-slice histograms.
_SLICE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
_TILE_FINGERPRINTS = 256


@dataclass(frozen=True)
class BitPartition:
    """A subset of the 64 ``bits``, with distance histograms for each slice. ``shells[slice][distance, value]`` is
    the fraction of all fingerprints whose slice is at exactly that Hamming distance from the value.
    """

    bits: Sequence[int]
    shells: Sequence[np.ndarray]

    @property
    def mask(self) -> np.int64:
        """The bitmask that selects this partition's bits."""
        return np.uint64(sum(1 << bit for bit in self.bits)).view(np.int64)

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of this partition's bits."""
        subsets = (
            subset
            for count in range(threshold + 1)
            for subset in combinations(self.bits, count)
        )
        return np.array(
            [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
        ).view(np.int64)

    def costs(self, fingerprints: np.ndarray, n_rows: int) -> np.ndarray:
        """Estimate the probe and candidate verification cost for each threshold (from -1) and fingerprint."""
        n_distances = len(self.shells[0])
        probs = np.zeros((n_distances, len(fingerprints)))
        probs[0] = 1
        for bits, histograms in zip(_split_bits(self.bits), self.shells, strict=True):
            slice_probs = histograms[:, _extract_bits(fingerprints, bits)]
            probs = np.array(
                [
                    (probs[: dist + 1] * slice_probs[dist::-1]).sum(axis=0)
                    for dist in range(n_distances)
                ]
            )
        n_probes = np.array(
            [[math.comb(len(self.bits), dist)] for dist in range(n_distances)],
            np.float64,
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                np.cumsum(_PROBE_COST * n_probes + n_rows * probs, axis=0),
            ]
        )


def hamming_components(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return ``(fingerprint, root)`` for every distinct ``fingerprint`` transitively linked to a smaller one.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``root`` is the smallest in the
    connected component. ``n_parts``, the number of bit partitions, affects only performance and by default is chosen
    from the row count.
    """
    n_rows = fingerprints.count()
    bit_parts = _fit_bit_partitions(
        fingerprints,
        n_rows,
        n_parts or _choose_partition_count(n_rows, max_distance),
        max_distance,
    )
    keys = F.array(
        *[F.col("fingerprint").bitwiseAND(int(part.mask)) for part in bit_parts]
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(keys).alias("part", "key")
    )
    probes = fingerprints.mapInArrow(
        lambda batches: _generate_probes(batches, bit_parts, n_rows),
        "fingerprint bigint, part int, key bigint",
    )
    # Salt skewed buckets into tiles and replicate each probe to every tile of its bucket.
    tile_counts = entries.groupBy("part", "key").agg(
        F.ceil(F.count("*") / _TILE_FINGERPRINTS).alias("tiles")
    )
    skewed_buckets = Lookup.build(tile_counts.filter("tiles > 1"), "part", "key")
    n_tiles = F.coalesce("tiles", F.lit(1))
    index = (
        skewed_buckets.join(entries, "left")
        .groupBy(
            "part", "key", F.pmod(F.xxhash64("fingerprint"), n_tiles).alias("tile")
        )
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.min("fingerprint").alias("least"),
        )
    )
    salted_probes = skewed_buckets.join(probes, "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    query = F.col("fingerprint")
    verified = F.filter(
        "members",
        lambda other: (other < query)
        & (F.bit_count(other.bitwiseXOR(query)) <= max_distance),
    )
    matches = (
        salted_probes.join(index, ["part", "key", "tile"])
        .filter("least < fingerprint")
        .select(query, verified)
    )
    edges = matches.toDF("fingerprint", "matches").mapInArrow(
        _sparsify_edges, "node bigint, least bigint"
    )
    return connected_components(materialize(edges), "node", "least").toDF(
        "fingerprint", "root"
    )


def group_correlated_bits(correlation: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily group the most correlated bits into ``n_parts`` partitions of nearly equal size.

    Concentrating skew in a few partitions keeps the others selective, so threshold allocation can skip the skewed ones.
    """
    abs_corr = np.abs(correlation) * (1 - np.eye(len(correlation)))
    remaining = list(range(len(correlation)))
    groups = []
    for size in map(len, np.array_split(remaining, n_parts)):
        group: list[int] = []
        while len(group) < size:
            group.append(
                remaining.pop(
                    int(
                        abs_corr[np.ix_(remaining, group or remaining)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the cheapest valid thresholds as ``[part, fingerprint]`` from ``costs[part][threshold + 1, fingerprint]``.

    The sum of ``threshold + 1`` over all partitions must equal the maximum distance plus one. Dynamic programming over
    the partitions tracks the minimum cost of each partial sum, and backtracking recovers the thresholds.
    """
    budget = len(costs[0]) - 1
    fingerprint_idx = np.arange(costs[0].shape[1])
    min_costs = np.full(costs[0].shape, np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        options = [
            cost[: spent + 1] + min_costs[spent::-1] for spent in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(fingerprint_idx), budget)
    allocation = []
    for choice in reversed(choices):
        allocation.append(choice[remaining, fingerprint_idx])
        remaining = remaining - allocation[-1]
    return np.array(allocation[::-1]) - 1


def _choose_partition_count(n_rows: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost, assuming uniformly random bits.

    Wide partitions need more probes, while narrow ones produce more candidates.
    """

    def estimate_cost(n_parts: int) -> float:
        width = _BITS // n_parts
        budgets = map(len, np.array_split(range(max_distance + 1), n_parts))
        n_probes = sum(
            math.comb(width, dist) for budget in budgets for dist in range(budget)
        )
        return n_probes * (_PROBE_COST + n_rows / 2**width)

    return min(range(1, min(max_distance + 1, _BITS) + 1), key=estimate_cost)


def _fit_bit_partitions(
    fingerprints: DataFrame, n_rows: int, n_parts: int, max_distance: int
) -> list[BitPartition]:
    """Choose the bit partitions in one pass over the fingerprints and compute their histograms in a second."""

    def count_pairs(cooccurrences: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(_BITS) & 1
        ).astype(np.float64)
        cooccurrences += bits.T @ bits

    joint_probs = aggregate_array(
        fingerprints, (_BITS, _BITS), np.float64, count_pairs
    ) / max(n_rows, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddevs = np.sqrt(covariance.diagonal().clip(min=1e-12))
    groups = group_correlated_bits(covariance / np.outer(stddevs, stddevs), n_parts)
    slices = [bits for group in groups for bits in _split_bits(group)]

    def count_values(histograms: np.ndarray, batch: pa.RecordBatch) -> None:
        for histogram, bits in zip(histograms, slices, strict=True):
            np.add.at(
                histogram, _extract_bits(batch["fingerprint"].to_numpy(), bits), 1
            )

    histograms = iter(
        aggregate_array(
            fingerprints, (len(slices), 1 << _SLICE_BITS), np.int64, count_values
        )
        / max(n_rows, 1)
    )
    return [
        BitPartition(
            group,
            [
                _compute_distance_histograms(next(histograms), len(bits), max_distance)
                for bits in _split_bits(group)
            ],
        )
        for group in groups
    ]


def _split_bits(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((fingerprints >> bit & 1) << pos for pos, bit in enumerate(bits))


def _compute_distance_histograms(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Compute the histogram mass at each exact Hamming distance from each value, processing one bit at a time."""
    values = np.arange(1 << width)
    distance_histograms = np.zeros((max_distance + 1, len(values)), np.float32)
    distance_histograms[0] = histogram[values]
    for bit in range(width):
        distance_histograms[1:] += distance_histograms[:-1, values ^ (1 << bit)]
    return distance_histograms


def _generate_probes(
    batches: Iterator[pa.RecordBatch], parts: Sequence[BitPartition], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket keys to probe for each fingerprint, based on its allocated thresholds."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        allocation = allocate_thresholds(
            [part.costs(fingerprints, n_rows) for part in parts]
        )
        for part_id, (part, thresholds) in enumerate(
            zip(parts, allocation, strict=True)
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                queries = fingerprints[thresholds == threshold]
                flip_masks = part.flips(threshold)
                keys = ((queries & part.mask)[:, None] ^ flip_masks).ravel()
                part_ids = np.full(len(keys), part_id, np.int32)
                yield pa.record_batch(
                    {
                        "fingerprint": queries.repeat(len(flip_masks)),
                        "part": part_ids,
                        "key": keys,
                    }
                )


def _sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's matches to at most one edge per fingerprint, preserving connected components."""
    for batch in batches:
        matches, counts = flatten_lists(batch["matches"])
        nodes, roots = build_star_edges(
            batch["fingerprint"].to_numpy().repeat(counts), matches
        )
        yield pa.record_batch({"node": nodes, "least": roots})
