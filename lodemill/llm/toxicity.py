"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms some documents as toxic and leaves the rest unlabelled, including other toxic ones. Treating the
unlabelled documents as negatives would teach the model to miss toxic text. The non-negative risk estimator of Kiryo
et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017), instead subtracts the unlabelled
positives' contribution to the loss. This requires only the class prior: the fraction of positives in the corpus.

Features are binary indicators of whether a word or word prefix occurs in a text, and whether it repeats. Weights are
non-negative, so a toxic term contributes the same regardless of text length and benign text cannot dilute it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill import DEFAULT_SEED
from lodemill.llm.arrays import (
    HashIndex,
    flatten_lists,
    is_run_start,
    sizes_to_parent_indices,
    text_chunk_slices,
)
from lodemill.llm.documents import flag_documents
from lodemill.llm.words import HashedWords
from lodemill.operators.batches import to_list_array
from lodemill.plans.local import create_local_df

_STEM_LENGTHS = (4, 5, 6)
_MIN_POSITIVE_DOCUMENTS = 3
# Boundaries between score bands, in logits.
_BAND_EDGES = (-3, -2, -1, 0)
# The low bits of a feature hash are reserved for packing a text index or a label into the sort key.
_FREE_BITS = np.uint64(0xFFFF)
# XOR mask that maps a feature hash to its "occurs more than once" variant.
_REPEATED = np.uint64(0x5555 << 48)
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Feature selection uses the full corpus; only the final fit uses a sample.

    A feature is eligible if the confirmed rate among documents containing it exceeds ``min_lift`` times the corpus
    rate, with a log-likelihood ratio of at least ``min_evidence``. The top ``max_features`` are selected. The model
    averages ``classifiers`` fits on bootstrap replicates of at most ``max_confirmed`` confirmed and ``max_unlabelled``
    random documents. Each step drops a fraction ``dropout`` of the features, so that rare toxic terms still get
    weight when they co-occur with a common one that already predicts the label.
    """

    min_lift: float = 2.0
    min_evidence: float = 4.0
    max_features: int = 50_000
    max_confirmed: int = 50_000
    max_unlabelled: int = 500_000
    classifiers: int = 4
    steps: int = 300
    learning_rate: float = 0.1
    weight_penalty: float = 0.1
    dropout: float = 0.3
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over the sorted feature hashes in ``features``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def from_table(cls, table: DataFrame) -> ToxicityModel:
        """Load a model serialized by :meth:`to_table`."""
        features, weights, intercept = table.first()
        return cls(
            np.array(features, np.int64).view(np.uint64), np.array(weights), intercept
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single-row DataFrame."""
        row = self.features.view(np.int64), self.weights, self.intercept
        return create_local_df(
            spark,
            [row],
            "features array<bigint>, weights array<double>, intercept double",
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability. Text that is null, empty or matches no feature gets the minimum score."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            feature_indices, lengths = flatten_lists(
                _lookup_feature_indices(texts, self.features)
            )
            weight_sums = np.bincount(
                sizes_to_parent_indices(lengths),
                self.weights[feature_indices],
                len(texts),
            )
            return pa.array(_sigmoid(self.intercept + weight_sums))

        return toxicity(text)


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: Training = Training(),
) -> ToxicityModel:
    """Fit a toxicity model on ``documents``, using those with a ``doc_id`` in ``confirmed`` as labelled positives.

    ``prior`` is the fraction of all documents that are toxic. If there are no confirmed documents or the prior is
    zero, training is skipped and the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the class prior must lie between 0 and 1")
    corpus = flag_documents(documents, confirmed)
    num_docs, num_confirmed = corpus.agg(F.count("*"), F.count_if("marked")).first()
    if not num_confirmed or not prior:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    features = _select_features(corpus, num_confirmed / num_docs, config)
    examples = _build_training_examples(
        corpus,
        features,
        config.max_confirmed / num_confirmed,
        config.max_unlabelled / num_docs,
        config,
    )
    num_features = len(features)

    def fit_classifier(sample: pa.Table) -> pa.Table:
        rng = np.random.default_rng((config.seed, sample["classifier"][0].as_py()))
        return pa.table(
            {
                "fit": [
                    _minimize_risk(
                        sample.sort_by("order"), num_features, prior, config, rng
                    )
                ]
            }
        )

    replicated = examples.withColumn(
        "classifier", F.explode(F.sequence(F.lit(0), F.lit(config.classifiers - 1)))
    )
    grouped = replicated.repartitionById(config.classifiers, "classifier").groupBy(
        "classifier"
    )
    fits = sorted(
        row.fit
        for row in grouped.applyInArrow(fit_classifier, "fit array<double>").collect()
    )
    *weights, intercept = np.mean(fits, axis=0)
    return ToxicityModel(features, np.array(weights), float(intercept))


def _select_features(
    corpus: DataFrame, base_rate: float, config: Training
) -> np.ndarray:
    """Return the sorted hashes of the features most significantly over-represented in confirmed documents."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_chunk_slices(batch["text"], 1 << 23)
        ):
            labels = chunk["marked"].to_numpy(zero_copy_only=False)
            packed = [
                hashes | labels[text_indices]
                for hashes, text_indices in _extract_distinct_features(chunk["text"])
            ]
            keys, counts = np.unique(np.concatenate(packed), return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "documents": counts})

    counts = (
        corpus.mapInArrow(count_features, "key bigint, documents bigint")
        .groupBy(F.col("key").bitwiseAND(~1).alias("feature"))
        .agg(
            F.sum("documents").alias("all"),
            F.sum(F.col("documents") * F.col("key").bitwiseAND(1)).alias("marked"),
        )
    )
    rate = F.col("marked") / F.col("all")
    min_rate = min(config.min_lift * base_rate, (1 + base_rate) / 2, 0.99)
    unconfirmed_term = F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - min_rate)), F.lit(0.0)
    )
    log_likelihood_ratio = F.col("all") * (
        rate * F.log(rate / min_rate) + unconfirmed_term
    )
    is_significant = (F.col("marked") >= _MIN_POSITIVE_DOCUMENTS) & (
        log_likelihood_ratio >= config.min_evidence
    )
    candidates = counts.filter((rate > min_rate) & is_significant)
    selected = (
        candidates.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(config.max_features)
        .select("feature")
    )
    return np.sort(selected.toArrow()["feature"].to_numpy().view(np.uint64))


def _build_training_examples(
    corpus: DataFrame,
    features: np.ndarray,
    confirmed_rate: float,
    unlabelled_rate: float,
    config: Training,
) -> DataFrame:
    """Sample the corpus and count ``confirmed`` and ``unlabelled`` documents per distinct set of ``features``."""

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return _lookup_feature_indices(texts, features)

    sample_key = (
        F.pmod(F.xxhash64(F.lit(config.seed), "doc_id", "text"), F.lit(_HASH_RANGE))
        / _HASH_RANGE
    )
    confirmed = F.col("marked") & (sample_key < confirmed_rate)
    unlabelled = sample_key < unlabelled_rate
    return (
        corpus.filter(confirmed | unlabelled)
        .select(
            featurize("text").alias("features"),
            confirmed.alias("confirmed"),
            unlabelled.alias("unlabelled"),
        )
        .groupBy("features")
        .agg(
            F.count_if("confirmed").alias("confirmed"),
            F.count_if("unlabelled").alias("unlabelled"),
        )
        .withColumn("order", F.xxhash64("features"))
        .orderBy(F.desc("unlabelled"), "order")
        .limit(config.max_confirmed + config.max_unlabelled)
    )


def _minimize_risk(
    examples: pa.Table,
    num_features: int,
    prior: float,
    config: Training,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimize the non-negative risk on one bootstrap replicate with Adam. Return the weights, then the intercept.

    The risk is ``prior * E_confirmed[loss as toxic] + max(0, E_all[loss as clean] - prior * E_confirmed[loss as
    clean])``. The difference estimates the loss on clean documents, so a negative value only reflects overfitting.
    It is clamped per score band; otherwise memorized high-scoring examples could offset errors in other bands.
    """
    feature_indices, lengths = flatten_lists(examples["features"].combine_chunks())
    coo_indices = np.stack([sizes_to_parent_indices(lengths), feature_indices])
    pos_weights, unlabelled_weights = (
        rng.gamma(examples[name].to_numpy()) for name in ("confirmed", "unlabelled")
    )
    l2_penalty = config.weight_penalty * prior / max(pos_weights.sum(), 1)
    pos_weights *= prior / (pos_weights.sum() or 1)
    neg_weights = unlabelled_weights / (unlabelled_weights.sum() or 1) - pos_weights
    params, moment1, moment2 = np.zeros((3, num_features + 1))
    params[-1] = np.log(prior / max(1 - prior, 1e-9))
    for step in range(1, config.steps + 1):
        rows, cols = coo_indices[:, rng.random(len(feature_indices)) >= config.dropout]
        logits = params[-1] + np.bincount(rows, params[cols], len(lengths))
        scores = _sigmoid(logits)
        bands = np.digitize(logits, _BAND_EDGES)
        neg_risks = np.bincount(bands, neg_weights * np.logaddexp(0, logits))
        logit_grad = pos_weights * (scores - 1) + neg_weights * scores * (
            neg_risks[bands] >= 0
        )
        grad = np.append(
            np.bincount(cols, logit_grad[rows], num_features)
            + l2_penalty * params[:-1],
            logit_grad.sum(),
        )
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.01 * (grad**2 - moment2)
        params -= (
            config.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1] = params[:-1].clip(min=0)
    return params


def _extract_distinct_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature hashes and the corresponding text indices, one chunk at a time."""
    for rows in text_chunk_slices(texts):
        words = HashedWords(texts[rows])
        groups = [(words.hashes, words.owners), *map(words.stems, _STEM_LENGTHS)]
        keys = np.sort(
            np.concatenate(
                [
                    hashes & ~_FREE_BITS | indices.view(np.uint64)
                    for hashes, indices in groups
                ]
            )
        )
        is_first = is_run_start(keys)
        keys = np.append(
            keys[is_first], keys[1:][is_first[:-1] & ~is_first[1:]] ^ _REPEATED
        )
        yield keys & ~_FREE_BITS, (keys & _FREE_BITS).view(np.int64) + rows.start


def _lookup_feature_indices(texts: pa.Array, features: np.ndarray) -> pa.ListArray:
    """Return each text's matching features as ascending indices into ``features``."""
    index = HashIndex(features)
    packed = [np.zeros(0, np.int64)]
    for hashes, text_indices in _extract_distinct_features(texts):
        matched, feature_indices = index.find(hashes)
        packed.append(np.sort(text_indices[matched] << 32 | feature_indices))
    packed = np.concatenate(packed)
    return to_list_array(
        packed.astype(np.int32), np.bincount(packed >> 32, minlength=len(texts))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
