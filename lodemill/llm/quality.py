"""Select documents that resemble a target corpus using importance resampling.

Two generative models are fitted on hashed unigrams and bigrams, one for the target and one for the raw corpus. A
document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement in proportion to their weights, which preserves more diversity than
a hard threshold. See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill import DEFAULT_SEED
from lodemill.llm.arrays import text_chunk_slices
from lodemill.llm.documents import flag_documents, select_texts
from lodemill.llm.sums import aggregate_array
from lodemill.llm.words import HashedWords
from lodemill.plans.numbering import number_rows
from lodemill.plans.storage import materialize

_UNIFORM_STEPS = 1 << 52


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw-corpus probability for each of 2^n n-gram hash buckets."""

    log_ratios: np.ndarray

    def log_weight(self, text: Column | str, reference_ngrams: int = 512) -> Column:
        """Compute the log importance weight of a text, normalized to a length of ``reference_ngrams``.

        Without normalization, the longest documents would dominate both ends of the ranking. A text with no words
        has zero weight, so its log weight is negative infinity.
        """

        @F.arrow_udf("double")
        def compute_log_weights(batch: pa.Array) -> pa.Array:
            sums, counts = np.zeros((2, len(batch)))
            for rows, buckets, doc_indices in _hash_ngrams(batch, len(self.log_ratios)):
                sums[rows] += np.bincount(
                    doc_indices, self.log_ratios[buckets], rows.stop - rows.start
                )
                counts[rows] += np.bincount(
                    doc_indices, minlength=rows.stop - rows.start
                )
            return pa.array(
                np.where(
                    counts > 0, reference_ngrams * sums / counts.clip(min=1), -np.inf
                )
            )

        return compute_log_weights(text)


def fit_importance(
    documents: DataFrame,
    target: DataFrame,
    bucket_bits: int = 20,
    smoothing: float = 10.0,
) -> ImportanceModel:
    """Fit the model in one pass from n-gram counts of all ``documents`` and of those with a ``doc_id`` in ``target``.

    Tokenization preserves case and punctuation. Each target bucket is smoothed towards its raw-corpus probability
    with ``smoothing`` pseudocounts, so a document is barely penalized for a rare n-gram that is missing from a small
    target. If the target or corpus is empty, all ratios are 1.
    """

    def count_ngrams(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        in_target = batch["marked"].to_numpy(zero_copy_only=False)
        for rows, buckets, doc_indices in _hash_ngrams(batch["text"], len(totals)):
            np.add.at(totals.ravel(), 2 * buckets + in_target[rows][doc_indices], 1)

    counts = aggregate_array(
        flag_documents(documents, target).drop("doc_id"),
        (1 << bucket_bits, 2),
        np.int64,
        count_ngrams,
    )
    target_counts = counts[:, 1]
    raw_probs = counts.sum(axis=1) + 0.5
    raw_probs /= raw_probs.sum()
    target_probs = (
        raw_probs
        * (target_counts + smoothing)
        / (raw_probs * target_counts.sum() + smoothing)
    )
    target_probs /= target_probs.sum()
    return ImportanceModel(np.log(target_probs / raw_probs).astype(np.float32))


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(doc_id, log_weight, draw, selected)`` for each document, selecting the first ``sample_size`` draws.

    ``draw`` is the 1-based order of sampling without replacement, so filtering on it gives any other sample size.
    The noise is a hash of the seed, id and text, which keeps it deterministic across reruns and task retries.
    Documents with no words rank last, and ties are broken by the smaller id. Ranking uses a distributed sort.
    """
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_UNIFORM_STEPS)) + 0.5
    ) / _UNIFORM_STEPS
    gumbel = -F.log(-F.log(uniform))
    weighted = select_texts(documents).select(
        "doc_id", model.log_weight("text").alias("log_weight"), gumbel.alias("noise")
    )
    ranked = number_rows(
        materialize(weighted),
        [(F.col("log_weight") + F.col("noise")).desc(), "doc_id"],
        "draw",
    )
    return ranked.select(
        "doc_id", "log_weight", "draw", (F.col("draw") <= sample_size).alias("selected")
    )


def _hash_ngrams(
    batch: pa.Array, num_buckets: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield, chunk by chunk, the row slice, each unigram or bigram's bucket, and its text's index within the slice."""
    for rows in text_chunk_slices(batch):
        words = HashedWords(batch[rows], verbatim=True)
        for hashes, doc_indices in ((words.hashes, words.owners), words.pairs()):
            yield rows, (hashes & np.uint64(num_buckets - 1)).view(
                np.int64
            ), doc_indices
