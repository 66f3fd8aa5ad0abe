"""Latent semantic analysis of passages, using TF-IDF weights and a matrix-free randomised SVD."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodemill.llm.arrays import sizes_to_offsets, is_run_start, text_chunk_slices
from lodemill.llm.sums import aggregate_array
from lodemill.llm.words import HashedWords

TERMS = 1 << 20
_OVERSAMPLING = 16
_ENTRIES_PER_STEP = 1024


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        order = np.argsort(self.rows, kind="stable")
        row_nnz = np.bincount(self.rows, minlength=self.shape[0])
        offsets = sizes_to_offsets(row_nnz)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for nnz in np.unique(row_nnz[row_nnz > 0]):
            row_idx, batch_size = np.flatnonzero(row_nnz == nnz), max(
                _ENTRIES_PER_STEP // nnz, 1
            )
            for rows in (
                row_idx[start : start + batch_size]
                for start in range(0, len(row_idx), batch_size)
            ):
                entries = order[offsets[rows, None] + np.arange(nnz)]
                product[rows] = np.einsum(
                    "re,red->rd", self.values[entries], dense[self.columns[entries]]
                )
        return product

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A.T @ A @ dense``, where ``A`` is this matrix."""
        return SparseMatrix(
            self.columns, self.rows, self.values, self.shape[::-1]
        ).times(self.times(dense))

    def squared_lengths(self) -> np.ndarray:
        """Return the sum of squared entries in each row."""
        return np.bincount(self.rows, self.values**2, self.shape[0])


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids using feature hashing."""
    return (hashes & np.uint64(TERMS - 1)).view(np.int64)


def assign_passages(
    words: HashedWords, passage_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts every ``passage_size`` words, returning each word's passage id and each text's passage offsets."""
    offsets = sizes_to_offsets(-(-words.counts // passage_size))
    shifts = np.repeat(offsets[:-1] * passage_size - words.bounds[:-1], words.counts)
    return (np.arange(len(shifts)) + shifts) // passage_size, offsets


def compute_idf(corpus: DataFrame, passage_size: int) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF and the passage count, splitting ``text`` every ``passage_size`` words."""

    def update_doc_freqs(doc_freqs: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in text_chunk_slices(batch["text"]):
            words = HashedWords(batch["text"][rows])
            passage_ids, offsets = assign_passages(words, passage_size)
            term_passage_keys = np.sort(
                hashes_to_term_ids(words.hashes) << 32 | passage_ids
            )
            np.add.at(
                doc_freqs, term_passage_keys[is_run_start(term_passage_keys)] >> 32, 1
            )
            doc_freqs[TERMS] += offsets[-1]

    doc_freqs = aggregate_array(corpus, (TERMS + 1,), np.int64, update_doc_freqs)
    return (1 + np.log((doc_freqs[TERMS] + 1) / (doc_freqs[:TERMS] + 1))).astype(
        np.float32
    ), int(doc_freqs[TERMS])


def randomized_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    rank: int,
    power_iterations: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` of the largest singular values of a matrix A, and its right singular vectors as columns.

    ``gram_matmul(X)`` must return ``A.T @ A @ X``, which takes one pass over the rows of A. It is called
    ``power_iterations + 1`` times, and the last product gives the Nystrom approximation of Halko, Martinsson and Tropp,
    "Finding Structure with Randomness" (2011).
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns)), np.float32
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = gram_matmul(basis)
    eigenvalues, eigenvectors = np.linalg.eigh((basis.T @ sketch).astype(np.float64))
    above_cutoff = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    ).astype(np.float32)
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    return values[:rank], np.ascontiguousarray(vectors[:, :rank])
