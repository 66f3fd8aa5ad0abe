"""Detect documents that contain verbatim or paraphrased benchmark items.

Documents and items are split into overlapping passages and weighted by TF-IDF. An SVD of all passages defines a latent
space in which corpus passages are compared with benchmark passages by cosine similarity. Retrieval ignores word order
and tolerates substitutions, so each candidate is then verified against its surrounding context, using the longest
common subsequence (LCS) with the item and the presence of the item's answer.

A short quote has little effect on cosine similarity, so item n-grams are also looked up by hash. This finds every
quote regardless of benchmark size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lodemill import DEFAULT_SEED
from lodemill.llm.arrays import (
    HashIndex,
    SpanHasher,
    sizes_to_offsets,
    flatten_lists,
    sizes_to_parent_indices,
    concat_ranges,
    text_chunk_slices,
)
from lodemill.llm.latent import (
    TERMS,
    SparseMatrix,
    compute_idf,
    assign_passages,
    randomized_svd,
    hashes_to_term_ids,
)
from lodemill.llm.sums import aggregate_array
from lodemill.llm.words import HashedWords
from lodemill.operators.batches import squared_lengths, steps
from lodemill.plans.numbering import number_rows

# Document passages are 32 words long with a stride of 16. Item passages are 64 words long with a stride of 32, so
# every document passage of a copied item is fully contained in one item passage.
_STRIDE, _PASSAGE_WORDS, _ITEM_WORDS = 16, 32, 64
_CLOSING_WORDS = 3
# Retrieval uses an item's highest-weighted terms, which together cover this fraction of its squared norm.
_RETRIEVAL_SHARE = 0.9
# Terms beyond this limit share columns, which bounds the size of the latent basis.
_MAX_COLUMNS = 1 << 15
_CHUNK_BYTES = 1 << 18
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "kind": pa.string(),
            "cosine": pa.float64(),
            "subsequence_share": pa.float64(),
            "answer_found": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class MatchingConfig:
    """Configuration for retrieving and classifying benchmark leaks.

    A passage is a candidate if its cosine similarity in a ``rank``-dimensional latent space is at least ``min_cosine``.
    It also qualifies if it contains ``excerpt_words`` consecutive words of an item, or all of a shorter item.

    A candidate is a ``copy`` if the LCS covers ``copy_share`` of the item's words and the shared words cover the same
    fraction of its IDF weight. It is a ``paraphrase`` if these ratios only reach ``paraphrase_order`` and
    ``paraphrase_weight`` but the answer is present. Otherwise it is an ``excerpt`` if it contains ``excerpt_words``
    consecutive words of the item. A paraphrase may put the end of the item before its beginning.

    Items shorter than ``min_item_words`` are prone to false positives, so they are only reported as a ``copy``, on an
    exact match of the full word sequence. In addition, either the answer must appear nearby, or the words must be so
    rare that fewer than one corpus passage is expected to contain them all by chance.

    A benchmark with more than ``block_passages`` passages is searched in blocks of that size, each with its own
    latent space.
    """

    rank: int = 256
    power_iterations: int = 1
    min_cosine: float = 0.3
    copy_share: float = 0.65
    paraphrase_order: float = 0.35
    paraphrase_weight: float = 0.5
    excerpt_words: int = 13
    min_item_words: int = 8
    block_passages: int = 2048
    seed: int = DEFAULT_SEED


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    matching: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Return ``(doc_id, item_id, kind, cosine, subsequence_share, answer_found)`` for each item found in a document.

    ``benchmark`` must have ``(item_id, text)``, plus ``answer_col`` if given. When there is no answer, each passage's
    last words are used instead, unless the item is short. Case and punctuation are ignored. Null and empty texts never
    match, benchmark items are deduplicated, and duplicate documents are reported once per row.
    """
    return documents.select(
        "doc_id",
        F.inline(_build_leaks_column(documents, benchmark, answer_col, matching)),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    matching: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Return the rows with no :func:`find_leaks` matches, unchanged and without shuffling the documents."""
    return documents.where(
        F.size(_build_leaks_column(documents, benchmark, answer_col, matching)) == 0
    )


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that stores one column of the DP table in an integer."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(left):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for match_mask in filter(None, map(symbol_masks.get, right)):
        new_matches = unmatched & match_mask
        unmatched = (unmatched + new_matches | unmatched - new_matches) & full_mask
    return len(left) - unmatched.bit_count()


class NgramIndex:
    """Hash index of all ``width``-word n-grams in a set of item passages. Shorter passages are indexed whole."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, width: int):
        hasher = SpanHasher(hashes)
        offsets = sizes_to_offsets(lengths)
        widths = lengths.clip(max=width)
        self._tables = {}
        for size in np.unique(widths).tolist():
            item_rows = np.flatnonzero(widths == size)
            ngram_counts = lengths[item_rows] - size + 1
            ngrams = hasher.sliding(size)[
                concat_ranges(offsets[item_rows], ngram_counts)
            ]
            unique_ngrams, posting_counts = np.unique(ngrams, return_counts=True)
            self._tables[size] = (
                HashIndex(unique_ngrams),
                sizes_to_offsets(posting_counts),
                np.repeat(item_rows, ngram_counts)[np.argsort(ngrams)],
            )

    def find(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays with the start offset in ``words`` and the item passage index of each n-gram match."""
        hasher = SpanHasher(words.hashes)
        match_starts = []
        matched_rows = []
        for size, (index, offsets, item_rows) in self._tables.items():
            starts, ngram_ids = index.find(hasher.sliding(size))
            in_same_text = words.owners[starts] == words.owners[starts + size - 1]
            posting_counts = (
                offsets[ngram_ids + 1] - offsets[ngram_ids]
            ) * in_same_text
            match_starts.append(np.repeat(starts, posting_counts))
            matched_rows.append(
                item_rows[concat_ranges(offsets[ngram_ids], posting_counts)]
            )
        return np.concatenate(match_starts), np.concatenate(matched_rows)


class LatentIndex:
    """Latent semantic index for matching the corpus against one block of benchmark passages.

    Only the items' retrieval terms become matrix columns, since no other term can increase similarity to an item. The
    benchmark and the corpus are weighted equally in the SVD; otherwise the corpus would dominate every dimension.
    """

    def __init__(
        self,
        items: pa.Table,
        corpus: DataFrame,
        idf: np.ndarray,
        num_corpus_passages: int,
        matching: MatchingConfig,
    ):
        self._items = items
        self._idf = idf
        self._matching = matching
        self._chance_rarity = math.log(num_corpus_passages + 1)
        hashes, lengths = flatten_lists(items["words"].combine_chunks())
        self._quoted = NgramIndex(
            hashes.view(np.uint64), lengths, matching.excerpt_words
        )
        terms = hashes_to_term_ids(hashes.view(np.uint64))
        vocabulary = np.unique(
            np.concatenate(
                [*map(self._heaviest, np.split(terms, np.cumsum(lengths)[:-1]))]
            )
        )
        self._width = min(len(vocabulary), _MAX_COLUMNS)
        self._columns = np.full(TERMS, -1, np.int16)
        self._columns[vocabulary] = np.arange(len(vocabulary)) % _MAX_COLUMNS
        item_matrix = self._unit_rows(
            terms, sizes_to_parent_indices(lengths), len(items)
        )

        def multiply_gram(dense: np.ndarray) -> np.ndarray:
            def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
                for row_slice in text_chunk_slices(batch["text"], _CHUNK_BYTES):
                    words = HashedWords(batch["text"][row_slice])
                    passage_ids, offsets = assign_passages(words, _PASSAGE_WORDS)
                    acc += self._unit_rows(
                        hashes_to_term_ids(words.hashes), passage_ids, offsets[-1]
                    ).gram_times(dense)

            corpus_product = aggregate_array(
                corpus, dense.shape, np.float32, accumulate_batch
            )
            return corpus_product / max(
                num_corpus_passages, 1
            ) + item_matrix.gram_times(dense) / len(items)

        power_iterations = matching.power_iterations
        _, self._basis = randomized_svd(
            multiply_gram, self._width, matching.rank, power_iterations, matching.seed
        )
        item_vectors = item_matrix.times(self._basis)
        self._directions = (
            item_vectors
            / np.sqrt(squared_lengths(item_vectors)).clip(min=1e-12)[:, None]
        )

    def leaks(self, text_col: Column | str) -> Column:
        """Return an array column with the best match for each item in this block that the text contains."""

        @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
        def benchmark_leaks(texts: pa.Array) -> pa.Array:
            items = self._items.to_pylist()
            best_matches = [{} for _ in range(len(texts))]
            for item in items:
                weights = self._idf[
                    hashes_to_term_ids(np.array(item["words"]).view(np.uint64))
                ]
                item["weights"] = dict(
                    zip(item["words"], weights.tolist(), strict=True)
                )
            for row_slice in text_chunk_slices(texts, _CHUNK_BYTES):
                words = HashedWords(texts[row_slice])
                for text_row, start, item_row, cosine in self._candidates(words):
                    text_words = words.hashes[
                        words.bounds[text_row] : words.bounds[text_row + 1]
                    ].view(np.int64)
                    if leak := self._verify(items[item_row], text_words, start, cosine):
                        matches = best_matches[row_slice.start + text_row]
                        matches[leak[0]] = max(
                            matches.get(leak[0], leak), leak, key=lambda x: (x[3], x[2])
                        )
            return pa.array(
                [list(matches.values()) for matches in best_matches], _LEAKS_TYPE
            )

        return benchmark_leaks(text_col)

    def _heaviest(self, terms: np.ndarray) -> np.ndarray:
        terms = terms[np.argsort(-self._idf[terms], kind="stable")]
        cumulative_squares = np.cumsum(self._idf[terms] ** 2)
        return terms[
            : np.searchsorted(
                cumulative_squares, _RETRIEVAL_SHARE * cumulative_squares[-1]
            )
            + 1
        ]

    def _weighted(
        self, terms: np.ndarray, rows: np.ndarray, num_rows: int
    ) -> tuple[SparseMatrix, np.ndarray]:
        """Return the TF-IDF matrix of in-vocabulary terms and each row's squared norm over all of its terms."""
        weights = self._idf.take(terms)
        columns = self._columns.take(terms)
        in_vocab = np.flatnonzero(columns >= 0)
        matrix = SparseMatrix(
            rows[in_vocab],
            columns[in_vocab],
            weights[in_vocab],
            (num_rows, self._width),
        )
        return matrix, np.bincount(rows, weights**2, num_rows)

    def _unit_rows(
        self, terms: np.ndarray, rows: np.ndarray, num_rows: int
    ) -> SparseMatrix:
        matrix, sq_norms = self._weighted(terms, rows, num_rows)
        normalized = matrix.values / np.sqrt(sq_norms[matrix.rows]).astype(np.float32)
        return SparseMatrix(matrix.rows, matrix.columns, normalized, matrix.shape)

    def _candidates(self, words: HashedWords) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, word offset, item passage index, cosine) for each similarity or n-gram match.

        The latent cosine is scaled by the in-vocabulary fraction of the passage's norm. Otherwise a single shared word
        would produce a perfect match.
        """
        segment_ids, offsets = assign_passages(words, _STRIDE)
        # A passage sums two adjacent segments. Pad each text with an empty segment so passages never span two texts.
        segment_ids, offsets = segment_ids + words.owners, offsets + np.arange(
            len(offsets)
        )
        matrix, sq_norms = self._weighted(
            hashes_to_term_ids(words.hashes), segment_ids, offsets[-1]
        )
        vocab_sq_norms = matrix.squared_lengths()
        latent = matrix.times(self._basis)
        coverage = np.sqrt(
            (vocab_sq_norms[:-1] + vocab_sq_norms[1:])
            / (sq_norms[:-1] + sq_norms[1:]).clip(min=1e-12)
        )

        def embed_passages(passage_ids: np.ndarray) -> np.ndarray:
            vectors = latent[passage_ids] + latent[passage_ids + 1]
            scales = coverage[passage_ids] / np.sqrt(squared_lengths(vectors)).clip(
                min=1e-12
            )
            return vectors * scales.astype(np.float32)[:, None]

        def build_candidates(
            passage_ids: np.ndarray, item_rows: np.ndarray, cosines: np.ndarray
        ) -> Iterator[tuple]:
            text_rows = np.searchsorted(offsets, passage_ids, side="right") - 1
            columns = (
                text_rows,
                (passage_ids - offsets[text_rows]) * _STRIDE,
                item_rows,
                cosines,
            )
            return zip(*(column.tolist() for column in columns), strict=True)

        num_items = len(self._items)
        retrieved_pairs = [np.zeros(0, np.int64)]
        eligible_ids = np.flatnonzero(coverage >= self._matching.min_cosine)
        for passage_ids in (
            eligible_ids[chunk]
            for chunk in steps(len(eligible_ids), self._basis.shape[1])
        ):
            cosines = embed_passages(passage_ids) @ self._directions.T
            match_rows, item_rows = np.divmod(
                np.flatnonzero(cosines >= self._matching.min_cosine), num_items
            )
            retrieved_pairs.append(passage_ids[match_rows] * num_items + item_rows)
            yield from build_candidates(
                passage_ids[match_rows], item_rows, cosines[match_rows, item_rows]
            )
        starts, item_rows = self._quoted.find(words)
        ngram_pairs = np.setdiff1d(
            segment_ids[starts] * num_items + item_rows, np.concatenate(retrieved_pairs)
        )
        for passage_ids, item_rows in (
            np.divmod(ngram_pairs[chunk], num_items)
            for chunk in steps(len(ngram_pairs), self._basis.shape[1])
        ):
            yield from build_candidates(
                passage_ids,
                item_rows,
                np.vecdot(embed_passages(passage_ids), self._directions[item_rows]),
            )

    def _verify(
        self, item: dict, text_words: np.ndarray, start: int, cosine: float
    ) -> tuple | None:
        """Verify the candidate passage at ``start`` against its context and return the leak, or None if rejected."""
        margin = len(item["words"])
        weights = item["weights"]
        config = self._matching
        if margin < config.min_item_words:
            return self._verify_short(item, text_words, start, cosine)
        context = text_words[
            max(start - margin, 0) : start + _PASSAGE_WORDS + margin
        ].tolist()
        shared_words = weights.keys() & context
        weight_ratio = sum(map(weights.get, shared_words)) / sum(weights.values())
        may_be_excerpt = b"\1" * config.excerpt_words in bytes(
            map(shared_words.__contains__, item["words"])
        )
        if (
            weight_ratio < min(config.paraphrase_weight, config.copy_share)
            and not may_be_excerpt
        ):
            return None
        lcs_ratio = common_subsequence_length(item["words"], context) / margin
        margin += _PASSAGE_WORDS + len(item["answer"])
        extended_context = text_words[
            max(start - margin, 0) : start + _PASSAGE_WORDS + margin
        ]
        answer_found = _has_ngram_overlap(
            extended_context, item["answer"], len(item["answer"])
        )
        if min(lcs_ratio, weight_ratio) >= config.copy_share:
            return item["item_id"], "copy", cosine, lcs_ratio, answer_found
        may_be_paraphrase = answer_found and weight_ratio >= config.paraphrase_weight
        if may_be_paraphrase and _has_subsequence_overlap(
            context, item["words"], config.paraphrase_order
        ):
            return item["item_id"], "paraphrase", cosine, lcs_ratio, answer_found
        if _has_ngram_overlap(extended_context, item["words"], config.excerpt_words):
            return item["item_id"], "excerpt", cosine, lcs_ratio, answer_found
        return None

    def _verify_short(
        self, item: dict, text_words: np.ndarray, start: int, cosine: float
    ) -> tuple | None:
        """Return a leak if the full item occurs near ``start`` and its answer or rarity rules out a chance match."""
        margin = len(item["words"]) + _PASSAGE_WORDS + len(item["answer"])
        context = text_words[max(start - margin, 0) : start + _PASSAGE_WORDS + margin]
        question, answer = (
            np.array(item[name], np.int64).tobytes() for name in ("words", "answer")
        )
        context_parts = context.tobytes().split(question)
        answer_found = bool(answer) and any(answer in part for part in context_parts)
        # IDF minus one is the negative log of the fraction of passages that contain the word.
        rarity = sum(weight - 1 for weight in item["weights"].values())
        if len(context_parts) > 1 and (answer_found or rarity > self._chance_rarity):
            return item["item_id"], "copy", cosine, 1.0, answer_found
        return None


def _has_subsequence_overlap(
    text_words: list[int], item_words: list[int], min_ratio: float
) -> bool:
    """Return whether the text's LCS with any cyclic rotation of ``item_words`` covers ``min_ratio`` of the item."""
    rotations = (
        item_words[shift:] + item_words[:shift] for shift in range(len(item_words))
    )
    return any(
        common_subsequence_length(rotation, text_words) / len(item_words) >= min_ratio
        for rotation in rotations
    )


def _has_ngram_overlap(text_words: np.ndarray, item_words: list[int], n: int) -> bool:
    """Return whether the text contains any n-gram of ``item_words``."""
    text_bytes = text_words.tobytes()
    item_array = np.array(item_words)
    return any(
        item_array[start : start + n].tobytes() in text_bytes
        for start in range(len(item_words) - n + 1)
    )


def _build_leaks_column(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None,
    matching: MatchingConfig,
) -> Column:
    """Build an array column of the leaks in the ``text`` column across all benchmark blocks."""
    corpus_df = documents.select("text")
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"),
        "text",
        F.col(answer_col) if answer_col else F.lit(""),
    )
    passages_df = (
        items_df.toDF("item_id", "text", "answer")
        .distinct()
        .withColumn("answer", F.col("answer").cast("string"))
    )
    passages_df = passages_df.mapInArrow(
        lambda batches: _hash_item_passages(batches, matching.min_item_words),
        "item_id bigint, words array<bigint>, answer array<bigint>",
    )
    passages_df = number_rows(passages_df, passages_df.columns, "number")
    leak_columns = [F.array().cast(from_arrow_type(_LEAKS_TYPE))]
    if num_item_passages := passages_df.count():
        idf, num_corpus_passages = compute_idf(corpus_df, _PASSAGE_WORDS)
        for offset in range(0, num_item_passages, matching.block_passages):
            block = passages_df.where(
                F.col("number").between(offset + 1, offset + matching.block_passages)
            ).toArrow()
            leak_columns.append(
                LatentIndex(
                    block.sort_by("number"),
                    corpus_df,
                    idf,
                    num_corpus_passages,
                    matching,
                ).leaks("text")
            )
    return F.concat(*leak_columns)


def _hash_item_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Split items into passages and yield the word hashes of each passage and its answer."""
    schema = pa.schema(
        {
            "item_id": pa.int64(),
            "words": pa.list_(pa.int64()),
            "answer": pa.list_(pa.int64()),
        }
    )
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_chunk_slices(batch["text"])
    ):
        hashed_columns = HashedWords(chunk["text"]), HashedWords(chunk["answer"])
        texts, answers = (
            np.split(words.hashes.view(np.int64), words.bounds[1:-1])
            for words in hashed_columns
        )
        passages = []
        for item_id, text, answer in zip(
            chunk["item_id"].to_pylist(), texts, answers, strict=True
        ):
            last_start = max(len(text) - _ITEM_WORDS, 0)
            for start in (
                [*range(0, last_start, _PASSAGE_WORDS), last_start] if len(text) else []
            ):
                words = text[start : start + _ITEM_WORDS]
                answer_words = (
                    answer
                    if len(answer) or len(words) < min_words
                    else words[-_CLOSING_WORDS:]
                )
                passages.append(
                    {"item_id": item_id, "words": words, "answer": answer_words}
                )
        yield pa.RecordBatch.from_pylist(passages, schema)
