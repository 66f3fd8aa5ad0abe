"""Encode a corpus to SentencePiece token ids, and decode token ids back to text.

Words are segmented by the :mod:`~lodemill.llm.lattice`. Segmenting every occurrence would be mostly redundant, and
joining the occurrences to a table of distinct words would shuffle one row per word in the corpus, heavily skewed
towards a few hot keys. Instead, a bounded set of frequent words is segmented once and shipped to every task, and only
the few occurrences of the remaining words are segmented individually.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    unflatten_bytes,
    flatten_lists,
    is_run_start,
    chunk_slices,
    text_chunk_slices,
)
from lodemill.llm.documents import document_key, text_hash, text_or_empty
from lodemill.llm.lattice import MAX_WORD_BYTES, Lattice
from lodemill.llm.pieces import PieceModel
from lodemill.plans.storage import materialize

_IDS_TYPE = pa.list_(pa.int32())
_BATCH_BYTES = 1 << 23
# The outline column stores one code per word: _RARE, _OVERLONG, or _FIRST_COMMON plus the index of a frequent word.
_RARE, _OVERLONG, _FIRST_COMMON = range(3)


def encode(
    documents: DataFrame,
    model: PieceModel,
    common_bytes: int = 1 << 23,
    task_words: int = 25_000,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, round_trip)`` for each document, with ids matching the SentencePiece encoder.

    Null or empty text produces no ids. ``round_trip`` is true if :func:`decode` reproduces the text exactly. Words longer
    than :data:`MAX_WORD_BYTES`, such as a long run of dashes, are segmented whole by SentencePiece instead of the lattice.

    Two parameters affect performance only. ``common_bytes`` caps the size of the frequent words shipped to every task,
    and ``task_words`` is the approximate number of word lattices per task, at about 2 KB each.
    """
    corpus = documents.select(document_key(), text_or_empty().alias("text"))
    lattice = Lattice(documents.sparkSession, model, task_words)
    model = replace(model, pieces={})
    common_table, rare_count = _encode_frequent_words(
        corpus, model, lattice, common_bytes
    )
    common_words, common_ids = (
        column.combine_chunks() for column in common_table.columns
    )
    key_schema = f"document {corpus.schema['document'].dataType.simpleString()}"

    def map_word_batches(
        build_columns: Callable[[_BatchWords], dict], value_schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _limit_batch_size(batches):
                yield pa.record_batch(
                    {
                        "document": chunk["document"],
                        **build_columns(
                            _BatchWords(chunk["text"], model, common_words)
                        ),
                    }
                )

        return corpus.mapInArrow(process_partition, f"{key_schema}, {value_schema}")

    rare_words = map_word_batches(_BatchWords.rare, "words array<string>").select(
        "document.text_hash", "document.id", "words"
    )
    rare_words = lattice.dealt_out(
        rare_words, rare_count, "text_hash", "id"
    ).dropDuplicates(["text_hash", "id"])
    segmented = lattice.segment(
        rare_words.select(
            "text_hash", "id", F.posexplode("words").alias("place", "word")
        )
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"].alias(
        "rare_ids"
    )
    rare_ids = (
        segmented.groupBy("text_hash", "id")
        .agg(ordered_ids)
        .selectExpr("(id, text_hash) AS document", "rare_ids")
    )

    # Join on the rare word ids using compressed word codes, which take half the shuffle size of the full texts.
    word_codes = map_word_batches(
        _BatchWords.outlines, "outline binary, overlong_ids array<array<int>>"
    )
    joined = word_codes.join(rare_ids.hint("merge"), "document", "left")
    output_schema = f"{key_schema}, ids array<int>, round_trip boolean"
    encoded = joined.mapInArrow(
        lambda batches: _expand_word_refs(batches, model, common_ids), output_schema
    )
    return encoded.selectExpr(
        "document.id AS doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trip"
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, removing the leading space added during encoding.

    Control, null and out-of-range ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 is
    replaced with U+FFFD. A literal U+2581 (the whitespace marker) in the original text decodes to a space.
    """
    model = replace(model, pieces={})

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(_texts(id_lists, model), pa.string())

    return decode_batch(ids)


class _BatchWords:
    """Dictionary-encoded words for a batch of texts: indices into ``distinct``, plus a code for each distinct word."""

    def __init__(self, texts: pa.Array, model: PieceModel, common_words: pa.Array):
        words, offsets = zip(
            *(model.words(texts[rows]) for rows in text_chunk_slices(texts, 1 << 19)),
            strict=True,
        )
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        self.distinct = dict_encoded.dictionary.view(pa.string())
        self.places = dict_encoded.indices.to_numpy()
        self._model = model
        self._bounds = sizes_to_offsets(np.concatenate([*map(np.diff, offsets)]))
        self._codes = np.where(
            pc.binary_length(self.distinct).to_numpy() > MAX_WORD_BYTES,
            _OVERLONG,
            _RARE,
        )
        match_indices = (
            pc.index_in(common_words, self.distinct).fill_null(-1).to_numpy()
        )
        self._codes[match_indices[match_indices >= 0]] = _FIRST_COMMON + np.flatnonzero(
            match_indices >= 0
        )

    def rare(self) -> dict[str, pa.Array]:
        """Return the ``words`` in each text that still need lattice segmentation, in their original order."""
        return {"words": pa.ListArray.from_arrays(*self._occurrences(_RARE))}

    def outlines(self) -> dict[str, pa.Array]:
        """Return each text's byte-shuffled, compressed word codes (``outline``) and the token ids of its overlong words."""
        compressor = zstandard.ZstdCompressor(1)
        planes = self._codes.astype("<u4")[self.places, None].view(np.uint8)
        compressed_codes = [
            compressor.compress(planes[start:end].T.tobytes())
            for start, end in pairwise(self._bounds)
        ]
        offsets, overlong = self._occurrences(_OVERLONG)
        ids = (
            self._model.plain_processor().encode(overlong.to_pylist(), num_threads=1)
            if len(overlong)
            else []
        )
        return {
            "outline": pa.array(compressed_codes),
            "overlong_ids": pa.ListArray.from_arrays(offsets, pa.array(ids, _IDS_TYPE)),
        }

    def _occurrences(self, code: int) -> tuple[np.ndarray, pa.Array]:
        positions = np.flatnonzero((self._codes == code)[self.places])
        return np.searchsorted(positions, self._bounds), self.distinct.take(
            self.places[positions]
        )


def _limit_batch_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_chunk_slices(batch["text"], _BATCH_BYTES)
    )


def _encode_frequent_words(
    corpus: DataFrame, model: PieceModel, lattice: Lattice, max_bytes: int
) -> tuple[pa.Table, int]:
    """Encode up to ``max_bytes`` of recurring words.

    Return a ``(word, ids)`` table, most frequent first, and the total occurrence count of the remaining words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            _BatchWords(chunk["text"], model, pa.array([], pa.string()))
            for chunk in _limit_batch_size(batches)
        ):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.places)}
            )

    word_bytes = F.octet_length("word")
    counts = (
        corpus.select("text")
        .mapInArrow(count_words, "word string, count bigint")
        .where(word_bytes <= MAX_WORD_BYTES)
    )
    counts = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("tier", F.floor(4 * F.log2("count")))
    )
    counts = materialize(
        counts.withColumn("word", F.when(F.col("count") > 1, F.col("word")))
    )
    totals = (
        F.sum(word_bytes).alias("bytes"),
        F.count("*").alias("words"),
        F.sum("count").alias("occurrences"),
    )
    tiers = (
        counts.groupBy("tier")
        .agg(*totals)
        .toArrow()
        .to_pandas()
        .sort_values("tier", ascending=False)
    )
    within_budget = tiers["bytes"].cumsum() <= max_bytes
    common_words = counts.where(
        F.col("tier").isin(tiers.tier[within_budget].tolist())
    ).select("word", "tier")
    table = lattice.segment(
        lattice.dealt_out(common_words, tiers.words[within_budget].sum(), "word")
    ).toArrow()
    return (
        table.sort_by([("tier", "descending")]).select(["word", "ids"]),
        tiers.occurrences[~within_budget].sum(),
    )


def _expand_word_refs(
    batches: Iterator[pa.RecordBatch], model: PieceModel, common_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Replace each word code in ``outline`` with the word's token ids, and check the decoding round trip."""
    decompressor = zstandard.ZstdDecompressor()
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_chunk_slices(batch["outline"], 1 << 19)
    ):
        code_buffers = [
            decompressor.decompress(compressed.as_buffer())
            for compressed in chunk["outline"]
        ]
        planes = np.hstack(
            [np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in code_buffers]
        )
        codes = np.ascontiguousarray(planes.T).view("<i4").ravel()
        kinds = codes.clip(max=_FIRST_COMMON).astype(np.uint8)
        chunk_common_ids = common_ids.take(
            codes[kinds == _FIRST_COMMON] - _FIRST_COMMON
        )
        ids_by_kind = [
            ids.cast(_IDS_TYPE)
            for ids in (
                chunk["rare_ids"].flatten(),
                chunk["overlong_ids"].flatten(),
                chunk_common_ids,
            )
        ]
        inverse_order = np.empty(len(codes), np.int64)
        inverse_order[np.argsort(kinds, kind="stable")] = np.arange(len(codes))
        ids, lengths = flatten_lists(pa.concat_arrays(ids_by_kind).take(inverse_order))
        offsets = sizes_to_offsets(lengths)[
            sizes_to_offsets([len(buffer) // 4 for buffer in code_buffers])
        ]
        id_lists = _collapse_unknown_runs(ids, offsets, model)
        decoded_hashes = np.array([text_hash(text) for text in _texts(id_lists, model)])
        round_trip = decoded_hashes == chunk["document"].field("text_hash").to_numpy()
        yield pa.record_batch(
            {"document": chunk["document"], "ids": id_lists, "round_trip": round_trip}
        )


def _texts(id_lists: pa.Array, model: PieceModel) -> Iterator[str]:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    surfaces = model.surfaces
    for rows in chunk_slices(lengths + 1, 1 << 17):
        ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
        data, offsets = flatten_bytes(
            surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces))))
        )
        for text in unflatten_bytes(
            data, offsets[sizes_to_offsets(lengths[rows])]
        ).to_pylist():
            yield text.decode(errors="replace").removeprefix(" " * model.adds_space)


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> pa.ListArray:
    """Split ids into one list per text, collapsing consecutive unknown ids if the model has no byte fallback."""
    if model.first_byte_id is None:
        keep_mask = np.append(is_run_start(ids) | (ids != model.unknown_id), True)
        keep_mask[offsets] = True
        ids = ids[keep_mask[:-1]]
        offsets = sizes_to_offsets(keep_mask)[offsets]
    return pa.ListArray.from_arrays(offsets, ids)
