"""Compressed on-disk storage for token ids, with random access by document.

Each document is a separate zstandard frame, so it can be read by offset. Short documents compress poorly on their
own, so all frames share one dictionary trained on serialized token ids. A store's directory contains:

* ``shards/<name>.zst``: a skippable frame with the dictionary's SHA-256, then one frame per document, sorted by
  ``doc_id``. Token ids are little-endian and two bytes wide, or four if the vocabulary requires it.
* ``index``: each document's shard, frame offset and size, token count and token offset within the shard.
* ``shard_starts``: for each shard, the total token count of all preceding shards.
* ``header``: the dictionary, its hash, the id width, the EOS token id and the tokenizer's hash. It is written last.

Each task attempt writes its shard under a unique name. Only shards in the committed index are part of the store.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodemill.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    chunk_slices,
    text_chunk_slices,
)
from lodemill.llm.documents import bounded_sample, select_texts
from lodemill.operators.batches import to_list_array
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import Lookup
from lodemill.sources.filesystem import to_uri
from lodemill.sources.tables import write_table

_HEADER_SCHEMA = "dictionary binary, id_bytes int, dictionary_sha256 string, end_id bigint, tokenizer_sha256 string"
_INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, size bigint, start_in_shard bigint, n_tokens bigint"
# Magic number and payload length of the skippable zstandard frame that stores a SHA-256.
_HASH_FRAME = bytes.fromhex("502a4d18 20000000")
_SPACING_PROBE = (
    " It's  a\tspacing probe ,\r\n\nof. the, and; a: to! in? 1 23 é 字 .\v\f! "
)
_WORDS_PER_CALL = 1024
_SHORT_DOCUMENT_BYTES = 8192


@dataclass(frozen=True)
class DocumentEncoder:
    """Tokenizes documents using a ``tokenizers`` JSON ``definition`` and appends the EOS token ``end_id`` to each."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        """Load the definition from a local file. It is serialized with the tasks, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def id_bytes(self) -> int:
        """Return the byte width needed for the largest token id: 2 or 4."""
        return (
            2
            if max(
                self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
            )
            < 1 << 16
            else 4
        )

    def load(self) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Build a task-local function that encodes each text as token ids, adding no special token except EOS.

        A tokenizer that discards whitespace and splits off punctuation already encodes words independently. If a
        probe string confirms this, each distinct word is tokenized once and cached for the function's lifetime.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_uncached(texts: pa.Array) -> Iterator[list[int]]:
            return (
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            )

        encode_cached = _CachingWordEncoder(tokenizer).encode_texts
        probe = pa.array([_SPACING_PROBE])
        encode = (
            encode_cached
            if np.array_equal(*encode_cached(probe), *encode_uncached(probe))
            else encode_uncached
        )
        return lambda texts: (
            np.append(np.asarray(ids, np.int64), self.end_id) for ids in encode(texts)
        )


class _CachingWordEncoder:
    """Encodes texts word by word, caching each word's token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = _concat_chunks([])

    def encode_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            ids.values.to_numpy()
            for chunk in _encode_by_distinct_word(texts, self._punctuated)
            for ids in chunk
        )

    def _punctuated(self, words: pa.Array) -> pa.ListArray:
        separated = pc.replace_substring_regex(
            words, r"([A-Za-z])([.,;:!?])$", r"\1 \2"
        )
        return _concat_chunks(_encode_by_distinct_word(separated, self._recalled))

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        chunks = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._ids = _concat_chunks([self._ids, *map(self._tokenized, chunks)])
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(indices)

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        """Tokenize the words as a single string, then split the token ids by word using their character offsets."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_bounds = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1) - 1
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, word_bounds), np.array(encoding.ids, np.int32)
        )


@dataclass(frozen=True)
class FrameCodec:
    """Converts a document's token ids to and from a zstandard frame. An empty ``dictionary`` means none is used."""

    dictionary: bytes
    id_bytes: int

    @classmethod
    def train(
        cls, samples: Iterator[np.ndarray], id_bytes: int, dict_size: int
    ) -> FrameCodec:
        """Train a dictionary of at most ``dict_size`` bytes, falling back to none if there are too few samples."""
        serialized = [ids.astype(f"<u{id_bytes}").tobytes() for ids in samples]
        try:
            return cls(
                zstandard.train_dictionary(
                    dict_size, serialized, k=256, d=6
                ).as_bytes(),
                id_bytes,
            )
        except zstandard.ZstdError:
            return cls(b"", id_bytes)

    @property
    def digest(self) -> bytes:
        """The dictionary's SHA-256."""
        return hashlib.sha256(self.dictionary).digest()

    def compress(self, documents: Iterator[np.ndarray]) -> Iterator[tuple[bytes, int]]:
        """Yield a checksummed frame and a token count for each document."""
        compressor = zstandard.ZstdCompressor(
            dict_data=self._shared(), write_checksum=True
        )
        return (
            (compressor.compress(ids.astype(f"<u{self.id_bytes}").tobytes()), len(ids))
            for ids in documents
        )

    def decompress(self, frames: Iterator[bytes]) -> Iterator[np.ndarray]:
        """Decompress each frame into an array of token ids."""
        decompressor = zstandard.ZstdDecompressor(dict_data=self._shared())
        return (
            np.frombuffer(decompressor.decompress(frame), f"<u{self.id_bytes}")
            for frame in frames
        )

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store in ``folder``, on any file system accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str
    codec: FrameCodec

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        encoder: DocumentEncoder,
        folder: str,
        shard_bytes: int = 1 << 26,
        dictionary_bytes: int = 1 << 16,
        max_training_docs: int = 2000,
    ) -> TokenStore:
        """Tokenize documents into a new store, targeting ``shard_bytes`` of text per shard and at least one per core.

        The dictionary is trained on at most ``max_training_docs`` short documents, sampled by hash. Null or empty
        text is stored as a single EOS token. Rows are sorted by ``doc_id``, nulls first, with ties broken by text hash.
        """
        spark = documents.sparkSession
        corpus = select_texts(documents).withColumn(
            "doc_id", F.col("doc_id").cast("bigint")
        )
        is_short = F.octet_length("text").between(1, _SHORT_DOCUMENT_BYTES)
        text_bytes, short_count = corpus.agg(
            F.sum(F.octet_length("text")), F.count_if(is_short)
        ).first()
        sample = bounded_sample(
            corpus.filter(is_short), short_count, max_training_docs, "doc_id", "text"
        )["text"]
        codec = FrameCodec.train(
            encoder.load()(sample.combine_chunks()),
            encoder.id_bytes(),
            dictionary_bytes,
        )

        shards_uri = to_uri(spark, f"{folder}/shards")
        num_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil((text_bytes or 0) / shard_bytes),
        )
        sort_keys = "doc_id", F.xxhash64("text")
        sorted_corpus = corpus.repartitionByRange(
            num_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        entries = sorted_corpus.select(
            "doc_id", "text", F.spark_partition_id().alias("number")
        ).mapInArrow(
            lambda batches: _write_shard(batches, encoder, codec, shards_uri),
            _INDEX_SCHEMA,
        )
        totals = (
            write_table(entries, f"{folder}/index")
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        write_table(
            totals.select("shard", shard_start.alias("shard_start")),
            f"{folder}/shard_starts",
        )
        tokenizer_hash = hashlib.sha256(encoder.definition.encode()).hexdigest()
        header = (
            codec.dictionary,
            codec.id_bytes,
            codec.digest.hex(),
            encoder.end_id,
            tokenizer_hash,
        )
        write_table(
            create_local_df(spark, [header], _HEADER_SCHEMA), f"{folder}/header"
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open a store, raising ``ValueError`` if its dictionary does not match the stored hash."""
        header = spark.read.parquet(f"{folder}/header").first()
        codec = FrameCodec(bytes(header.dictionary), header.id_bytes)
        if codec.digest.hex() != header.dictionary_sha256:
            raise ValueError(f"the dictionary of {folder} is damaged")
        return cls(spark, folder, codec)

    def index(self) -> DataFrame:
        """Return each document's location. ``start`` is the total token count of all preceding documents."""
        entries = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        shard_starts = Lookup.measure(
            self.spark.read.parquet(f"{self.folder}/shard_starts"), "shard"
        )
        start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
        return shard_starts.join(entries).select(
            "doc_id", start, "n_tokens", "shard", "offset", "size"
        )

    def read(self, entries: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Read ``(doc_id, start, n_tokens, ids)`` for all documents, or only for the given :meth:`index` ``entries``.

        Only the requested frames are fetched. ``ids`` is an array or, if ``packed``, little-endian 32-bit integers.
        """
        codec = self.codec
        shards_uri = to_uri(self.spark, f"{self.folder}/shards")
        return (self.index() if entries is None else entries).mapInArrow(
            lambda batches: _read_frames(batches, codec, shards_uri, packed),
            f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}",
        )


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Split texts on whitespace, ``encode`` each distinct word once, and reassemble the token ids per text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    words = pa.ListArray.from_arrays(words.offsets, dict_encoded.indices)
    ids_by_word = encode(dict_encoded.dictionary)
    for rows in text_chunk_slices(texts):
        word_indices, word_counts = flatten_lists(words[rows])
        ids, token_counts = flatten_lists(ids_by_word.take(word_indices))
        yield pa.ListArray.from_arrays(
            sizes_to_offsets(token_counts)[sizes_to_offsets(word_counts)], ids
        )


def _concat_chunks(chunks: Iterable[pa.ListArray]) -> pa.ListArray:
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    codec: FrameCodec,
    shards_uri: str,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition as a shard and yield its index entries. Shard names sort in partition order."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, folder = FileSystem.from_uri(shards_uri)
    fs.create_dir(folder)
    encode = encoder.load()
    shard_name = f"{first_batch['number'][0].as_py():09d}-{uuid.uuid4().hex}.zst"
    token_offset = 0
    with fs.open_output_stream(
        f"{folder}/{shard_name}", compression=None, buffer_size=1 << 20
    ) as shard:
        byte_offset = shard.write(_HASH_FRAME + codec.digest)
        for batch in chain([first_batch], batches):
            frame_stats = [
                (shard.write(frame), count)
                for frame, count in codec.compress(encode(batch["text"]))
            ]
            sizes, token_counts = np.array(frame_stats, np.int64).T
            offsets, starts = byte_offset + sizes_to_offsets(
                sizes
            ), token_offset + sizes_to_offsets(token_counts)
            byte_offset, token_offset = offsets[-1], starts[-1]
            columns = [
                batch["doc_id"],
                pa.repeat(shard_name, len(batch)),
                offsets[:-1],
                sizes,
                starts[:-1],
                token_counts,
            ]
            yield pa.record_batch(
                columns,
                ["doc_id", "shard", "offset", "size", "start_in_shard", "n_tokens"],
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], codec: FrameCodec, shards_uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(shards_uri)
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["n_tokens"].to_numpy(), 1 << 20)
    ):
        documents: list[np.ndarray] = []
        for shard_name, entries in groupby(
            chunk.to_pylist(), lambda entry: entry["shard"]
        ):
            with fs.open_input_file(f"{folder}/{shard_name}") as shard:
                if shard.read(len(_HASH_FRAME) + 32) != _HASH_FRAME + codec.digest:
                    raise ValueError(
                        f"the shard {shard_name} was not written with this store's dictionary"
                    )
                documents += codec.decompress(
                    shard.read_at(entry["size"], entry["offset"]) for entry in entries
                )
        token_counts = np.array([len(ids) for ids in documents], np.int64)
        if packed:
            ids = pa.array([ids.astype("<u4").tobytes() for ids in documents])
        else:
            ids = to_list_array(
                np.concatenate(documents).astype(np.int32), token_counts
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "start": chunk["start"],
                "n_tokens": token_counts,
                "ids": ids,
            }
        )
