"""Write/read round-trip tests for token stores, using the tokenizer as the reference."""

import json
import random
import unicodedata
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lodemill.llm import queries
from lodemill.llm.documents import tokenizer_path
from lodemill.llm.token_store import DocumentEncoder, TokenStore
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows


def load_encoder(file_name=queries.TOKENIZER_FILE, end_id=2):
    return DocumentEncoder.from_file(tokenizer_path(file_name), end_id)


def reference_token_ids(documents, encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoder.end_id]
        for _, text in documents
    ]


def test_query_matches_reference_tokenizer(spark, sample_dir):
    documents = fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    expected, offset = [], 0
    for (doc_id, _), token_ids in zip(
        documents, reference_token_ids(documents, load_encoder())
    ):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert_same_rows(
        collect_sorted_rows(queries.token_store_round_trip(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(
    ("file_name", "end_id"),
    [(queries.TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)],
)
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, file_name, end_id
):
    documents = edge_case_documents()
    encoder = load_encoder(file_name, end_id)
    TokenStore.write(
        make_documents_df(spark, documents), encoder, str(tmp_path / "a störe")
    )
    rows = sorted(
        collect_sorted_rows(TokenStore.open(spark, str(tmp_path / "a störe")).read()),
        key=lambda row: row[1],
    )
    expected = [
        (doc_id, json.dumps(token_ids))
        for (doc_id, _), token_ids in zip(
            documents, reference_token_ids(documents, encoder)
        )
    ]
    assert_same_rows([(row[0], json.dumps(row[3])) for row in rows], expected)
    assert [row[0] for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in documents if doc_id is not None),
    ]
    assert [row[1] for row in rows] == np.cumsum(
        [0, *(row[2] for row in rows[:-1])]
    ).tolist()


def test_cached_word_encoding_matches_full_text_tokenization():
    """Use characters that Unicode normalization composes, reorders, expands or drops."""
    rng = random.Random(1)
    encode = load_encoder().load()
    edge_case_chars = [
        char
        for char in map(chr, range(0x3100))
        if unicodedata.combining(char) or unicodedata.decomposition(char)
    ]
    alphabet = [
        *edge_case_chars,
        *" .,'sa!İ\n\x1c\u1100\u1161" * 300,
        *["<|endoftext|>"] * 50,
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3000)
        ]
        assert [
            token_ids.tolist() for token_ids in encode(pa.array(texts))
        ] == reference_token_ids(enumerate(texts), load_encoder())


def test_dictionary_improves_short_document_compression_and_is_validated_on_read(
    spark, tmp_path
):
    documents = [(doc_id, random_text(doc_id, 40)) for doc_id in range(1500)]
    store = TokenStore.write(
        make_documents_df(spark, documents), load_encoder(), str(tmp_path / "store")
    )
    serialized = [
        np.array(token_ids, "<u2").tobytes()
        for token_ids in reference_token_ids(documents, load_encoder())
    ]
    assert store.index().groupBy().sum("size").first()[0] < 0.8 * sum(
        map(len, map(zstandard.compress, serialized))
    )

    [(_, _, _, token_ids)] = collect_sorted_rows(
        store.read(store.index().filter("doc_id = 777"))
    )
    assert np.array(token_ids, "<u2").tobytes() == serialized[777]

    shards = sorted(Path(store.folder, "shards").iterdir())
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.codec.dictionary)
    )
    stream = decompressor.stream_reader(
        b"".join(shard.read_bytes() for shard in shards), read_across_frames=True
    )
    assert stream.read() == b"".join(serialized)

    # Deliberately corrupt the dictionary hash in the shard header.
    shards[0].write_bytes(bytes(40) + shards[0].read_bytes()[40:])
    with pytest.raises(
        PythonException, match="not written with this store's dictionary"
    ):
        store.read().collect()
