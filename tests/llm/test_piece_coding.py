"""Test the DataFrame-based lattice tokenizer against SentencePiece, and verify lossless decoding."""

import random
import re
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from lodemill.llm import piece_coding, queries
from lodemill.llm.lattice import Lattice
from lodemill.llm.pieces import PieceModel
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import BROADCAST_SETTING
from tests.llm.support import make_documents_df, edge_case_documents
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    settings,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def model():
    return queries.piece_model()


def make_unigram_model():
    """Build a synthetic unigram model with random scores, whitespace trimming and no byte fallback."""

    def serialize_piece(text, score, piece_type):
        payload = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(payload)]) + payload

    rng = random.Random(3)
    vocabulary = sorted(
        {
            *"▁abé",
            *("".join(rng.choices("▁abéc", k=rng.randint(2, 6))) for _ in range(400)),
        }
    )
    normal_pieces = [
        serialize_piece(text, -rng.randrange(64, 1024) / 64, 1) for text in vocabulary
    ]
    return PieceModel.from_bytes(
        b"".join([serialize_piece("<unk>", 0, 2), *normal_pieces])
    )


def assert_matches_reference_ids(spark, documents, model, **options):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = piece_coding.encode(
        make_documents_df(spark, documents), model, **options
    )
    actual = [
        (doc_id, str(ids))
        for doc_id, ids in collect_sorted_rows(encoded_df.select("doc_id", "ids"))
    ]
    assert_same_rows(
        actual,
        [(doc_id, str(processor.encode(text or ""))) for doc_id, text in documents],
    )


def test_query_matches_sentencepiece_ids_and_round_trips(spark, sample_dir, model):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    documents = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    encoded = [(doc_id, processor.encode(text)) for doc_id, text in documents]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_same_rows(
        collect_sorted_rows(queries.sentencepiece_ids(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(
    ("common_bytes", "broadcast_bytes"), [(0, 1 << 26), (2000, -1)]
)
def test_bpe_matches_sentencepiece_on_concatenated_pieces(
    spark, model, common_bytes, broadcast_bytes
):
    rng = random.Random(common_bytes)
    pieces = [*model.pieces, *" ▁\n" * 2000]
    concatenated = ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    repeated = [
        f"x{unit * count}y"
        for unit in (" ", "-", "a", "ab", "=")
        for count in (*range(1, 40), 255, 256, 257)
    ]
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        assert_matches_reference_ids(
            spark,
            [*enumerate(concatenated + repeated), *edge_case_documents()],
            model,
            common_bytes=common_bytes,
        )


def test_unigram_segmentation_matches_sentencepiece(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aabbéécc  XY", k=rng.randrange(80))) for _ in range(400)
    ]
    assert_matches_reference_ids(spark, list(enumerate(texts)), make_unigram_model())


def test_decode_round_trips_and_tolerates_invalid_ids(spark, model):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    cases = [
        (processor.encode(text or ""), text or "") for _, text in edge_case_documents()
    ]
    cases += [(None, ""), ([1, *processor.encode("hi"), None, -5, 99_999, 2], "hi")]
    cases += [([model.first_byte_id + 0xFF], "\ufffd")]
    df = create_local_df(spark, cases, "ids array<int>, text string")
    assert all(
        decoded == text
        for decoded, text in collect_sorted_rows(
            df.select(piece_coding.decode("ids", model), "text")
        )
    )


def test_flags_text_that_fails_round_trip(spark, model):
    encoded_df = piece_coding.encode(
        make_documents_df(spark, [(1, "a b"), (2, "a\u2581b"), (3, None)]), model
    )
    assert collect_sorted_rows(
        encoded_df.select("doc_id", "n_tokens", "round_trip")
    ) == [(1, 2, True), (2, 2, False), (3, 0, True)]


def test_lattice_runs_in_the_jvm_and_shuffles_only_words(spark, model):
    lattice = Lattice(spark, model, task_words=10)
    words_df = create_local_df(spark, [(" lattice",)], "word string")
    plan = physical_plan(lattice.segment(lattice.dealt_out(words_df, 1, "word")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow", plan)
