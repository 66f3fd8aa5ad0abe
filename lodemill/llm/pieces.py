"""SentencePiece model vocabulary and metadata used for encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lodemill.llm.arrays import flatten_bytes, unflatten_bytes

# SentencePiece's whitespace marker. We use a plain space instead: it is shorter, and most texts need no replacement.
_SPACE_MARK = "▁"
# Appending this normalizer message to a serialized model disables its character map, dummy prefix and trimming.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")
_NORMALIZATION_PROBE = (
    "  " + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)])) + "  "
)


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model with its vocabulary and derived lookup tables.

    ``pieces`` maps the text of each normal piece to (id, score). ``surfaces`` holds the decoded bytes for each id.
    ``joinable`` flags the byte pairs that can be adjacent within a piece or a character.
    """

    serialized: bytes
    pieces: dict[str, tuple[int, float]]
    surfaces: pa.BinaryArray
    joinable: np.ndarray
    is_unigram: bool
    keeps_text: bool
    adds_space: bool
    unknown_id: int
    first_byte_id: int | None

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Load a local ``.model`` file. The model is serialized with the tasks, so executors do not need the file."""
        return cls.from_bytes(Path(path).read_bytes())

    @classmethod
    def from_bytes(cls, serialized: bytes) -> PieceModel:
        """Load a serialized unigram or BPE model."""
        processor = SentencePieceProcessor(model_proto=serialized)
        pieces, surfaces, byte_ids = {}, [], []
        for piece_id in range(len(processor)):
            text = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes.fromhex(text[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                pieces[text] = piece_id, processor.get_score(piece_id)
                surfaces.append(text.encode())
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for pair in {pair for text in pieces for pair in pairwise(text.encode())}:
            joinable[pair] = True
        adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        identity_output = (" " * adds_space + _NORMALIZATION_PROBE).replace(
            " ", _SPACE_MARK
        )
        return cls(
            serialized,
            pieces,
            pa.array(surfaces),
            joinable.ravel(),
            _supports_nbest(processor),
            processor.normalize(_NORMALIZATION_PROBE) == identity_output,
            adds_space,
            processor.unk_id(),
            min(byte_ids, default=None),
        )

    def plain_processor(self) -> SentencePieceProcessor:
        """Return a processor with normalization disabled, for text that is already normalized or must be used as is."""
        return SentencePieceProcessor(model_proto=self.serialized + _NO_NORMALIZATION)

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and pre-tokenize texts, returning the words and each text's offsets into them.

        Texts are split at boundaries that no piece can span, so a word's encoding does not depend on its context.
        """
        if not self.keeps_text:
            texts = pa.array(
                SentencePieceProcessor(model_proto=self.serialized).normalize(
                    texts.to_pylist()
                )
            )
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = flatten_bytes(texts)
        if _SPACE_MARK.encode() in data.tobytes():
            data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        boundaries = np.ones(len(data) + 1, bool)
        np.logical_not(
            self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]],
            out=boundaries[1:-1],
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return unflatten_bytes(data, boundaries).cast(pa.binary()), np.searchsorted(
            boundaries, offsets
        )


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Check for n-best encoding support. Only unigram models have it, since they score whole segmentations."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
