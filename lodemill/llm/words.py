"""Tokenize a batch of texts into 64-bit word hashes, for models that only count or compare words."""

import unicodedata

import numpy as np
import pyarrow as pa

from lodemill.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    mix64,
    sizes_to_parent_indices,
)

_SPACE, _PUNCTUATION, _LETTER, _ALONE = range(4)
# Hiragana, Katakana and CJK Unified Ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGE = range(0x3040, 0xA000)
_BASIC_PLANE = [chr(code) for code in range(0x10000)]


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return _ALONE if ord(character) in _UNSPACED_SCRIPT_RANGE else _LETTER
    return _SPACE if character.isspace() else _PUNCTUATION


# The last entry of each lookup table covers all characters outside the Basic Multilingual Plane (BMP).
_CHAR_CLASSES = np.array([*map(_classify_char, _BASIC_PLANE), _ALONE], np.uint8)
_CASE_BITS = np.array(
    [*(ord(character) ^ ord(character.lower()[0]) for character in _BASIC_PLANE), 0],
    np.uint16,
)


class HashedWords:
    """Word ``hashes`` in text order, with each word's text index (``owners``) and per-text offsets (``bounds``).

    A word is a run of letters, digits and combining marks. Each ideograph, kana or non-BMP character, such as an
    emoji, is a separate word. Case and punctuation are ignored unless ``verbatim`` is set, in which case a run of
    punctuation also counts as a word. Null text produces no words.
    """

    def __init__(self, texts: pa.Array, verbatim: bool = False):
        strings = [text or "" for text in texts.to_pylist()]
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        is_word_char = char_classes >= (_PUNCTUATION if verbatim else _LETTER)
        is_boundary = (char_classes[1:] != char_classes[:-1]) | (
            char_classes[1:] == _ALONE
        )
        self._starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self._ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        self._hasher = SpanHasher(
            code_points
            if verbatim
            else code_points ^ _CASE_BITS.take(code_points, mode="clip")
        )
        self.hashes = self._hasher.spans(self._starts, self._ends)
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in strings]) + 1
        )
        self.counts = np.diff(self.bounds)
        self.owners = sizes_to_parent_indices(self.counts)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and text indices for the ``length``-character prefix of every longer word.

        Prefix hashes are bit-inverted to distinguish them from whole-word hashes.
        """
        word_indices = np.flatnonzero(self._ends - self._starts > length)
        starts = self._starts[word_indices]
        return ~self._hasher.spans(starts, starts + length), self.owners[word_indices]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and text indices for the word bigrams within each text."""
        same_text = self.owners[1:] == self.owners[:-1]
        return (
            mix64(self.hashes[:-1] * 3 + self.hashes[1:])[same_text],
            self.owners[1:][same_text],
        )
