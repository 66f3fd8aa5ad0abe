"""Unicode-aware tokenization, sentence splitting and lowercasing of plain text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTENCE_BOUNDARY = (
    r"\s(?<=[.!?][\"')]?\s)(?<!(?<!\p{L})\p{Lu}\.\s)\s*+(?!\p{Ll})|(?<=[。！？])"
)


def tokens(text: Column | str) -> Column:
    """Tokenize text into maximal runs of Unicode letters and decimal digits."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def split_sentences(text: Column | str) -> Column:
    """Split text after sentence-ending punctuation, except before a lowercase letter or after an initial."""
    return F.split(text, _SENTENCE_BOUNDARY)


def lower_case(text: Column | str) -> Column:
    """Lowercase text by Unicode rules. Plain ``lower`` uses the executor's locale, so Turkish maps I to a dotless i."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")
