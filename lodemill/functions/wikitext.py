"""Plain text extraction from wiki markup."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NESTING_PASSES = 5

SELF_CLOSED_FOOTNOTE = r"<ref[^>]*/>"
INNERMOST_TEMPLATE = r"\{\{[^{}]*+\}\}"
INNERMOST_LINK = r"\[\[(?:[^\[\]|]*+\|)*+([^\[\]|]*+)\]\]"
EXTERNAL_LINK = r"\[http[^\[\] ]*+(?: ([^\[\]]*+))?\]"
TAG = r"</?[A-Za-z][^<>]*+>"


def rewrite_if_contains(
    text: Column, marker: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` only if ``text`` contains ``marker``. A substring check is far cheaper than a regex pass."""
    # Binding the text to a lambda variable evaluates it once, no matter how often the body references it.
    return F.transform(
        F.array(text),
        lambda value: F.when(value.contains(marker), rewrite(value)).otherwise(value),
    )[0]


def replace_spans(text: Column, opening: str, closing: str, replacement: str) -> Column:
    """Replace each span from the regex ``opening``, which must start with ``<`` or ``{``, to the next ``closing``.

    Unclosed spans are left unchanged. Each match is anchored to the previous one, so the search stops at the first
    unclosed span. Without the anchor, it would rescan to the end of the page for every later opening delimiter.
    """
    span_pattern = (
        rf"(?s)\G((?:[^<{{]++|(?!{opening}).)*+){opening}.*?{re.escape(closing)}"
    )
    return rewrite_if_contains(
        text,
        closing,
        lambda value: F.regexp_replace(value, span_pattern, f"$1{replacement}"),
    )


def plain_text(markup: Column) -> Column:
    """Extract single-line text, stripping comments, footnotes, templates, tables and tags, and keeping link labels.

    Templates and links are resolved innermost first, up to :data:`NESTING_PASSES` levels. Unmatched delimiters remain.
    """
    text = replace_spans(markup, "<!--", "-->", " ")
    text = _replace(text, "<ref", SELF_CLOSED_FOOTNOTE, " ")
    text = replace_spans(text, "<ref[^>]*+>", "</ref>", " ")
    text = _replace(text, "}}", INNERMOST_TEMPLATE, " ", NESTING_PASSES)
    text = replace_spans(text, r"\{\|", "|}", " ")
    text = _replace(text, "]]", INNERMOST_LINK, "$1", NESTING_PASSES)
    text = _replace(text, "[http", EXTERNAL_LINK, "$1")
    text = _replace(text, "<", TAG, " ")
    text = F.regexp_replace(text, "''+|==+", "")
    return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def _replace(
    text: Column, marker: str, pattern: str, replacement: str, max_passes: int = 1
) -> Column:
    """Apply a regex replacement for up to ``max_passes`` passes. Every match must contain ``marker``."""

    def rewrite(value: Column) -> Column:
        return _replace(
            F.regexp_replace(value, pattern, replacement),
            marker,
            pattern,
            replacement,
            max_passes - 1,
        )

    return rewrite_if_contains(text, marker, rewrite) if max_passes else text
