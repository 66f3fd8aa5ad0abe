"""Lenient XML extraction that can read the valid parts of malformed records."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML's predefined entities. The ampersand comes last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def extract_complete_record(fragment: Column, tag: str) -> Column:
    """Rebuild a record from the text between its start tag and the next start tag. Return null if truncated."""
    end_tag = f"</{tag}>"
    record = F.concat(
        F.lit(f"<{tag}>"), F.substring_index(fragment, end_tag, 1), F.lit(end_tag)
    )
    return F.when(fragment.contains(end_tag), record)


def records(xml: Column, tag: str) -> Column:
    """Extract every span from ``<tag>`` to the next ``</tag>``, inclusive, that contains no other ``<tag>``."""
    parts = F.split(xml, re.escape(f"<{tag}>"))
    return F.array_compact(
        F.transform(
            parts, lambda part, i: F.when(i > 0, extract_complete_record(part, tag))
        )
    )


def extract_element_text(xml: Column, tag: str) -> Column:
    """Return the decoded content of the first ``tag`` element: empty if self-closing, null if missing or unclosed."""
    escaped_tag = re.escape(tag)
    element_pattern = rf"<{escaped_tag}(?:\s[^>]*?)?(?:/>|>((?:[^<]++|<(?!/{escaped_tag}>))*+)</{escaped_tag}>)"
    text = F.get(F.regexp_extract_all(xml, F.lit(element_pattern)), 0)
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
