"""Render wiki markup as readable text, with paragraphs, headings, list items and table rows on separate lines.

Unlike ``wikitext.plain_text``, which only extracts words, this preserves layout, decodes entities, outputs escaped
blocks verbatim and resolves nesting of any depth. Unmatched delimiters are dropped, but the text after them is kept.
Templates are removed, not expanded.
"""

import re
from collections.abc import Callable
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodemill.functions.wikitext import (
    INNERMOST_LINK,
    TAG,
    rewrite_if_contains,
    replace_spans,
)

# Unicode reserves the noncharacters starting at U+FDD0 for internal use. While markup is rewritten, they act as
# placeholders for layout and for characters that must not be parsed as markup.
_RESERVED = "".join(map(chr, range(0xFDD0, 0xFDF0)))
_CUT, _BREAK, _CELL = _RESERVED[:3]
_MARKUP_CHARACTERS = " \n\t<>[]{}|!'=*#:;-_"
_PLACEHOLDERS = _RESERVED[3 : 3 + len(_MARKUP_CHARACTERS)]
_INDENT = 2 * _PLACEHOLDERS[0]

_ESCAPING_TAGS = "nowiki|pre|math|source|syntaxhighlight"
_BLOCK_TAGS = "br|hr|p|div|li|dt|dd|tr|blockquote|h[1-6]"
_IMAGE_OPTIONS = r"thumb|thumbnail|frame|frameless|border|left|right|center|none|upright|[0-9x]+px|\w+=[^\[\]|]*"
_ATTRIBUTE = r' *+[\w-]++ *+= *+(?:"[^"\n]*+"|[^\s|]++)'
_LIST_MARK = "[*#:;]"


def rendered_text(markup: Column) -> Column:
    """Render wiki markup as the page's visible text."""
    text = F.regexp_replace(markup, f"[{_RESERVED}\r]", "")
    text = _drop_hidden_parts(_escape_blocks(text))
    text = _render_lines(_render_tables(_render_links(text)))
    text = _normalize_and_unescape(_strip_markup(text))
    return _rewrite_matches(
        text,
        "&",
        r"&(?:#[0-9]{1,7}|#[xX]\p{XDigit}{1,6}|\p{Alnum}{2,8});",
        _decode_html_entity,
    )


def _replace_all(text: Column, *rules: tuple[str, str]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _rewrite_matches(
    text: Column,
    marker: str,
    pattern: Column | str,
    rewrite: Callable[[Column], Column],
) -> Column:
    """Replace each match of ``pattern`` with ``rewrite(match)``. Every match must contain ``marker``."""

    def rewrite_all(value: Column) -> Column:
        # Splitting around the matches puts them at odd indices.
        parts = F.split(F.regexp_replace(value, pattern, f"{_CUT}$0{_CUT}"), _CUT)
        parts = F.transform(
            parts, lambda part, i: F.when(i % 2 == 1, rewrite(part)).otherwise(part)
        )
        return F.array_join(parts, "")

    return rewrite_if_contains(text, marker, rewrite_all)


def _rewrite_until_stable(
    text: Column, opening: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` until the text length stops changing, with at most one pass per occurrence of ``opening``."""

    def run_pass(state: Column, _: Column) -> Column:
        length = F.octet_length(state["text"])
        next_state = F.struct(
            rewrite(state["text"]).alias("text"), length.alias("before")
        )
        return F.when(length == state["before"], state).otherwise(next_state)

    def run_to_fixed_point(value: Column) -> Column:
        passes = F.array_repeat(
            F.lit(0), F.regexp_count(value, F.lit(re.escape(opening)))
        )
        return F.aggregate(
            passes, F.struct(value.alias("text"), F.lit(-1).alias("before")), run_pass
        )["text"]

    return rewrite_if_contains(text, opening, run_to_fixed_point)


def _escape_blocks(text: Column) -> Column:
    """Drop comments and escape verbatim blocks. The first to open takes precedence; if unclosed, it runs to the end."""

    def escape_content(block: Column) -> Column:
        content = F.regexp_replace(
            block, rf"(?is)\A<!--.*|\A<[^>]*>|</(?:{_ESCAPING_TAGS})\s*>\z", ""
        )
        return F.translate(content, _MARKUP_CHARACTERS, _PLACEHOLDERS)

    comment_or_block = (
        rf"(?is)<!--.*?(?:-->|\z)|<({_ESCAPING_TAGS})\b[^<>]*+(?<!/)>.*?(?:</\1\s*>|\z)"
    )
    return _rewrite_matches(text, "<", comment_or_block, escape_content)


def _drop_hidden_parts(text: Column) -> Column:
    innermost_template = r"\{\{\{[^{}]*+\}\}\}|\{\{(?:[^{}]++|\{(?!\{)|\}(?!\}))*+\}\}"
    text = _rewrite_until_stable(
        text, "{{", lambda value: F.regexp_replace(value, innermost_template, "")
    )
    footnote = r"(?i)<ref\b[^<>]*+(?<!/)>(?:[^<]++|<(?!/?ref\b))*+</ref\s*>"
    return _replace_all(
        replace_spans(text, "<includeonly>", "</includeonly>", ""),
        (footnote, ""),
        ("__[A-Z]++__", ""),
    )


def _render_links(text: Column) -> Column:
    """Replace links with their labels and images with their captions, and remove category links."""
    hidden_link = rf"(?i:\[\[(?:Category:[^\[\]]*+|(?:File|Image):[^\[\]|]*+(?:\|(?:{_IMAGE_OPTIONS})(?=[|\]]))*+)\]\])"
    text = F.regexp_replace(
        text, r"(?i)\A\s*+#REDIRECT[\s:]*+(?=\[\[)", "Redirect to: "
    )
    text = _rewrite_until_stable(
        text,
        "[[",
        lambda value: F.regexp_replace(value, f"{hidden_link}|{INNERMOST_LINK}", "$1"),
    )
    return F.regexp_replace(
        text, r"\[(?:https?:|ftp:|mailto:|//)[^\[\] ]*+ ?([^\[\]]*+)\]", "$1"
    )


def _render_tables(text: Column) -> Column:
    """Render each table row as one line. A table ends at its closing delimiter or, if unclosed, its last cell line."""

    def render_rows(table: Column) -> Column:
        return _replace_all(
            table,
            (rf"(?m)^ *+(?:(?:\{{\||\|-++)(?:{_ATTRIBUTE})*+|\|[+}}])|\z", _BREAK),
            (rf"(?m)(?:^ *+[|!]|\|\||!!)(?:(?:{_ATTRIBUTE})++ *+\|(?!\|))?", _CELL),
        )

    closed_body = r"(?:\n(?! *+(?:\|\}|\{\|)).*+)*+\n *+\|\}"
    table_pattern = rf"(?m)^ *+\{{\|.*+(?:{closed_body})?(?:\n *+(?:[|!]|\{{\|).*+)*+"
    return _rewrite_matches(text, "{|", table_pattern, render_rows)


def _render_lines(text: Column) -> Column:
    """Render headings, horizontal rules, list items and paragraphs."""

    def number_ordered_lists(value: Column) -> Column:
        prefixes = F.regexp_extract_all(value, F.lit(rf"(?m)^{_LIST_MARK}++(?<=#)"), 0)
        return F.aggregate(
            F.array_distinct(F.transform(prefixes, lambda x: F.length(x))),
            value,
            _number_items,
        )

    return _replace_all(
        rewrite_if_contains(text, "#", number_ordered_lists),
        (r"(?m)^=++(.*[^=\n])=++[ \t]*+$", f"{_BREAK}$1{_BREAK}"),
        (rf"(?m)^({_LIST_MARK}*\*)(?!{_LIST_MARK})", "$1• "),
        (rf"(?m)^{_LIST_MARK}({_LIST_MARK}*+) *+(.*)", f"{_BREAK}$1$2{_BREAK}"),
        (rf"(?:(?<={_BREAK})|\G(?!\A)){_LIST_MARK}", _INDENT),
        (r"(?m)^-{4,}|\n[ \t]*+\n", _BREAK),
    )


def _number_items(text: Column, level: Column) -> Column:
    """Number the ``#`` items at nesting depth ``level``, restarting from 1 in each list."""

    def number_list(items: Column) -> Column:
        parts = F.split(
            items,
            F.format_string(rf"(?m)(?!{_LIST_MARK})(?<=^{_LIST_MARK}{{%d}})", level),
        )
        parts = F.transform(
            parts,
            lambda part, i: F.concat_ws(". ", F.when(i > 0, i.cast("string")), part),
        )
        return F.array_join(parts, "")

    list_pattern = F.format_string(
        rf"(?m)^({_LIST_MARK}{{%d}}#).*+(?:\n\1.*+)*+", level - 1
    )
    return _rewrite_matches(text, "#", list_pattern, number_list)


def _strip_markup(text: Column) -> Column:
    return _replace_all(
        text,
        (rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>", _BREAK),
        (r"(?i)<ref\b[^<>]*+(?<!/)>|\{\{|\}\}|\[\[|\]\]|\{\||\|\}", " "),
        (f"{TAG}|'{{2,}}", ""),
    )


def _normalize_and_unescape(text: Column) -> Column:
    """Collapse whitespace as a browser does, then replace placeholders with the characters they represent."""
    text = _replace_all(
        text,
        (r"\s++", " "),
        (f" ?{_BREAK}[ {_BREAK}{_CELL}]*+", "\n"),
        (f" ?{_CELL} ?", "\t"),
    )
    return F.translate(F.btrim(text, F.lit(" \n")), _PLACEHOLDERS, _MARKUP_CHARACTERS)


def _decode_html_entity(entity: Column) -> Column:
    """Decode an HTML entity, leaving unknown or invalid entities unchanged."""
    entity_map = F.expr(
        f"map({', '.join(f'{name!r}, {code}' for name, code in {**name2codepoint, 'apos': 39}.items())})"
    )
    code_point = F.coalesce(
        F.regexp_extract(entity, "#([0-9]+)", 1).try_cast("int"),
        F.conv(F.regexp_extract(entity, "#[xX](.+);", 1), 16, 10).try_cast("int"),
        F.try_element_at(entity_map, F.btrim(entity, F.lit("&;"))),
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    ).otherwise(entity)
