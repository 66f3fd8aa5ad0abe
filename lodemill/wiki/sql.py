"""DuckDB reference queries for the text pipeline, used to validate the Spark results independently."""

from functools import reduce

_MARKUP_RULES = (
    (r"<!--.*?-->", " "),
    (r"<ref[^>]*/>", " "),
    (r"<ref[^>]*>.*?</ref>", " "),
    *[(r"\{\{[^{}]*\}\}", " ")] * 5,
    (r"\{\|.*?\|\}", " "),
    *[(r"\[\[(?:[^\[\]]*\|)?([^\[\]|]*)\]\]", r"\1")] * 5,
    (r"\[http[^\[\] ]* ?([^\[\]]*)\]", r"\1"),
    (r"</?[A-Za-z][^<>]*>", " "),
    (r"\x27\x27+|==+", ""),
    (r"[ \t\n\v\f\r]+", " "),
)
_PLAIN_TEXT_EXPR = reduce(
    lambda expr, rule: f"regexp_replace({expr}, '(?s){rule[0]}', '{rule[1]}', 'g')",
    _MARKUP_RULES,
    "markup",
)

_PAGES_IN_XML = """
['<page>' || split_part(piece, '</page>', 1) || '</page>'
 FOR piece IN string_split(page_xml, '<page>')[2:] IF contains(piece, '</page>')]
"""


def _decode_entities_sql(text_expr: str) -> str:
    replacements = (
        "'&lt;', '<'",
        "'&gt;', '>'",
        "'&quot;', chr(34)",
        "'&apos;', chr(39)",
        "'&amp;', '&'",
    )
    return reduce(
        lambda expr, replacement: f"replace({expr}, {replacement})",
        replacements,
        text_expr,
    )


def _build_pipeline_ctes(pages_query: str) -> str:
    """Build the CTEs that turn the ``(record_id, page)`` rows of ``pages_query`` into the TF-IDF matrix."""
    return rf"""
    WITH fields AS (
        SELECT record_id,
               {_decode_entities_sql(r"regexp_extract_all(page, '(?s)<title(?:\s[^>]*)?>(.*?)</title>', 1)[1]")} AS title,
               {_decode_entities_sql(r"regexp_extract(page, '(?s)<text(?:\s[^>]*)?>(.*?)</text>', 1)")} AS markup
        FROM ({pages_query})
        WHERE regexp_extract(page, '<text(?:\s[^>]*|/)?>') NOT LIKE '%/>' AND regexp_matches(markup, '[^ \t\r\n]')
    ),
    texts AS (SELECT record_id, title, trim({_PLAIN_TEXT_EXPR}, ' ') AS plain_text FROM fields),
    lemmas AS (
        SELECT record_id, title, position, coalesce(lemma, token) AS lemma
        FROM (
            SELECT record_id, title, unnest(range(len(tokens))) AS position, unnest(tokens) AS token
            FROM (SELECT *, regexp_extract_all(plain_text, '[\p{{L}}\p{{Nd}}]+') AS tokens FROM texts)
        )
        LEFT JOIN (SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form) ON form = lower(token)
    ),
    terms AS (
        SELECT record_id, title, position, lower(lemma) AS term FROM lemmas
        WHERE length(lemma) > 2 AND regexp_full_match(lemma, '\p{{L}}+') AND lemma NOT IN (SELECT word FROM stop_words)
        QUALIFY count(*) OVER (PARTITION BY record_id) > 1
    ),
    term_counts AS (
        SELECT term, count(*) AS occurrences, count(DISTINCT record_id) AS df,
               ln(((SELECT count(DISTINCT record_id) FROM terms) + 1) / (df + 1)) AS idf
        FROM terms GROUP BY term
    ),
    vocabulary AS (
        SELECT (row_number() OVER (ORDER BY occurrences DESC, term) - 1)::int AS term_id, * FROM term_counts
        QUALIFY term_id < 20000
    ),
    entries AS (
        SELECT record_id, title, term_id, term, count(*) AS tf, count(*) * any_value(idf) AS weight
        FROM terms JOIN vocabulary USING (term) GROUP BY ALL
    )
    """


DUMP_PAGES = f"""
SELECT file_name, unnest({_PAGES_IN_XML}) AS page_xml
FROM (SELECT file_name, string_agg(page_xml, chr(10) ORDER BY record_id) AS page_xml FROM wiki_dump GROUP BY file_name)
"""

TFIDF_MATRIX = f"""
{_build_pipeline_ctes(f"SELECT row_number() OVER () AS record_id, page_xml AS page FROM ({DUMP_PAGES})")}
SELECT title, term_id, term, tf, weight FROM entries
"""

WITH_TEXT_STAGES = _build_pipeline_ctes(
    f"SELECT record_id, ({_PAGES_IN_XML})[1] AS page FROM wiki_dump"
)

PAGE_FIELDS = f"{WITH_TEXT_STAGES} SELECT * FROM fields"

PLAIN_TEXTS = f"{WITH_TEXT_STAGES} SELECT * FROM texts"

LEMMA_LISTS = f"""
{WITH_TEXT_STAGES}
SELECT record_id, title, coalesce(found, []) AS lemmas
FROM texts
LEFT JOIN (SELECT record_id, list(lemma ORDER BY position) AS found FROM lemmas GROUP BY ALL) USING (record_id)
"""

TERM_LISTS = f"""
{WITH_TEXT_STAGES}
SELECT record_id, title, list(term ORDER BY position) AS terms FROM terms GROUP BY ALL
"""

VOCABULARY = f"{WITH_TEXT_STAGES} SELECT term_id, term, occurrences FROM vocabulary"

INVERSE_DOCUMENT_FREQUENCIES = (
    f"{WITH_TEXT_STAGES} SELECT term_id, term, df, idf FROM vocabulary"
)

TERM_FREQUENCIES = f"""
{WITH_TEXT_STAGES}
SELECT record_id, title, coalesce(term_ids, []) AS term_ids, coalesce(counts, []) AS counts
FROM (SELECT DISTINCT record_id, title FROM terms)
LEFT JOIN (
    SELECT record_id, list(term_id ORDER BY term_id) AS term_ids, list(tf ORDER BY term_id) AS counts
    FROM entries GROUP BY record_id
) USING (record_id)
"""

TOP_TERMS = f"""
{WITH_TEXT_STAGES}
SELECT record_id, row_number() OVER (PARTITION BY record_id ORDER BY weight DESC, term_id)::int AS place,
       title, term, weight
FROM entries QUALIFY place <= 10
"""
