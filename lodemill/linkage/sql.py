"""DuckDB reference queries used to independently verify the Spark linkage results."""

from lodemill.linkage.pairs import COMPARISON_FIELDS, NUMERIC_FIELDS, PAIR_FORMAT
from lodemill.sources.records_sql import matches_type_sql

_CELLS = {
    field: f"cells[{position}]" for position, field in enumerate(PAIR_FORMAT.fields, 1)
}
SCORE = " + ".join(
    f"(CASE WHEN isfinite({name}::double) THEN {name}::double ELSE 0 END)"
    for name in ("cmp_lname_c1", "cmp_plz", "cmp_by", "cmp_bd", "cmp_bm")
)

_SPLIT_LINES = """
SELECT *, [nullif(nullif(CASE WHEN cell LIKE '"%"' THEN cell[2:-2] ELSE cell END, '?'), '')
           FOR cell IN string_split(line, ',')] AS cells
FROM pair_lines
"""

_TYPED = ", ".join(
    f"try_cast({cell} AS {field.column_type}) AS {field.name}"
    for field, cell in _CELLS.items()
)
_ALL_TYPES_VALID = " AND ".join(
    f"coalesce({matches_type_sql(cell, field.sql_type)}, {not field.required})"
    for field, cell in _CELLS.items()
)

VALIDATED_PAIR_LINES = f"""
SELECT *, CASE WHEN contains(line, 'id_1') THEN 'skipped'
               WHEN len(cells) = 12 AND {_ALL_TYPES_VALID} THEN 'good' ELSE 'bad' END AS verdict
FROM ({_SPLIT_LINES})
"""

DELIVERED_PAIRS = (
    f"SELECT line_id, {_TYPED} FROM ({VALIDATED_PAIR_LINES}) WHERE verdict = 'good'"
)

FIRST_PAIRS = (
    f"SELECT * EXCLUDE (line_id) FROM ({DELIVERED_PAIRS}) ORDER BY line_id LIMIT 10"
)

LINES_WITHOUT_HEADERS = (
    "SELECT file_name, line FROM pair_lines WHERE NOT contains(line, 'id_1')"
)

LINE_PREVIEW = """
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY line_id)::int AS place, file_name, line
FROM (SELECT *, unnest(['raw', 'without_headers']) AS stage FROM pair_lines WHERE line IS NOT NULL)
WHERE stage = 'raw' OR NOT contains(line, 'id_1') QUALIFY place <= 10
"""

INFERRED_TYPES = f"""
WITH names AS (SELECT unnest(range(1, 13))::int AS position, unnest({PAIR_FORMAT.names}) AS field),
cells AS (
    SELECT unnest(range(1, 13)) AS position, unnest(cells) AS cell
    FROM ({_SPLIT_LINES}) WHERE NOT contains(line, 'id_1') AND len(cells) = 12
)
SELECT names.position, field,
       CASE WHEN bool_and({matches_type_sql("cell", "int")}) THEN 'int'
            WHEN bool_and({matches_type_sql("cell", "bigint")}) THEN 'bigint'
            WHEN bool_and({matches_type_sql("cell", "double")}) THEN 'double'
            WHEN bool_and({matches_type_sql("cell", "boolean")}) THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(cells.position) - count(cell) AS null_values
FROM names LEFT JOIN cells ON names.position = cells.position
GROUP BY ALL
"""

MATCH_COUNTS = """
SELECT is_match, count(*) AS pairs, (SELECT count(*) FROM record_pairs) AS total,
       row_number() OVER (ORDER BY count(*) DESC, is_match)::int AS place
FROM record_pairs GROUP BY is_match
"""

PROFILE = " UNION ALL ".join(f"""
    SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS metric, '{name}' AS field,
           unnest([count(x)::double, avg(x), stddev_samp(x), min(x), max(x)]) AS value
    FROM (SELECT {name}::double AS x FROM record_pairs) WHERE isfinite(x)
    """ for name in NUMERIC_FIELDS)

WIDE_PROFILE = f"""
SELECT metric, {", ".join(f"max(value) FILTER (field = '{name}') AS {name}" for name in NUMERIC_FIELDS)}
FROM ({PROFILE}) GROUP BY metric
"""

FIELD_SEPARATION = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, count(x) FILTER (is_match) AS match_values,
           count(x) FILTER (NOT is_match) AS non_match_values, avg(x) FILTER (is_match) AS match_mean,
           avg(x) FILTER (NOT is_match) AS non_match_mean, match_mean - non_match_mean AS gap
    FROM (SELECT {name}::double AS x, is_match FROM record_pairs) WHERE isfinite(x)
    """ for name in COMPARISON_FIELDS)

SCORES = f"SELECT id_1, id_2, {SCORE} AS score, score >= 4 AS above, is_match FROM record_pairs"


def _crosstab_sql(pairs_relation: str) -> str:
    return f"""
    SELECT threshold, score >= threshold AS above, nullif(count(*) FILTER (is_match), 0) AS matches,
           nullif(count(*) FILTER (NOT is_match), 0) AS non_matches
    FROM (SELECT {SCORE} AS score, is_match, unnest([4, 2])::double AS threshold FROM {pairs_relation})
    GROUP BY ALL
    """


STORED_CROSSTAB = _crosstab_sql("record_pairs")
DELIVERED_CROSSTAB = _crosstab_sql(f"({DELIVERED_PAIRS})")

THRESHOLD_SWEEP = f"""
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (
    SELECT threshold,
           count(*) FILTER (score >= threshold AND is_match) AS tp,
           count(*) FILTER (score >= threshold AND NOT is_match) AS fp,
           count(*) FILTER (score < threshold AND is_match) AS fn,
           count(*) FILTER (score < threshold AND NOT is_match) AS tn
    FROM (SELECT range / 4 AS threshold FROM range(21)) LEFT JOIN ({SCORES}) ON true
    GROUP BY threshold
)
"""

MERGED_PAIRS = f"""
WITH latest AS (
    SELECT * EXCLUDE (line_id) FROM ({DELIVERED_PAIRS})
    QUALIFY row_number() OVER (PARTITION BY id_1, id_2 ORDER BY line_id DESC) = 1
)
SELECT *, 'kept' AS action FROM record_pairs ANTI JOIN latest USING (id_1, id_2)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN record_pairs USING (id_1, id_2)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN record_pairs USING (id_1, id_2)
"""


def _connected_components_sql(link_condition: str) -> str:
    return f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT unnest([id_1, id_2]) AS one, unnest([id_2, id_1]) AS other FROM ({SCORES}) WHERE {link_condition}
    ),
    reachable(record_id, reached) AS (
        SELECT id, id FROM (SELECT DISTINCT unnest([id_1, id_2]) AS id FROM record_pairs)
        UNION
        SELECT record_id, other FROM reachable JOIN links ON reached = one
    )
    SELECT record_id, min(reached) AS entity_id, count(*) AS entity_size FROM reachable GROUP BY record_id
    """


ENTITIES = _connected_components_sql("above")

ENTITY_REVIEW = f"""
WITH records AS MATERIALIZED (
    SELECT linked.*, truth.entity_id AS person
    FROM ({ENTITIES}) linked JOIN ({_connected_components_sql("is_match")}) truth USING (record_id)
)
SELECT one.entity_id, one.entity_size, count(DISTINCT person) AS persons,
       count(*) FILTER (one.entity_id = other.entity_id AND one.record_id < other.record_id) AS correct_pairs,
       one.entity_size * (one.entity_size - 1) // 2 - correct_pairs AS wrong_pairs,
       count(*) FILTER (one.entity_id <> other.entity_id) AS missed_pairs
FROM records one JOIN records other USING (person) GROUP BY 1, 2
"""
