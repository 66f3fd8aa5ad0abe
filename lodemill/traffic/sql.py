"""DuckDB reference queries used to independently verify the Spark traffic results."""

from lodemill.sources.records_sql import matches_type_sql
from lodemill.traffic.connections import CATEGORICAL, CONNECTION_FORMAT, NUMERIC

_CELLS = {
    field: f"nullif(cells[{position}], '')"
    for position, field in enumerate(CONNECTION_FORMAT.fields, 1)
}
_ALL_TYPES_VALID = " AND ".join(
    f"coalesce({matches_type_sql(cell, field.sql_type)}, true)"
    for field, cell in _CELLS.items()
)

VALIDATED_CONNECTION_LINES = f"""
SELECT *, CASE WHEN len(cells) = 42 AND {_ALL_TYPES_VALID} THEN 'good' ELSE 'bad' END AS verdict
FROM (SELECT *, string_split(line, ',') AS cells FROM connection_lines)
"""

INCOMING_CONNECTIONS = f"""
SELECT line_id, {", ".join(f"try_cast({cell} AS {field.sql_type}) AS {field.name}" for field, cell in _CELLS.items())}
FROM ({VALIDATED_CONNECTION_LINES}) WHERE verdict = 'good'
"""

TOP_LABELS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, label NULLS FIRST)::int AS place, label, count(*) AS connections
FROM net_connections GROUP BY label QUALIFY place <= 10
"""

_FEATURE_LISTS = f"[{', '.join(NUMERIC)}]::double[] AS numbers, [{', '.join(CATEGORICAL)}] AS categories"
_IS_COMPLETE = "len([x FOR x IN numbers IF isfinite(x)]) + list_count(categories) = 41"
_COMPLETE_CONNECTIONS = f"SELECT * FROM (SELECT conn_id, label, {_FEATURE_LISTS} FROM net_connections) WHERE {_IS_COMPLETE}"

CATEGORY_INDEX = f"""
SELECT field, category,
       (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, category) - 1)::int AS category_index,
       count(*) AS connections
FROM (SELECT unnest({list(CATEGORICAL)}) AS field, unnest(categories) AS category FROM ({_COMPLETE_CONNECTIONS}))
GROUP BY field, category
"""

_ORDERED_LISTS = [
    f"list(category ORDER BY category_index) FILTER (field = '{name}')"
    for name in CATEGORICAL
]
_KNOWN_CATEGORIES = (
    f"SELECT [{', '.join(_ORDERED_LISTS)}] AS known FROM ({CATEGORY_INDEX})"
)

_INDICATORS = {
    name: f"[(category = categories[{position}])::double FOR category IN array_pop_back(known[{position}])]"
    for position, name in enumerate(CATEGORICAL, 1)
}
_UNSCALED = f"flatten([numbers, {', '.join(_INDICATORS.values())}])"

ONE_HOT = f"""
SELECT conn_id, {", ".join(f"{indicators} AS {name}_vec" for name, indicators in _INDICATORS.items())}
FROM ({_COMPLETE_CONNECTIONS}), ({_KNOWN_CATEGORIES})
"""

FEATURE_SCALES = f"""
WITH names AS (
    SELECT unnest(range(38)) AS slot, unnest({list(NUMERIC)}) AS field, NULL::varchar AS category
    UNION ALL
    SELECT 37 + row_number() OVER (ORDER BY list_position({list(CATEGORICAL)}, field), category_index), field, category
    FROM (SELECT * FROM ({CATEGORY_INDEX}) QUALIFY category_index < max(category_index) OVER (PARTITION BY field))
),
entries AS (
    SELECT unnest(range(len(vector))) AS slot, unnest(vector) AS x
    FROM (SELECT {_UNSCALED} AS vector FROM ({_COMPLETE_CONNECTIONS}), ({_KNOWN_CATEGORIES}))
)
SELECT slot::int AS slot, field, category, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS stddev
FROM entries JOIN names USING (slot) GROUP BY ALL
"""

_MODEL = f"({_KNOWN_CATEGORIES}), (SELECT list(stddev ORDER BY slot) AS scales FROM ({FEATURE_SCALES}))"
_SCALED = (
    f"[coalesce(x / nullif(scales[position], 0), 0) FOR x, position IN {_UNSCALED}]"
)

LABELLED_VECTORS = f"SELECT conn_id, label, {_SCALED} AS features FROM ({_COMPLETE_CONNECTIONS}), {_MODEL}"

SCALED_FEATURES = f"SELECT conn_id, features FROM ({LABELLED_VECTORS})"

ENCODED_INCOMING_CONNECTIONS = f"""
SELECT line_id, status, CASE WHEN status = 'ok' THEN {_SCALED} END AS features
FROM (
    SELECT *, CASE WHEN NOT ({_IS_COMPLETE}) THEN 'incomplete'
                   WHEN list_contains(known[1], categories[1]) AND list_contains(known[2], categories[2])
                        AND list_contains(known[3], categories[3]) THEN 'ok'
                   ELSE 'unseen_category' END AS status
    FROM (SELECT line_id, {_FEATURE_LISTS} FROM ({INCOMING_CONNECTIONS})), {_MODEL}
)
"""

NEAREST_LABELS = f"""
WITH points AS MATERIALIZED ({LABELLED_VECTORS}),
centres AS (
    SELECT label AS nearest_label, list(mean ORDER BY slot) AS centre
    FROM (
        SELECT label, slot, avg(x) AS mean
        FROM (SELECT label, unnest(range(len(features))) AS slot, unnest(features) AS x FROM points)
        WHERE label IS NOT NULL GROUP BY ALL
    )
    GROUP BY label
)
SELECT conn_id, label, nearest_label, list_distance(features, centre) AS distance FROM points, centres
QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY distance, nearest_label) = 1
"""


def _drift_sql(field: str) -> str:
    is_valid, window_spec, distance, is_unseen = (
        "x IS NOT NULL",
        "PARTITION BY x",
        "sum(gap) / 2",
        "old = 0",
    )
    if field in NUMERIC:
        is_valid, window_spec, distance = (
            "isfinite(x::double)",
            "ORDER BY x",
            "max(gap)",
        )
        is_unseen = "coalesce(x NOT BETWEEN min(x) FILTER (old > 0) OVER () AND max(x) FILTER (old > 0) OVER (), true)"
    proportions = [
        f"sum({side}) OVER ({window_spec}) / nullif(sum({side}) OVER (), 0)"
        for side in ("old", "new")
    ]
    return f"""
    SELECT '{field}' AS field, coalesce(sum(old), 0)::bigint AS stored_values,
           coalesce(sum(new), 0)::bigint AS delivered_values, {distance} AS distance,
           coalesce(sum(new) FILTER (unseen), 0)::bigint AS unseen_values
    FROM (
        SELECT *, abs({" - ".join(proportions)}) AS gap, {is_unseen} AS unseen
        FROM (
            SELECT {field} AS x, count(conn_id) AS old, count(line_id) AS new FROM sides WHERE {is_valid} GROUP BY x
        )
    )
    """


FEATURE_DRIFT = f"""
WITH sides AS MATERIALIZED (SELECT * FROM net_connections UNION ALL BY NAME {INCOMING_CONNECTIONS})
{" UNION ALL ".join(map(_drift_sql, (*NUMERIC, *CATEGORICAL)))}
"""
