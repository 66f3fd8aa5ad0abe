"""DuckDB reference queries for independently verifying the Spark music queries."""

from lodemill.sources.records_sql import matches_type_sql


def _integer_check_sql(num_fields: int) -> str:
    return " AND ".join(
        matches_type_sql(f"cells[{position + 1}]", "int")
        for position in range(num_fields)
    )


VALIDATED_PLAY_LINES = f"""
SELECT *, CASE WHEN len(cells) = 3 AND {_integer_check_sql(3)} THEN 'good' ELSE 'bad' END AS verdict
FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS cells FROM play_lines)
"""

VALIDATED_ARTIST_LINES = f"""
SELECT *, CASE WHEN len(cells) > 1 AND {_integer_check_sql(1)} THEN 'good' ELSE 'bad' END AS verdict
FROM (SELECT *, string_split(line, chr(9)) AS cells FROM artist_lines)
"""

VALIDATED_ALIAS_LINES = f"""
SELECT *, CASE WHEN len(cells) = 2 AND cells[1] = '' THEN 'skipped'
               WHEN len(cells) = 2 AND {_integer_check_sql(2)} THEN 'good' ELSE 'bad' END AS verdict
FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS cells FROM alias_lines)
"""

DELIVERED_PLAYS = f"""
SELECT line_id, try_cast(cells[1] AS bigint) AS user_id, try_cast(cells[2] AS bigint) AS artist_id,
       try_cast(cells[3] AS int) AS play_count
FROM ({VALIDATED_PLAY_LINES}) WHERE verdict = 'good'
"""

CATALOGUE = rf"""
SELECT line_id, try_cast(cells[1] AS bigint) AS artist_id,
       regexp_replace(line[strpos(line, chr(9)):], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
FROM ({VALIDATED_ARTIST_LINES}) WHERE verdict = 'good'
"""

SAMPLE_ARTIST_ROWS = f"SELECT artist_id, name FROM ({CATALOGUE}) WHERE artist_id IN (1003929, 1208690, 1003926)"

ALIASES = f"""
SELECT try_cast(cells[1] AS bigint) AS artist_id, arg_max(try_cast(cells[2] AS bigint), line_id) AS canonical_id
FROM ({VALIDATED_ALIAS_LINES}) WHERE verdict = 'good' GROUP BY ALL
"""

ID_RANGES = f"""
SELECT count(*) AS used_lines, (SELECT count(*) FROM play_lines) - count(*) AS bad_lines,
       min(user_id) AS min_user_id, max(user_id) AS max_user_id,
       min(artist_id) AS min_artist_id, max(artist_id) AS max_artist_id
FROM (
    SELECT try_cast(cells[1] AS bigint) AS user_id, try_cast(cells[2] AS bigint) AS artist_id
    FROM (SELECT string_split(line, ' ') AS cells FROM play_lines) WHERE {_integer_check_sql(2)}
)
"""


def _canonical_plays_sql(plays: str) -> str:
    return f"""
    SELECT user_id, artist_id AS source_artist_id, coalesce(canonical_id, artist_id) AS artist_id, play_count
    FROM {plays} LEFT JOIN ({ALIASES}) USING (artist_id)
    """


CANONICAL_PLAYS = _canonical_plays_sql("plays")
CANONICAL_INCOMING_PLAYS = _canonical_plays_sql(f"({DELIVERED_PLAYS})")

NAMED_ALIASES = f"""
WITH lists AS (SELECT artist_id, list(name ORDER BY line_id) AS names FROM ({CATALOGUE}) GROUP BY artist_id)
SELECT a.artist_id, a.canonical_id, coalesce(own.names, []) AS names, coalesce(target.names, []) AS canonical_names,
       (SELECT count(*) FROM plays WHERE plays.artist_id = a.artist_id) AS play_rows
FROM ({ALIASES}) a
LEFT JOIN lists own ON own.artist_id = a.artist_id
LEFT JOIN lists target ON target.artist_id = a.canonical_id
"""

RESOLVED_ALIASES = f"""
WITH RECURSIVE aliases AS ({ALIASES}),
steps AS (SELECT artist_id AS here, canonical_id AS there FROM aliases WHERE artist_id <> canonical_id),
walks(artist_id, here, visited) AS (
    SELECT artist_id, artist_id, [artist_id] FROM aliases
    UNION ALL
    SELECT artist_id, there, list_append(visited, there) FROM walks JOIN steps USING (here)
    WHERE NOT list_contains(visited, there)
)
SELECT artist_id, here AS final_id, (len(visited) - 1)::int AS hops, here IS NULL AS looped
FROM aliases LEFT JOIN (SELECT * FROM walks ANTI JOIN steps USING (here)) USING (artist_id)
"""

NAMED_HISTORIES = f"""
SELECT DISTINCT user_id, line_id, artist_id, name FROM ({CANONICAL_PLAYS}) JOIN ({CATALOGUE}) USING (artist_id)
"""

POPULARITY = f"""
SELECT artist_id, name, listeners, play_rows, total_plays,
       row_number() OVER (ORDER BY listeners DESC, artist_id) AS place
FROM (
    SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS play_rows,
           sum(play_count)::bigint AS total_plays
    FROM ({CANONICAL_PLAYS}) GROUP BY artist_id
)
LEFT JOIN (SELECT artist_id, arg_max(name, line_id) AS name FROM ({CATALOGUE}) GROUP BY artist_id) USING (artist_id)
"""

MERGED_TOTALS = f"""
SELECT user_id, artist_id, (coalesce(stored, 0) + coalesce(delivered, 0))::bigint AS total_plays,
       CASE WHEN delivered IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT user_id, artist_id, sum(play_count) AS stored FROM ({CANONICAL_PLAYS}) GROUP BY ALL)
FULL JOIN (SELECT user_id, artist_id, sum(play_count) AS delivered FROM ({CANONICAL_INCOMING_PLAYS}) GROUP BY ALL)
USING (user_id, artist_id)
"""
