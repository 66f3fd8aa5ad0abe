"""DuckDB batch queries that define the expected result of each stream after all input is processed."""

from lodemill.linkage.sql import DELIVERED_PAIRS, SCORE, STORED_CROSSTAB
from lodemill.music.sql import CANONICAL_INCOMING_PLAYS
from lodemill.wiki.sql import WITH_TEXT_STAGES

CROSSTAB = STORED_CROSSTAB

LINKS = f"""
SELECT DISTINCT least(id_1, id_2) AS low_id, greatest(id_1, id_2) AS high_id
FROM ({DELIVERED_PAIRS}) WHERE id_1 <> id_2 AND {SCORE} >= 4
"""

ARTIST_TOTALS = f"""
SELECT artist_id, count(*) AS play_rows, sum(play_count)::bigint AS total_plays
FROM ({CANONICAL_INCOMING_PLAYS}) GROUP BY artist_id
"""

HOURLY_LABELS = """
SELECT captured_at::date AS capture_day, hour(captured_at)::int AS capture_hour, label, count(*) AS connections
FROM net_connections WHERE captured_at IS NOT NULL GROUP BY ALL
"""

TERM_COUNTS = f"{WITH_TEXT_STAGES} SELECT * FROM term_counts"
