"""DuckDB reference query for independently verifying the Spark delivery quality report."""

from lodemill.linkage.sql import VALIDATED_PAIR_LINES
from lodemill.music.sql import (
    VALIDATED_ALIAS_LINES,
    VALIDATED_ARTIST_LINES,
    VALIDATED_PLAY_LINES,
)
from lodemill.traffic.sql import VALIDATED_CONNECTION_LINES

STATUS_COUNTS_PER_FILE = f"""
SELECT source, file_name, count(*) AS total_lines, count(*) FILTER (verdict = 'good') AS good_lines,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines, count(*) FILTER (verdict = 'bad') AS bad_lines
FROM (
    SELECT 'pair_lines' AS source, file_name, verdict FROM ({VALIDATED_PAIR_LINES})
    UNION ALL SELECT 'play_lines', file_name, verdict FROM ({VALIDATED_PLAY_LINES})
    UNION ALL SELECT 'artist_lines', file_name, verdict FROM ({VALIDATED_ARTIST_LINES})
    UNION ALL SELECT 'alias_lines', file_name, verdict FROM ({VALIDATED_ALIAS_LINES})
    UNION ALL SELECT 'connection_lines', file_name, verdict FROM ({VALIDATED_CONNECTION_LINES})
)
GROUP BY ALL
"""
