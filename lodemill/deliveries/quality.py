"""Pre-ingestion data quality report for delivered files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill.cover.plots import PLOT_FORMAT
from lodemill.linkage.pairs import PAIR_FORMAT
from lodemill.music.formats import ALIAS_FORMAT, ARTIST_FORMAT, PLAY_FORMAT
from lodemill.sources.records import count_lines_by_verdict
from lodemill.traffic.connections import CONNECTION_FORMAT

FORMATS = {
    "pair_lines": PAIR_FORMAT,
    "play_lines": PLAY_FORMAT,
    "artist_lines": ARTIST_FORMAT,
    "alias_lines": ALIAS_FORMAT,
    "connection_lines": CONNECTION_FORMAT,
    "plot_lines": PLOT_FORMAT,
}


def build_quality_report(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count good, skipped and bad lines per ``source`` and file. Each source must be a key of :data:`FORMATS`."""
    reports = [
        count_lines_by_verdict(FORMATS[source].check(lines)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, lines in lines_by_source.items()
    ]
    return reduce(DataFrame.unionByName, reports)
