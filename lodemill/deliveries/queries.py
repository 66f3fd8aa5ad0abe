"""Data quality queries over the landing tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodemill.deliveries.quality import build_quality_report
from lodemill.sources.lines import read_lines
from lodemill.sources.tables import table_path

LANDING_TABLES = (
    "pair_lines",
    "play_lines",
    "artist_lines",
    "alias_lines",
    "connection_lines",
)


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the good, skipped and bad lines in each delivered file."""
    return build_quality_report(
        {
            table: read_lines(spark, table_path(data_dir, table))
            for table in LANDING_TABLES
        }
    )
