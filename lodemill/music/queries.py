"""Music queries over a data directory containing ``plays``, ``play_lines``, ``artist_lines`` and ``alias_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.music import job
from lodemill.music.catalogue import Aliases, get_latest_aliases
from lodemill.music.formats import ALIAS_FORMAT, ARTIST_FORMAT, PLAY_FORMAT
from lodemill.plans.concurrency import run_concurrently
from lodemill.plans.storage import get_output_path
from lodemill.sources.lines import read_lines
from lodemill.sources.tables import read_table, table_path, write_table
from lodemill.sources.versions import Versions


def _lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, table))


def _read_aliases(spark: SparkSession, data_dir: str) -> Aliases:
    return Aliases.read(spark, table_path(data_dir, "alias_lines"))


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ARTIST_FORMAT.parse(_lines(spark, data_dir, "artist_lines"))


def _read_stored_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored plays and apply aliases."""
    return _read_aliases(spark, data_dir).apply(read_table(spark, data_dir, "plays"))


def _read_stored_and_delivered_plays(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored plays and the valid lines of the incoming batch, and apply aliases to both."""
    aliases = _read_aliases(spark, data_dir)
    incoming_plays = PLAY_FORMAT.parse(_lines(spark, data_dir, "play_lines"))
    return aliases.apply(read_table(spark, data_dir, "plays")), aliases.apply(
        incoming_plays
    )


def recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job on the raw input files and return the report for the sample user."""
    names = job.InputNames(
        "play_lines.parquet", "artist_lines.parquet", "alias_lines.parquet"
    )
    return job.run(
        spark, data_dir, get_output_path(spark, "recommender_job"), names=names
    )["user_report"]


def plays_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming play counts into a typed table and quarantine bad lines."""
    lines = _lines(spark, data_dir, "play_lines")
    return PLAY_FORMAT.ingest(lines, get_output_path(spark, "plays_ingest")).drop(
        "file_name"
    )


def artists_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artist catalogue into a table, excluding lines that fail to parse."""
    lines = _lines(spark, data_dir, "artist_lines")
    return ARTIST_FORMAT.ingest(lines, get_output_path(spark, "artists_ingest")).drop(
        "file_name"
    )


def aliases_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alias file into a table with one canonical id per alias id, and quarantine bad lines."""
    output_path = get_output_path(spark, "aliases_ingest")
    records = ALIAS_FORMAT.ingest(
        _lines(spark, data_dir, "alias_lines"), f"{output_path}/lines"
    )
    return write_table(get_latest_aliases(records), f"{output_path}/table")


def plays_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommender's training rows: each play with its canonical and source artist ids."""
    plays = read_table(spark, data_dir, "plays").withColumn(
        "source_artist_id", F.col("artist_id")
    )
    return (
        _read_aliases(spark, data_dir)
        .apply(plays)
        .select("user_id", "source_artist_id", "artist_id", "play_count")
    )


def alias_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alias with its source and canonical names and remapped play row count, for manual review."""
    return _read_aliases(spark, data_dir).review(
        _read_catalogue(spark, data_dir), read_table(spark, data_dir, "plays")
    )


def alias_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every alias to its final id to identify multi-hop chains and cycles."""
    return _read_aliases(spark, data_dir).chain_ends()
