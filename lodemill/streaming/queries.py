"""Queries that run a streaming job over all available input in a data directory and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from lodemill.music.catalogue import Aliases
from lodemill.plans.local import empty_if_no_training_data
from lodemill.plans.storage import get_output_path
from lodemill.sources.tables import read_table, table_path
from lodemill.streaming.inputs import Inbox
from lodemill.streaming.linkage import PairCrosstab, PairLinks
from lodemill.streaming.totals import HourlyLabelCounts, PlayTotals, TermCounts
from lodemill.streaming.traffic import ConnectionAlerts
from lodemill.wiki.job import load_term_extractor


def _file_source(data_dir: str, table: str) -> Inbox:
    return Inbox(table_path(data_dir, table))


def stream_pair_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored pairs and count matches and non-matches above and below each threshold."""
    return PairCrosstab(
        spark,
        _file_source(data_dir, "record_pairs"),
        get_output_path(spark, "stream_pair_crosstab"),
    ).run()


def stream_pair_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the comparison files and return the distinct accepted links."""
    return PairLinks(
        spark,
        _file_source(data_dir, "pair_lines"),
        get_output_path(spark, "stream_pair_links"),
    ).run()


def stream_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play files and return the totals for each artist."""
    aliases = Aliases.read(spark, table_path(data_dir, "alias_lines"))
    output_path = get_output_path(spark, "stream_play_totals")
    return PlayTotals(
        spark, _file_source(data_dir, "play_lines"), output_path, aliases
    ).run()


def stream_hourly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections by label and capture hour, including late-arriving rows."""
    return HourlyLabelCounts(
        spark,
        _file_source(data_dir, "net_connections"),
        get_output_path(spark, "stream_hourly_labels"),
    ).run()


@empty_if_no_training_data(
    "line_id bigint, status string, distance double, threshold double, alert boolean"
)
def stream_connection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming connections against clusters fitted on historical data and flag anomalies."""
    history = read_table(spark, data_dir, "net_connections")
    output_path = get_output_path(spark, "stream_connection_alerts")
    return (
        ConnectionAlerts(
            spark, _file_source(data_dir, "connection_lines"), output_path, history
        )
        .run()
        .drop("file_name")
    )


def stream_wiki_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wiki dump and return each term's frequencies and IDF."""
    extractor = load_term_extractor(
        spark, table_path(data_dir, "stop_words"), table_path(data_dir, "lemma_forms")
    )
    output_path = get_output_path(spark, "stream_wiki_term_counts")
    return TermCounts(
        spark, _file_source(data_dir, "wiki_dump"), output_path, extractor
    ).run()
