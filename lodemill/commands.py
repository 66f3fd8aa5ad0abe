"""CLI handlers for commands other than the five batch jobs. Each takes paths and returns the tables to display."""

import inspect

from pyspark.sql import SparkSession

from lodemill.cover import plots
from lodemill.cover import queries as cover_queries
from lodemill.cover.models import classify_unlabelled
from lodemill.deliveries import queries as delivery_queries
from lodemill.deliveries.quality import FORMATS
from lodemill.linkage import queries as linkage_queries
from lodemill.linkage.pairs import pair_table
from lodemill.music import listening
from lodemill.music import queries as music_queries
from lodemill.music.catalogue import Aliases
from lodemill.operators.trees import Classifier
from lodemill.plans.local import Query
from lodemill.plans.storage import OUTPUT_SETTING
from lodemill.sources.lines import read_lines
from lodemill.sources.tables import Tables, write_tables
from lodemill.sources.versions import Versions
from lodemill.streaming import queries as streaming_queries
from lodemill.streaming.inputs import Inbox
from lodemill.streaming.linkage import PairCrosstab, PairLinks
from lodemill.streaming.totals import HourlyLabelCounts, PlayTotals, TermCounts
from lodemill.streaming.traffic import ConnectionAlerts, StreamingCentres
from lodemill.traffic import queries as traffic_queries
from lodemill.wiki import queries as wiki_queries
from lodemill.wiki.job import load_term_extractor

_QUERY_MODULES = (
    linkage_queries,
    music_queries,
    cover_queries,
    traffic_queries,
    wiki_queries,
    delivery_queries,
    streaming_queries,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> Tables:
    """Run a named query against a directory of Parquet tables.

    If ``output`` is set, the result is written to ``output/result``, alongside any tables and models the query saves.
    """
    spark.conf.set(OUTPUT_SETTING, output or "")
    try:
        tables = {"result": discover_queries()[name](spark, data_dir)}
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    return write_tables(tables, output) if output else tables


def ingest(
    spark: SparkSession, kind: str, source: str, output: str, strict: bool = False
) -> Tables:
    """Load raw text files into a typed table and quarantine malformed lines."""
    return {kind: FORMATS[kind].ingest(read_lines(spark, source), output, strict)}


def classify(spark: SparkSession, model: str, source: str, output: str) -> Tables:
    """Predict the cover type of unlabelled plots in a CSV using a saved tree model."""
    plots_df = plots.load(spark, source, f"{output}/plots")
    return write_tables(
        {"predictions": classify_unlabelled(Classifier.load(model), plots_df)}, output
    )


def merge_pairs(
    spark: SparkSession, source: str, table: str, initial: str | None = None
) -> Tables:
    """Merge comparison files into a pair table, optionally initialized from the pairs at ``initial``."""
    target_table = pair_table(Versions(spark, table))
    if initial:
        target_table.create(spark.read.parquet(initial))
    target_table.absorb(read_lines(spark, source, whole_names=True))
    return {"pairs": target_table.rows()}


def merge_plays(
    spark: SparkSession,
    source: str,
    aliases: str,
    table: str,
    initial: str | None = None,
) -> Tables:
    """Merge play files into a totals table, optionally initialized from the plays at ``initial``."""
    alias_table = Aliases.read(spark, aliases)
    target_table = listening.totals_table(Versions(spark, table), alias_table)
    if initial:
        target_table.create(
            listening.pair_totals(alias_table.apply(spark.read.parquet(initial)))
        )
    target_table.absorb(read_lines(spark, source, whole_names=True))
    return {"totals": target_table.rows()}


def watch_pair_crosstab(spark: SparkSession, inbox: Inbox, output: str) -> Tables:
    """Stream Parquet pair files and update the crosstab of score thresholds against ground truth."""
    return {"crosstab": PairCrosstab(spark, inbox, output).run()}


def watch_pair_links(spark: SparkSession, inbox: Inbox, output: str) -> Tables:
    """Stream comparison files and emit deduplicated accepted links."""
    return {"links": PairLinks(spark, inbox, output).run()}


def watch_plays(spark: SparkSession, inbox: Inbox, output: str, aliases: str) -> Tables:
    """Stream play files and update per-artist totals."""
    return {
        "totals": PlayTotals(spark, inbox, output, Aliases.read(spark, aliases)).run()
    }


def watch_labels(spark: SparkSession, inbox: Inbox, output: str) -> Tables:
    """Stream Parquet connection files and count connections per label and hour."""
    return {"counts": HourlyLabelCounts(spark, inbox, output).run()}


def watch_alerts(
    spark: SparkSession, inbox: Inbox, output: str, history: str
) -> Tables:
    """Stream connections and alert on anomalies, using the ``history`` table as the baseline."""
    return {
        "scored": ConnectionAlerts(
            spark, inbox, output, spark.read.parquet(history)
        ).run()
    }


def watch_centres(
    spark: SparkSession, inbox: Inbox, output: str, history: str
) -> Tables:
    """Stream connections and incrementally update the cluster centres fitted on the ``history`` table."""
    return {
        "centres": StreamingCentres(
            spark, inbox, output, spark.read.parquet(history)
        ).run()
    }


def watch_terms(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    stop_words: str,
    dictionary: str | None = None,
) -> Tables:
    """Stream XML dump files and update term frequencies and IDF."""
    return {
        "terms": TermCounts(
            spark, inbox, output, load_term_extractor(spark, stop_words, dictionary)
        ).run()
    }
