"""Ingest raw play, artist and alias files, fit a recommender and build a report for one user."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill import DEFAULT_SEED
from lodemill.music import catalogue, listening, recommender
from lodemill.music.formats import ALIAS_FORMAT, ARTIST_FORMAT, PLAY_FORMAT
from lodemill.operators.factorization import FactorModel
from lodemill.plans.concurrency import run_concurrently
from lodemill.plans.storage import materialize
from lodemill.sources.lines import read_lines
from lodemill.sources.records import bad_lines
from lodemill.sources.tables import Tables, write_tables

# Default user and artist ids for the reports.
SAMPLE_USER = 2093760
SAMPLE_ARTISTS = (1003929, 1208690, 1003926)


@dataclass(frozen=True)
class InputNames:
    """File names of the three inputs, relative to the data directory."""

    plays: str = "user_artist_data.txt"
    artists: str = "artist_data.txt"
    aliases: str = "artist_alias.txt"


def run(
    spark: SparkSession,
    folder: str,
    output: str,
    user_id: int = SAMPLE_USER,
    seed: int = DEFAULT_SEED,
    artist_ids: Sequence[int] = SAMPLE_ARTISTS,
    names: InputNames = InputNames(),
    strict: bool = False,
) -> Tables:
    """Fit a recommender on all plays and build a report for one user.

    Saves the ``model`` under ``output``, and writes and returns these tables:

    - ``plays``, ``artists``, ``aliases``: the typed inputs, each with its bad lines quarantined alongside
    - ``id_ranges``: the minimum and maximum user and artist ids
    - ``artist_lookup``: the catalogue rows for ``artist_ids``
    - ``user_report``: the user's listening history and recommendations, with artist names

    With ``strict``, a bad play or alias line fails the job. Bad catalogue lines never do.
    """
    validated_plays, artists, aliases = run_concurrently(
        spark,
        lambda: PLAY_FORMAT.store(
            read_lines(spark, f"{folder}/{names.plays}"), f"{output}/plays", strict
        ),
        lambda: ARTIST_FORMAT.ingest(
            read_lines(spark, f"{folder}/{names.artists}"), f"{output}/artists"
        ),
        lambda: ALIAS_FORMAT.ingest(
            read_lines(spark, f"{folder}/{names.aliases}"), f"{output}/aliases", strict
        ),
    )
    plays = PLAY_FORMAT.records(validated_plays)
    canonical_plays = catalogue.Aliases.from_records(aliases).apply(plays)
    model = recommender.feedback(canonical_plays).fit(seed=seed, path=f"{output}/model")
    reports = {
        "id_ranges": listening.id_ranges(bad_lines(validated_plays), plays),
        "artist_lookup": catalogue.filter_by_artist_ids(artists, artist_ids),
        "user_report": build_user_report(canonical_plays, artists, model, user_id),
    }
    return {
        "plays": plays,
        "artists": artists,
        "aliases": aliases,
        **write_tables(reports, output),
    }


def build_user_report(
    plays: DataFrame, artists: DataFrame, model: FactorModel, user_id: int
) -> DataFrame:
    """List a user's artists in ``history`` and ``recommended`` sections for comparison."""
    history = (
        plays.filter(F.col("user_id") == user_id)
        .select(F.lit("history").alias("section"), "artist_id")
        .distinct()
    )
    recommended = recommender.best_for_user(model, user_id).withColumn(
        "section", F.lit("recommended")
    )
    combined = materialize(history.unionByName(recommended, allowMissingColumns=True))
    with_names = combined.join(
        catalogue.collect_artist_names(artists, combined), "artist_id"
    )
    return with_names.select("section", "artist_id", "names", "place", "score")
