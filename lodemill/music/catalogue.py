"""Artist alias resolution and name lookups.

The catalogue has the columns ``(line_id, artist_id, name)`` and may contain any number of rows per artist.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.music.formats import ALIAS_FORMAT
from lodemill.operators.graphs import resolve_pointers
from lodemill.plans.lookup import Lookup
from lodemill.sources.lines import read_lines


def get_latest_aliases(records: DataFrame) -> DataFrame:
    """Deduplicate parsed alias records by ``artist_id``, keeping the ``canonical_id`` with the highest ``line_id``."""
    return records.groupBy("artist_id").agg(
        F.max_by("canonical_id", "line_id").alias("canonical_id")
    )


@dataclass(frozen=True)
class Aliases:
    """A mapping from misspelt artists' ids to their canonical ids."""

    lookup: Lookup

    @classmethod
    def from_records(cls, records: DataFrame) -> Aliases:
        return cls(Lookup.build(get_latest_aliases(records), "artist_id"))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Aliases:
        """Read aliases from the valid lines at ``path``."""
        return cls.from_records(ALIAS_FORMAT.parse(read_lines(spark, path)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace ``artist_id`` with its canonical id, following only one hop. The result is not deduplicated."""
        resolved = self.lookup.join(df, "left").withColumn(
            "artist_id", F.coalesce("canonical_id", "artist_id")
        )
        return resolved.select(df.columns)

    def chain_ends(self) -> DataFrame:
        """Resolve each alias transitively to its final id and flag cycles."""
        return resolve_pointers(self.lookup.table.toDF("node", "target")).selectExpr(
            "node AS artist_id", "end AS final_id", "int(hops) AS hops", "looped"
        )

    def review(self, catalogue: DataFrame, plays: DataFrame) -> DataFrame:
        """Return each alias with its source and canonical names and the number of play rows it remaps."""
        aliases = self.lookup.table
        artist_ids = aliases.select(
            F.explode(F.array("artist_id", "canonical_id")).alias("artist_id")
        )
        names = Lookup.build(collect_artist_names(catalogue, artist_ids), "artist_id")
        with_names = names.renamed(
            artist_id="canonical_id", names="canonical_names"
        ).join(names.join(aliases))
        remapped_counts = (
            self.lookup.join(plays.select("artist_id"), "left_semi")
            .groupBy("artist_id")
            .count()
        )
        return with_names.join(remapped_counts, "artist_id", "left").selectExpr(
            "artist_id",
            "canonical_id",
            "names",
            "canonical_names",
            "coalesce(count, 0) AS play_rows",
        )


def filter_by_artist_ids(catalogue: DataFrame, artist_ids: Sequence[int]) -> DataFrame:
    """Filter the catalogue to a small list of artist ids."""
    return catalogue.filter(F.col("artist_id").isin(list(artist_ids)))


def get_latest_names(catalogue: DataFrame) -> DataFrame:
    """Return the ``name`` with the highest ``line_id`` for each artist."""
    return catalogue.groupBy("artist_id").agg(F.max_by("name", "line_id").alias("name"))


def collect_artist_names(catalogue: DataFrame, artists: DataFrame) -> DataFrame:
    """Collect ``names`` in line order for each distinct ``artist_id`` in ``artists``. The array may be empty."""
    id_lookup = Lookup.build(artists.select("artist_id").distinct(), "artist_id")
    ordered_names = F.sort_array(F.collect_list(F.struct("line_id", "name")))["name"]
    name_lists = (
        id_lookup.join(catalogue, "left_semi")
        .groupBy("artist_id")
        .agg(ordered_names.alias("names"))
    )
    return id_lookup.table.join(name_lists, "artist_id", "left").withColumn(
        "names", F.coalesce("names", F.array())
    )
