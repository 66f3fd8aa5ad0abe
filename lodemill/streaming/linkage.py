"""Streaming record linkage jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodemill.linkage.pairs import PAIR_FORMAT, links, build_threshold_crosstab
from lodemill.streaming.job import StreamJob


class PairCrosstab(StreamJob):
    """Maintains a crosstab of score thresholds against ground-truth labels over incoming Parquet files of pairs."""

    def start(self) -> list[StreamingQuery]:
        crosstab = build_threshold_crosstab(
            self.inbox.rows(self.spark, PAIR_FORMAT.schema)
        )
        return [
            self._commit_each_batch(
                crosstab, lambda batch_df, _: {"crosstab": batch_df}, "complete"
            )
        ]

    def result(self) -> DataFrame:
        return self._latest(
            "crosstab",
            "threshold double, above boolean, matches bigint, non_matches bigint",
        )


class PairLinks(StreamJob):
    """Deduplicates accepted links from incoming comparison files, emitting each in the first batch that contains it.

    Previously seen links are kept in keyed state, so each batch looks up only its own links. There is no watermark
    because duplicates can arrive arbitrarily late. Each batch also commits its invalid lines as ``quarantine``.
    """

    def start(self) -> list[StreamingQuery]:
        accepted_links = links(PAIR_FORMAT.parse(self.inbox.lines(self.spark)))
        return [
            self._append(accepted_links.distinct(), "links"),
            self._commit_each_delivery(PAIR_FORMAT, lambda *_: {}),
        ]

    def result(self) -> DataFrame:
        return self.spark.read.schema("low_id bigint, high_id bigint").parquet(
            f"{self.output}/links"
        )
