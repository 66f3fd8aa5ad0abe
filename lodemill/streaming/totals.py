"""Running totals of plays, connections and terms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodemill.music.catalogue import Aliases
from lodemill.music.formats import PLAY_FORMAT
from lodemill.music.listening import artist_totals
from lodemill.operators import tfidf
from lodemill.operators.terms import TermExtractor
from lodemill.plans.layout import repartition_by_keys
from lodemill.sources.tables import Tables, is_table
from lodemill.sources.xml_records import RECORD_KEYS, read_xml_records
from lodemill.streaming.changing_table import MergeOnReadTable, make_combiner
from lodemill.streaming.inputs import get_batch_paths
from lodemill.streaming.job import StreamJob
from lodemill.traffic.connections import STORED_SCHEMA
from lodemill.wiki.pages import (
    LANDED_SCHEMA,
    PAGE_TAG,
    extract_landed_pages,
    extract_page_texts,
)

# Sentinel term added to every document, so its document frequency is the total document count and is committed
# with the term counts. Real terms are never empty, so it cannot collide with them.
_DOCUMENT_COUNT_KEY = ""


@dataclass(frozen=True)
class PlayTotals(StreamJob):
    """Maintains row counts and total plays per artist over incoming play files, using preloaded artist aliases."""

    aliases: Aliases

    def start(self) -> list[StreamingQuery]:
        return [self._commit_each_delivery(PLAY_FORMAT, self._changed_artists)]

    def result(self) -> DataFrame:
        return self._totals.read()

    def _changed_artists(self, plays: DataFrame, batch_id: int) -> Tables:
        return self._totals.upsert(batch_id, artist_totals(self.aliases.apply(plays)))

    @property
    def _totals(self) -> MergeOnReadTable:
        schema = "artist_id bigint, play_rows bigint, total_plays bigint"
        return MergeOnReadTable(self.batches, schema, make_combiner(["artist_id"]))


class HourlyLabelCounts(StreamJob):
    """Counts connections by label and capture hour. Rows with a null timestamp are appended to the ``untimed`` table.

    There is no watermark, so late-arriving rows always update their hour. The state is one count per hour and label.
    """

    def start(self) -> list[StreamingQuery]:
        connections = self.inbox.rows(self.spark, STORED_SCHEMA)
        event_time = F.col("captured_at")
        counts = (
            connections.filter(event_time.isNotNull())
            .groupBy(
                event_time.cast("date").alias("capture_day"),
                F.hour(event_time).alias("capture_hour"),
                "label",
            )
            .agg(F.count("*").alias("connections"))
        )
        return [
            self._commit_each_batch(
                counts,
                lambda changes, batch_id: self._counts.upsert(batch_id, changes),
                "update",
            ),
            self._append(connections.filter(event_time.isNull()), "untimed"),
        ]

    def result(self) -> DataFrame:
        return self._counts.read()

    @property
    def _counts(self) -> MergeOnReadTable:
        # Counts increase monotonically, so the maximum for each key is its latest value.
        schema = "capture_day date, capture_hour int, label string, connections bigint"
        return MergeOnReadTable(
            self.batches,
            schema,
            make_combiner(["capture_day", "capture_hour", "label"], F.max),
        )


@dataclass(frozen=True)
class TermCounts(StreamJob):
    """Maintains term counts, document frequencies and IDF over incoming XML dumps or landed pages, each read once."""

    extractor: TermExtractor

    def start(self) -> list[StreamingQuery]:
        return [
            self._commit_each_batch(
                self.inbox.arrivals(self.spark, LANDED_SCHEMA), self._changed_terms
            )
        ]

    def result(self) -> DataFrame:
        counts = self._counts.read()
        is_sentinel = F.col("term") == _DOCUMENT_COUNT_KEY
        num_documents = counts.filter(is_sentinel).agg(F.sum("df")).first()[0] or 0
        return counts.filter(~is_sentinel).withColumn(
            "idf", tfidf.idf(num_documents, F.col("df"))
        )

    def _changed_terms(self, batch_df: DataFrame, batch_id: int) -> Tables:
        sentinel = F.struct(
            F.lit(_DOCUMENT_COUNT_KEY).alias("term"),
            F.lit(0).cast("bigint").alias("tf"),
        )
        bags = self.extractor.term_bags(self._texts(batch_df))
        return self._counts.upsert(
            batch_id,
            tfidf.count_terms(bags.withColumn("bag", F.array_append("bag", sentinel))),
        )

    def _texts(self, batch_df: DataFrame) -> DataFrame:
        if is_table(self.inbox.path):
            return repartition_by_keys(
                extract_page_texts(extract_landed_pages(batch_df)), "record_id"
            )
        return repartition_by_keys(
            extract_page_texts(
                read_xml_records(self.spark, get_batch_paths(batch_df), PAGE_TAG)
            ),
            *RECORD_KEYS
        )

    @property
    def _counts(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.batches,
            "term string, occurrences bigint, df bigint",
            make_combiner(["term"]),
        )
