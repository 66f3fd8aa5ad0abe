"""Boilerplate removal: drop lines that occur in many documents.

A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. A non-empty key that occurs in at least
``min_documents`` documents is *frequent*, and all lines with that key are removed from every document.

A :class:`LineIndex` maintains each key's document frequency incrementally, so a growing corpus is never recounted. The
index is an LSM tree of sorted runs of 128-bit key hashes. For each batch of documents, a sort-merge anti-join against
the runs drops keys that are already frequent, and the rest are written with cumulative counts as a new level-0 run.
Once a level has ``fanout`` runs, they are compacted into one run at the next level, keeping the run count logarithmic.
"""

from __future__ import annotations

import string
import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.llm.documents import pack_rows, document_key, text_or_empty
from lodemill.plans.layout import get_shuffle_partitions
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize, new_scratch_path
from lodemill.sources.tables import write_table
from lodemill.sources.versions import Versions

_RUN_SCHEMA = "hash binary, documents bigint"
_MANIFEST_SCHEMA = "min_documents int, fanout int, buckets int, runs array<struct<level: int, name: string>>, batches array<string>"


@dataclass(frozen=True)
class LineIndex:
    """A snapshot of the index after ingesting ``batches``. ``runs`` holds (level, subfolder) pairs, oldest first.

    Each run is a Parquet table with a fixed number of ``buckets`` sorted by hash, so runs are joined and compacted
    bucket by bucket without a shuffle. Nothing is overwritten: a batch takes effect once its manifest is committed,
    so a failed batch is safe to retry. Runs superseded by compaction are not deleted automatically.
    """

    spark: SparkSession
    folder: str
    min_documents: int
    fanout: int
    buckets: int
    runs: tuple[tuple[int, str], ...] = ()
    batches: tuple[str, ...] = ()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> LineIndex:
        """Load the index in ``folder`` with its stored settings, or create one with the given settings."""
        manifests = Versions(spark, f"{folder}/manifests")
        if 0 not in manifests:
            if min_documents < 1 or fanout < 2:
                raise ValueError(
                    "min_documents must be at least 1, and fanout at least 2"
                )
            return cls(
                spark,
                folder,
                min_documents,
                fanout,
                buckets or get_shuffle_partitions(spark),
            )
        *settings, runs, batches = manifests.latest("manifest").first()
        return cls(spark, folder, *settings, tuple(map(tuple, runs)), tuple(batches))

    def add(self, documents: DataFrame, batch_id: str) -> LineIndex:
        """Ingest ``documents`` and return the updated index. This is a no-op if ``batch_id`` was already ingested."""
        return self.add_hashes(hash_lines(documents), batch_id)

    def add_hashes(self, line_hashes: DataFrame, batch_id: str) -> LineIndex:
        """Like :meth:`add`, but takes the precomputed output of :func:`hash_lines`."""
        if batch_id in self.batches:
            return self
        keys = line_hashes.select(
            F.explode(F.array_distinct("hashes")).alias("hex")
        ).filter("hex IS NOT NULL")
        counts = keys.groupBy(F.unhex("hex").alias("hash")).agg(
            F.count("*").alias("documents")
        )
        existing_runs = [
            self._read(name).withColumnRenamed("documents", "before")
            for _, name in self.runs
        ]
        for run in existing_runs:
            counts = counts.join(
                run.filter(F.col("before") >= self.min_documents), "hash", "left_anti"
            )
        counts = counts.withColumn("total", F.col("documents"))
        for run in existing_runs:
            total = F.greatest("total", F.col("before") + F.col("documents"))
            counts = counts.join(run, "hash", "left").select(
                "hash", "documents", total.alias("total")
            )
        runs = [
            *self.runs,
            (0, self._write(counts.select("hash", F.col("total").alias("documents")))),
        ]
        while len(runs) >= self.fanout and runs[-self.fanout][0] == runs[-1][0]:
            runs[-self.fanout :] = [
                (runs[-1][0] + 1, self._write(self._merge(runs[-self.fanout :])))
            ]
        state = (
            self.min_documents,
            self.fanout,
            self.buckets,
            tuple(runs),
            (*self.batches, batch_id),
        )
        manifest = create_local_df(self.spark, [state], _MANIFEST_SCHEMA)
        Versions(self.spark, f"{self.folder}/manifests").commit(
            len(self.batches), {"manifest": manifest}
        )
        return LineIndex(self.spark, self.folder, *state)

    def settled(self) -> DataFrame:
        """Return the ``hash`` of every key that occurs in at least ``min_documents`` indexed documents."""
        runs = self.spark.read.schema(_RUN_SCHEMA).parquet(
            *[f"{self.folder}/{name}" for _, name in self.runs]
        )
        return runs.filter(F.col("documents") >= self.min_documents).select("hash")

    def clean(
        self, documents: DataFrame, line_hashes: DataFrame | None = None
    ) -> DataFrame:
        """Remove frequent lines and return ``(row, text, n_lines, n_dropped)``, with the input as the ``row`` struct.

        Null or empty text counts as one empty line, and blank lines are always kept. If every line is removed, the text
        becomes empty. Pass ``line_hashes`` to reuse already stored output of :func:`hash_lines`.
        """
        line_hashes = (
            materialize(hash_lines(documents)) if line_hashes is None else line_hashes
        )
        lines = line_hashes.select(
            "document", F.posexplode("hashes").alias("line", "hex")
        ).filter("hex IS NOT NULL")
        frequent_lines = Lookup.build(self.settled(), "hash").join(
            lines.withColumn("hash", F.unhex("hex")), "left_semi"
        )
        dropped_positions = frequent_lines.groupBy("document").agg(
            F.collect_set("line").alias("dropped")
        )
        rows = Lookup.build(dropped_positions, "document").join(
            pack_rows(documents), "left"
        )
        rows = rows.select(
            "row",
            F.explode(F.array(F.split(text_or_empty("row.text"), "\n"))).alias("lines"),
            F.coalesce("dropped", F.array()).alias("dropped"),
        )
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        return rows.select(
            "row",
            F.array_join(
                F.transform(retained_positions, lambda pos: F.col("lines")[pos]), "\n"
            ).alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.size("dropped").cast("bigint").alias("n_dropped"),
        )

    def _merge(self, runs: list[tuple[int, str]]) -> DataFrame:
        """Merge runs and deduplicate by key, keeping the count from the newest run that contains it."""
        tables = [self._read(name) for _, name in runs]
        anti_join = partial(DataFrame.join, on="hash", how="left_anti")
        return reduce(
            DataFrame.union, [reduce(anti_join, tables[i:]) for i in range(len(tables))]
        )

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = (
            counts.repartition(self.buckets, "hash")
            .write.bucketBy(self.buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(name, "parquet", path=f"{self.folder}/{name}")
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _read(self, name: str) -> DataFrame:
        """Read a run through a short-lived external table.

        Spark only gets bucketing metadata from the catalog. Dropping an external table leaves its files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION {{path}}",
            path=f"{self.folder}/{name}",
        )
        try:
            return self.spark.table(table).hint("merge")
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def hash_lines(documents: DataFrame) -> DataFrame:
    """Return ``(document, hashes)`` with the MD5 hex digest of each line's key, or null for an empty key."""
    lines = F.split(
        F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
        "\n",
    )
    keys = F.transform(lines, lambda line: F.btrim(line, F.lit(string.whitespace)))
    hashes = F.transform(keys, lambda key: F.when(key != "", F.md5(key)))
    return documents.select(document_key(), hashes.alias("hashes"))


def drop_frequent_lines(
    documents: DataFrame, min_documents: int = 10, n_batches: int = 4
) -> DataFrame:
    """Index a corpus in batches in scratch storage, then remove its frequent lines with :meth:`~LineIndex.clean`.

    ``n_batches`` only limits how much data is shuffled at a time and does not affect the result.
    """
    spark = documents.sparkSession
    batch_col = F.pmod(F.hash("document"), F.lit(n_batches))
    line_hashes = write_table(
        hash_lines(documents).withColumn("batch", batch_col),
        new_scratch_path(spark, "lines"),
        "batch",
    )
    index = LineIndex.open(spark, new_scratch_path(spark, "line-index"), min_documents)
    for batch_id in range(n_batches):
        index = index.add_hashes(
            line_hashes.filter(F.col("batch") == batch_id), str(batch_id)
        )
    return index.clean(documents, line_hashes)
