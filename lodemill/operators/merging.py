"""Upsert delivered files into a stored table, processing each file exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill.errors import FileChangedError
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize, scratch_scope
from lodemill.sources.records import LineFormat, bad_lines
from lodemill.sources.versions import Versions

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

SNAPSHOT_INTERVAL = 16

_FILES_SCHEMA = "file_name string, digest decimal(38, 0)"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per key. Partial aggregation reduces data before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), sequence_col).alias("latest"))
        .select(*keys, "latest.*")
    )


def replace_rows(
    stored: DataFrame, delivered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge by replacing all stored rows for a key with the delivered row."""
    existing_keys = stored.select(*keys).distinct().withColumn("action", F.lit(UPDATED))
    return delivered.join(existing_keys, list(keys), "left").fillna(
        INSERTED, ["action"]
    )


def merge_by_sum(
    stored: DataFrame, delivered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge by adding each delivered row's values to the stored values for its key."""
    sums = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    action = F.when(F.bool_or("is_stored"), UPDATED).otherwise(INSERTED)
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        delivered, allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(*sums, action.alias("action"))


def _find_new_files(lines: DataFrame, ingested_files: DataFrame) -> DataFrame:
    """Return the name and digest (sum of line hashes) of each file in ``lines`` that has not been ingested yet."""
    files = lines.groupBy("file_name").agg(
        F.sum(F.xxhash64("line").cast("decimal(28, 0)")).alias("digest")
    )
    files = materialize(
        files.join(
            ingested_files.withColumnRenamed("digest", "known"), "file_name", "left"
        )
    )
    if changed := files.filter("digest != known").first():
        raise FileChangedError(
            f"{changed.file_name} was merged before, with other lines than it has now"
        )
    return files.filter("known IS NULL").drop("known")


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table into which delivered files are upserted.

    ``per_key`` reduces a delivery's records to one row per key, and ``rule`` merges those with the matching stored
    rows. A merge writes only the rows that it changes. The stored rows are scanned but not rewritten,
    except for a new snapshot every ``snapshot_every`` merges, which keeps reads cheap.

    Each version commits its changes atomically with the name and digest of every file ingested so far. A rerun after
    an interruption therefore either repeats the whole merge or is a no-op. File names should be full paths, as
    deliveries often reuse a name in a new directory.
    """

    versions: Versions
    line_format: LineFormat
    keys: Sequence[str]
    per_key: Callable[[DataFrame], DataFrame]
    rule: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
    snapshot_every: int = SNAPSHOT_INTERVAL

    def create(self, df: DataFrame) -> None:
        """Commit the initial version if the table does not exist."""
        if not self.versions.numbers():
            self.versions.commit(
                0,
                {
                    "snapshot": df,
                    "files": create_local_df(df.sparkSession, [], _FILES_SCHEMA),
                },
            )

    def absorb(self, lines: DataFrame) -> None:
        """Upsert the new files in ``lines``, writing invalid lines to the version's ``quarantine`` table.

        Raises :class:`FileChangedError` and merges nothing if a previously ingested file's contents have changed.
        """
        self.create(self.per_key(self.line_format.parse(lines)).limit(0))
        ingested_files = self.versions.latest("files")
        with scratch_scope(lines.sparkSession):
            new_files = _find_new_files(lines, ingested_files)
            if new_files.isEmpty():
                return
            new_lines = Lookup.measure(new_files, "file_name").join(lines, "left_semi")
            checked_lines = materialize(self.line_format.check(new_lines))
            version = self.versions.numbers()[-1] + 1
            stored = self.rows().drop("action")
            delivered = materialize(
                self.per_key(self.line_format.records(checked_lines)).select(
                    stored.columns
                )
            )
            matched = self._keys_of(delivered).join(stored, "left_semi")
            tables = {
                "changes": self.rule(matched, delivered, self.keys).withColumn(
                    "version", F.lit(version)
                ),
                "files": ingested_files.unionByName(new_files),
                "quarantine": bad_lines(checked_lines),
            }
            if version % self.snapshot_every == 0:
                tables["snapshot"] = stored
            self.versions.commit(version, tables)

    def rows(self) -> DataFrame:
        """Return the current rows, each with the ``action`` that the latest merge applied to it."""
        latest_version = max(self.versions.numbers())
        snapshot_version = latest_version - latest_version % self.snapshot_every
        snapshot = self.versions.read("snapshot", [snapshot_version]).withColumn(
            "action", F.lit(KEPT)
        )
        change_versions = range(max(snapshot_version, 1), latest_version + 1)
        if not change_versions:
            return snapshot
        changes = self.versions.read("changes", change_versions)
        latest = (
            get_latest_per_key(changes, self.keys, "version")
            if len(change_versions) > 1
            else changes
        )
        upserts = latest.withColumn(
            "action",
            F.when(F.col("version") == latest_version, F.col("action")).otherwise(KEPT),
        )
        return (
            self._keys_of(changes)
            .join(snapshot, "left_anti")
            .unionByName(upserts.drop("version"))
        )

    def _keys_of(self, df: DataFrame) -> Lookup:
        return Lookup.measure(df.select(*self.keys), *self.keys)
