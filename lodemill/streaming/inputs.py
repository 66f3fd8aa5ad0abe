"""File sources for Structured Streaming."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lodemill.sources import filesystem
from lodemill.sources.lines import LINES_SCHEMA
from lodemill.sources.tables import is_table

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# By default Spark ignores files over a week older than the newest, which can skip moved or backfilled files.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Inbox:
    """A streaming file source with its trigger and rate limit. Files must be fully written when they appear.

    Without an ``interval`` such as ``'1 minute'``, the job processes all available files in as many micro-batches
    as needed, then stops. Files are processed regardless of modification time.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = 10_000

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream rows from incoming Parquet files."""
        return self._reader(spark).schema(schema).parquet(self._watched_path(spark))

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream lines from incoming text files or a ``.parquet`` landing table.

        Lines from text files cannot be numbered in a stream, so their ``line_id`` is null. See :meth:`arrivals`.
        """
        if is_table(self.path):
            return self.rows(spark, LINES_SCHEMA)
        text_df = self._reader(spark).text(self._watched_path(spark))
        return text_df.selectExpr(
            "bigint(NULL) AS line_id", "_metadata.file_name", "value AS line"
        )

    def arrivals(self, spark: SparkSession, landed_schema: str) -> DataFrame:
        """Stream rows from a ``.parquet`` landing table, or each raw file's ``path`` for its micro-batch to read."""
        if is_table(self.path):
            return self.rows(spark, landed_schema)
        reader = self._reader(spark).format("binaryFile").schema(_FILE_SCHEMA)
        return reader.load(self._watched_path(spark)).select("path")

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )

    def _watched_path(self, spark: SparkSession) -> str:
        """Return the source path. Spark requires a directory or glob, so a single file becomes an exact-match glob."""
        parent_dir, separator, name = self.path.rpartition("/")
        return (
            f"{parent_dir}{separator}{{{name}}}"
            if filesystem.is_file(spark, self.path)
            else self.path
        )


def get_batch_paths(batch_df: DataFrame) -> list[str]:
    """Collect a micro-batch's raw file paths (at most ``files_per_batch``), escaping glob metacharacters."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch_df.collect()]
