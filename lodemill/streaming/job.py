"""Base class for streaming jobs, with exactly-once batch commits and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lodemill.plans.layout import ensure_parallelism
from lodemill.plans.local import create_local_df
from lodemill.plans.storage import materialize, scratch_scope
from lodemill.sources.lines import LINES_SCHEMA, read_lines
from lodemill.sources.records import LineFormat, bad_lines
from lodemill.sources.tables import Tables, is_table
from lodemill.sources.versions import Versions
from lodemill.streaming.inputs import Inbox, get_batch_paths

BatchTables = Callable[[DataFrame, int], Tables]

_POLL_SECONDS = 1
_LINE_IDS_PER_BATCH = 10**12


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that reads files from ``inbox`` and stores its checkpoints and results under ``output``."""

    spark: SparkSession
    inbox: Inbox
    output: str

    @abstractmethod
    def start(self) -> list[StreamingQuery]:
        """Start or resume the job's queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job is running."""

    def run(self) -> DataFrame:
        """Run until all queries terminate and return the result. If one fails, stop the others and raise its error."""
        queries = self.start()
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    @property
    def batches(self) -> Versions:
        """The store of committed batch outputs, versioned by batch ID."""
        return Versions(self.spark, f"{self.output}/batches")

    def _latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest version of a table that each batch writes in full. It is empty before the first commit."""
        return (
            self.batches.latest(table)
            if 0 in self.batches
            else create_local_df(self.spark, [], schema)
        )

    def _commit_each_batch(
        self, stream: DataFrame, build_tables: BatchTables, mode: str = "append"
    ) -> StreamingQuery:
        """Commit ``build_tables(batch_df, batch_id)`` for each micro-batch, skipping replays of committed batches."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in self.batches:
                # Consume the replayed batch anyway: a stateful query only saves its state when the batch is read.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.spark):
                self.batches.commit(batch_id, build_tables(batch_df, batch_id))

        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(commit_batch), "batches"
        )

    def _commit_each_delivery(
        self, line_format: LineFormat, build_tables: BatchTables
    ) -> StreamingQuery:
        """Parse each micro-batch once and commit its output tables along with a ``quarantine`` table of invalid lines.

        Lines from a landing table keep their IDs. Lines from text files are numbered in file order, starting from
        an offset unique to the batch.
        """

        def build_tables_with_quarantine(batch_df: DataFrame, batch_id: int) -> Tables:
            if is_table(self.inbox.path):
                lines = ensure_parallelism(batch_df)
            else:
                line_id = F.col("line_id") + batch_id * _LINE_IDS_PER_BATCH
                lines = read_lines(self.spark, get_batch_paths(batch_df)).withColumn(
                    "line_id", line_id
                )
            validated_df = materialize(line_format.check(lines))
            return {
                **build_tables(line_format.records(validated_df), batch_id),
                "quarantine": bad_lines(validated_df),
            }

        return self._commit_each_batch(
            self.inbox.arrivals(self.spark, LINES_SCHEMA), build_tables_with_quarantine
        )

    def _append(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append the stream to the table ``name``. Spark's file sink keeps its own log of committed files."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.output}/{name}"
        )
        return self._start(writer, name)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        checkpoint_dir = f"{self.output}/progress/{name}"
        return (
            writer.trigger(**self.inbox.trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
