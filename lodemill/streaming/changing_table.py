"""A merge-on-read table that micro-batches update without a full rewrite."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill.plans.local import create_local_df
from lodemill.sources.tables import Tables
from lodemill.sources.versions import Versions

SNAPSHOT_INTERVAL = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as per-batch changes, which ``combine`` merges by key at read time.

    Periodically, a batch also writes a snapshot of the table before its own changes, to limit read amplification.
    """

    batches: Versions
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    snapshot_every: int = SNAPSHOT_INTERVAL

    def upsert(self, batch_id: int, changes: DataFrame) -> Tables:
        """Return the tables that the batch must commit to apply ``changes``."""
        return (
            {"changes": changes, "snapshot": self.read()}
            if self._has_snapshot(batch_id)
            else {"changes": changes}
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        batch_ids = self.batches.numbers()
        if not batch_ids:
            return create_local_df(self.batches.spark, [], self.schema)
        snapshot_id = batch_ids[-1] - batch_ids[-1] % self.snapshot_every
        changes = self.batches.read("changes", batch_ids[snapshot_id:])
        return self.combine(
            changes.unionByName(self.batches.read("snapshot", [snapshot_id]))
            if snapshot_id
            else changes
        )

    def _has_snapshot(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self.snapshot_every == 0


def make_combiner(
    keys: Sequence[str], agg_func: Callable = F.sum
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function that groups by ``keys`` and applies ``agg_func`` to every other column."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name in df.columns if name not in keys]
        )

    return combine
