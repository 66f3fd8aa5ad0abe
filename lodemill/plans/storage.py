"""Storage for intermediate results that survives executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lodemill.errors import NoTrainingRowsError
from lodemill.plans.layout import ensure_parallelism
from lodemill.sources.filesystem import TemporaryFolder
from lodemill.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.lodemill.outputDir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, valid until the :func:`scratch_scope` or the application ends."""
    scratch_dir = _scope.get() or TemporaryFolder(spark, get_shared_dir(spark))
    return f"{scratch_dir.path}/{uuid.uuid4().hex}-{label}"


def get_output_path(spark: SparkSession, name: str) -> str:
    """Return the path for a query's tables and models, using a scratch path if no output directory is configured."""
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running applications."""
    scratch_dir = TemporaryFolder(spark, get_shared_dir(spark))
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads from it.

    Unlike caching, this truncates the lineage, needs no unpersist and survives executor loss. Downstream reads
    benefit from column pruning, and the optimizer gets accurate size statistics.
    """
    return write_table(frame, new_scratch_path(frame.sparkSession, "table"))


class RollingCheckpoint:
    """Checkpoints for an iterative algorithm. Each one deletes the previous one, which must not be read again."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = new_scratch_path(spark, "passes")
        self._current: TemporaryFolder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, then delete the previous checkpoint. ``frame`` may depend on that checkpoint."""
        previous, self._current = self._current, TemporaryFolder(
            self._spark, self._parent
        )
        checkpointed_df = write_table(frame, f"{self._current.path}/table")
        if previous:
            previous.remove()
        return checkpointed_df


@contextmanager
def cached_for_fit(
    frame: DataFrame, what: str, rows_per_task: int = 2000
) -> Iterator[DataFrame]:
    """Cache the training data for an iterative fit and unpersist it on exit.

    The data is partitioned across all cores, while avoiding partitions much smaller than ``rows_per_task``. Raises
    :class:`NoTrainingRowsError` if ``frame`` is empty, using ``what`` to describe the missing data.
    """
    with ExitStack() as cleanup:
        cleanup.callback(frame.persist().unpersist)
        max_partitions = math.ceil(frame.count() / rows_per_task)
        if not max_partitions:
            raise NoTrainingRowsError(f"there are no {what}")
        repartitioned_df = ensure_parallelism(frame, at_most=max_partitions)
        if repartitioned_df is frame:
            yield frame.coalesce(min(max_partitions, frame.rdd.getNumPartitions()))
        else:
            cleanup.callback(repartitioned_df.persist().unpersist)
            repartitioned_df.count()
            yield repartitioned_df
