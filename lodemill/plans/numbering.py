"""Scalable ranking, row numbering and id assignment, without moving a whole table to a single partition."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodemill.plans.layout import pin_splits, repartition_by_keys
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize

Order = Sequence[Column | str]

ID_BUCKET = "id_bucket"
# Stable ids are derived from this value, so changing it changes every id.
_ID_BUCKETS = 1 << 16


def top_rows(
    df: DataFrame, order_by: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Only each partition's top rows are shuffled."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``n`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive row numbers from 1, either globally or per group of the ``within`` columns.

    ``order_by`` must have no ties. The sort is range-partitioned, so even a single group is spread over the cluster.
    """
    runs = df.orderBy(*within, *order_by).withColumn("_run", F.spark_partition_id())
    return _assign_row_numbers(
        materialize(_with_position(runs)), [*within, "_run"], output_col, within
    ).drop("_run")


def number_runs(
    scan: DataFrame,
    run_keys: Sequence[str],
    output_col: str,
    restart_by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of a scan from 1 in their existing order, without shuffling or copying them.

    A run is a set of rows with equal ``run_keys``. It must be contiguous within one partition, as a file split is.
    Runs are ordered by key, and numbering restarts for each value of ``restart_by``, a subset of the keys. A first
    pass counts the rows of each run, and only those counts are collected to the driver.
    """
    return _assign_row_numbers(
        _with_position(pin_splits(scan)), run_keys, output_col, restart_by
    )


def _with_position(df: DataFrame) -> DataFrame:
    return df.withColumn("_position", F.monotonically_increasing_id())


def _assign_row_numbers(
    df: DataFrame, run_keys: Sequence[str], output_col: str, restart_by: Sequence[str]
) -> DataFrame:
    run_stats = df.groupBy(*run_keys).agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    runs = run_stats.toArrow().sort_by([(key, "ascending") for key in run_keys])
    runs_pdf = runs.to_pandas()
    cumulative_rows = (runs_pdf.groupby(list(restart_by)) if restart_by else runs_pdf)[
        "_rows"
    ].cumsum()
    offsets = runs.select(run_keys).append_column(
        "_shift", pa.array(cumulative_rows - runs_pdf["_last"])
    )
    joined = Lookup(
        df.sparkSession.createDataFrame(offsets), tuple(run_keys), runs.nbytes
    ).join(df)
    return joined.select(
        *df.drop("_position").columns,
        (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def assign_stable_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Assign unique, non-negative ids that do not depend on row order or partitioning.

    ``keys`` must uniquely identify each row. The ids may have gaps.
    """
    return assign_bucketed_ids(df, keys, id_col).drop(ID_BUCKET)


def assign_bucketed_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Assign the same ids as :func:`assign_stable_ids`, but keep the :data:`ID_BUCKET` partitioning column.

    As long as that column is kept, the rows can be exploded and regrouped without another shuffle.
    """
    bucketed = df.withColumn(ID_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(_ID_BUCKETS)))
    rank = (
        F.row_number().over(Window.partitionBy(ID_BUCKET).orderBy(*keys)).cast("bigint")
    )
    return repartition_by_keys(bucketed, ID_BUCKET).withColumn(
        id_col, (rank - 1) * _ID_BUCKETS + F.col(ID_BUCKET)
    )
