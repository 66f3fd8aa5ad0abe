"""Helpers for controlling partitioning and avoiding repeated evaluation of expressions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(scan: DataFrame, at_most: int | None = None) -> DataFrame:
    """Repartition a scan to one partition per core, capped at ``at_most``, unless it already has at least that many."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, at_most or cores)
    return (
        scan.repartition(target_partitions)
        if scan.rdd.getNumPartitions() < target_partitions
        else scan
    )


def limit_partition_rows(scan: DataFrame, max_rows: int) -> DataFrame:
    """Limit partitions to roughly ``max_rows`` rows. The scan is shuffled only if a partition exceeds the limit.

    Spark splits files by compressed size, which is a poor predictor of the number of rows in memory.
    """
    partition_sizes = scan.groupBy(F.spark_partition_id()).count()
    total_rows, largest_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or largest_size <= max_rows:
        return scan
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores * math.ceil(total_rows / max_rows / cores))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, using the larger of the core and shuffle partition counts regardless of data size.

    The rows can then be exploded and regrouped by those keys any number of times without another shuffle.
    """
    spark = df.sparkSession
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)), *keys
    )


def pin_splits(scan: DataFrame) -> DataFrame:
    """Pin a scan's files and splits, so that each row has the same partition and position in every later pass.

    Otherwise Spark recomputes the splits for every action, based on the cores and settings at that time.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression, but the filter stays
    above a generator, even one that yields exactly one row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
