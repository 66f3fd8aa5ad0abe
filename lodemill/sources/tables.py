"""Parquet table I/O. Writers never overwrite data and fail if the path already exists."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lodemill.plans.concurrency import map_concurrently

Tables = dict[str, DataFrame]

_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}{_SUFFIX}"


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files, based on its suffix."""
    return path.rstrip("/").endswith(_SUFFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], output_dir: str) -> Tables:
    """Write the tables concurrently to ``output_dir/<name>`` and return DataFrames that read from them."""
    spark = next(iter(tables.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written, strict=True))
