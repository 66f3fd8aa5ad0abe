"""Conversions between Spark DataFrames and model-sized Python values on the driver."""

import functools
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodemill.errors import ModelTooLargeError, NoTrainingRowsError

Query = Callable[[SparkSession, str], DataFrame]

MODEL_ROWS_SETTING = "spark.lodemill.modelRows"
_DEFAULT_MODEL_ROWS = 5_000_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow makes it a local relation that is read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, label: str) -> list[Row]:
    """Collect a model table to the driver. Raise an error instead of truncating if it exceeds the session's limit."""
    limit = int(df.sparkSession.conf.get(MODEL_ROWS_SETTING, str(_DEFAULT_MODEL_ROWS)))
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ModelTooLargeError(
            f"the data has more than {limit:,} {label}; raise {MODEL_ROWS_SETTING} if memory allows"
        )
    return rows


def empty_if_no_training_data(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with ``schema`` when there is no data to fit its model on."""

    def decorator(query: Query) -> Query:
        @functools.wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingRowsError:
                return create_local_df(spark, [], schema)

        return wrapper

    return decorator
