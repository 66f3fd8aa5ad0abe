"""Readers for well-formed CSV files with any schema. Use ``LineFormat`` for input that may have malformed lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.sources.records import Field


def read_with_header(
    spark: SparkSession, path: str, null_value: str = "?", schema: str | None = None
) -> DataFrame:
    """Read CSV files with a header row. If ``schema`` is omitted, it is inferred in an extra pass."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        nullValue=null_value,
        inferSchema=schema is None,
    )


def read_by_position(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read headerless CSV files, inferring types and naming columns by position. Empty files produce no rows."""
    df = spark.read.csv(path, inferSchema=True)
    return (df if df.columns else df.selectExpr(*["string(NULL)"] * len(columns))).toDF(
        *columns
    )


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select ``fields`` by name and cast them. A missing required value or an invalid cast fails the job."""

    def cast_field(field: Field) -> Column:
        source = F.col(field.name)
        value = source.try_cast(field.column_type)
        is_invalid = value.isNull() & (source.isNotNull() | F.lit(field.required))
        error_message = F.format_string(
            f"{field.name} needs a value of type {field.column_type}, not %s", source
        )
        return (
            F.when(is_invalid, F.raise_error(error_message))
            .otherwise(value)
            .alias(field.name)
        )

    return df.select(*[cast_field(field) for field in fields])
