"""Vector arithmetic on array columns."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def dot(left: Column | str, right: Column | str) -> Column:
    """The dot product of two arrays of equal length, in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def norm(vector: Column | str) -> Column:
    """The Euclidean length of an array."""
    return F.sqrt(dot(vector, vector))


def l2_normalize(vector: str) -> Column:
    """The array scaled to length 1. All zeros stay all zeros."""

    # As the last step of the aggregate, the length is computed once and not again for every entry.
    def scaled(squares: Column) -> Column:
        return F.transform(
            vector,
            lambda entry: F.when(squares > 0, entry / F.sqrt(squares)).otherwise(0.0),
        )

    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda squares, entry: squares + entry.cast("double") * entry,
        scaled,
    )


def one_hot(index: Column, length: int, value: Column) -> Column:
    """``length`` zeros with ``value`` at ``index``, counted from 0. An index of ``length`` gives all zeros."""
    zero = F.lit(0.0)
    return F.slice(
        F.concat(
            F.array_repeat(zero, index), F.array(value), F.array_repeat(zero, length)
        ),
        1,
        length,
    )


def to_mllib_vector(points: DataFrame, name: str = "features") -> Column:
    """A column of arrays, or of ``struct<size, slots, values>``, as MLlib vectors of the same name."""
    if not isinstance(points.schema[name].dataType, StructType):
        return array_to_vector(F.col(name)).alias(name)
    slots, values = (
        f"filter({name}.{part}, (entry, at) -> {name}.values[at] != 0)"
        for part in ("slots", "values")
    )
    return sparse_vector(f"{name}.size", slots, values).alias(name)


def sparse_vector(size: int | str, indices: str, values: str) -> Column:
    """An MLlib sparse vector from two array columns, of which ``indices`` ascends.

    No cast leads to MLlib's vector type, but the JSON reader builds it from its stored form without leaving the JVM.
    """
    stored = F.expr(
        f"struct(0 AS type, {size} AS size, {indices} AS indices, {values} AS `values`)"
    )
    return F.from_json(
        F.to_json(F.struct(stored.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
