"""Table profiling: schema, value counts, summary statistics and quantiles.

Statistics are computed in long format, with one group per field. This keeps the aggregation the same small size for
any number of fields, and each partition shuffles only one row per field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.functions.literals import double_literals, string_literals
from lodemill.functions.numeric import to_double_array, finite_or_null
from lodemill.functions.parsing import matches_type
from lodemill.plans.local import create_local_df
from lodemill.plans.numbering import top_rows

METRICS = ("count", "mean", "stddev", "min", "max")

_EXTREME, _RESCALING = 2.0**400, 2.0**600

# Maps each type that can be inferred from text, narrowest first, to the types it can be widened to.
_WIDER_TYPES = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "double": (),
    "boolean": (),
}


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column, with its 1-based ``position``, ``field``, ``type`` and ``nullable``."""
    rows = [
        (pos, field.name, field.dataType.simpleString(), field.nullable)
        for pos, field in enumerate(df.schema, 1)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "position int, field string, type string, nullable boolean",
    )


def preview_rows(df: DataFrame, order_by: str, count: int = 10) -> DataFrame:
    """Return a deterministic preview: the first ``count`` rows sorted by the ``order_by`` column."""
    return df.orderBy(order_by).limit(count)


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Count the rows for each distinct value of ``column``, including null."""
    return df.groupBy(column).agg(F.count("*").alias(name))


def top_values(
    df: DataFrame, column: str, count: int, name: str = "count"
) -> DataFrame:
    """Return the ``count`` most frequent values, ranked in ``place``. Ties sort by ascending value, nulls first."""
    return top_rows(
        value_counts(df, column, name), [F.desc(name), column], count
    ).select("place", column, name)


def summarize(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :data:`METRICS` over finite values per group and ``field``, using the sample standard deviation.

    Squaring very large or very small values overflows or underflows a double, so such values are also aggregated
    after rescaling. A field's largest magnitude determines which scale is used for its moments.
    """
    value = F.col("value")
    max_abs = F.greatest(F.max("value"), -F.min("value"))
    scaled_down = F.when(F.abs(value) < _EXTREME**0.5, value * 0).otherwise(
        value / _RESCALING
    )
    scaled_up = F.when(F.abs(value) < 1 / _EXTREME, value * _RESCALING)
    mean = F.coalesce(finite_or_null(F.mean(value)), F.mean(scaled_down) * _RESCALING)
    stddev = (
        F.when(max_abs > _EXTREME, F.stddev(scaled_down) * _RESCALING)
        .when(max_abs < 1 / _EXTREME, F.stddev(scaled_up) / _RESCALING)
        .otherwise(F.stddev(value))
    )
    metrics = F.count(value), mean, stddev, F.min(value), F.max(value)
    return (
        _unpivot_finite_values(df, fields, by)
        .groupBy(*by, "position")
        .agg(
            *[metric.alias(name) for metric, name in zip(metrics, METRICS, strict=True)]
        )
        .select(*by, _field_at_position(fields), *METRICS)
    )


def summary_to_long(summary: DataFrame) -> DataFrame:
    """Unpivot an ungrouped summary to ``(metric, field, value)``."""
    return summary.unpivot("field", list(METRICS), "metric", "value").select(
        "metric", "field", "value"
    )


def summary_to_wide(summary: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pivot an ungrouped summary to one row per ``metric`` and one column per field."""
    return (
        summary_to_long(summary)
        .groupBy("metric")
        .pivot("field", list(fields))
        .max("value")
    )


def approx_quantiles(
    df: DataFrame, fields: Sequence[str], probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Estimate each field's quantiles over finite values, with a rank error of at most ``value_count / accuracy``."""
    probs = double_literals(probabilities)
    quantiles = (
        _unpivot_finite_values(df, fields)
        .groupBy("position")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", probs, accuracy).alias("found"),
        )
    )
    return quantiles.select(
        "*", F.posexplode(probs).alias("index", "probability")
    ).select(
        _field_at_position(fields),
        "probability",
        "value_count",
        F.get("found", "index").alias("value"),
    )


def infer_types(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits each field of the ``cells`` arrays, and count its ``null_values``.

    Each cell is mapped to a bitmask of compatible types, and the masks of a field are combined with bitwise AND.
    """
    bits = {sql_type: 1 << index for index, sql_type in enumerate(_WIDER_TYPES)}
    cell = F.col("value")
    type_mask = F.coalesce(
        *[
            F.when(matches_type(cell, name), sum(bits[t] for t in (name, *wider)))
            for name, wider in _WIDER_TYPES.items()
        ],
        F.when(cell.isNotNull(), 0),
    )
    narrowest_type = F.coalesce(
        *[
            F.when(F.bit_and("types").bitwiseAND(bit) != 0, name)
            for name, bit in bits.items()
        ],
        F.lit("string"),
    )
    cells = df.select(F.posexplode("cells").alias("position", "value"))
    return (
        _with_placeholder_rows(
            cells.select(
                "position", type_mask.alias("types"), cell.isNull().alias("null")
            ),
            fields,
        )
        .groupBy("position")
        .agg(
            narrowest_type.alias("inferred_type"),
            F.count_if("null").alias("null_values"),
        )
        .select(
            (F.col("position") + 1).alias("position"),
            _field_at_position(fields),
            "inferred_type",
            "null_values",
        )
    )


def _unpivot_finite_values(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    # Build the array in a separate projection so that the generated method stays small enough to be compiled.
    packed = df.select(*by, to_double_array(fields).alias("values"))
    long_df = packed.select(
        *by, F.posexplode_outer("values").alias("position", "value")
    )
    long_df = long_df.withColumn("value", finite_or_null("value"))
    return long_df if by else _with_placeholder_rows(long_df, fields)


def _with_placeholder_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a row of nulls per field, so that the fields of an empty table are still reported."""
    positions = create_local_df(
        df.sparkSession,
        [(position,) for position in range(len(fields))],
        "position int",
    )
    return df.unionByName(positions.coalesce(1), allowMissingColumns=True)


def _field_at_position(fields: Sequence[str]) -> Column:
    return F.get(string_literals(fields), "position").alias("field")
