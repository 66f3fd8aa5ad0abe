"""Per-field distribution drift between a stored table and a new delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lodemill.functions.numeric import finite_or_null, quote_identifier
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize

_SIDES = ("stored", "delivered")


def build_drift_report(
    stored: DataFrame,
    delivered: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Report each ``field``'s value count per side, ``distance`` (0 to 1) and number of delivered ``unseen_values``.

    Numeric fields use the exact Kolmogorov-Smirnov statistic, and values outside the stored range count as unseen.
    Categorical fields use total variation distance, and values absent from the stored table count as unseen. Null and
    non-finite values are ignored, and the distance is null if either side has no values.
    """
    fields = [*numeric, *categorical]
    combined = stored.select(*fields, F.lit(True).alias("is_stored")).union(
        delivered.select(*fields, F.lit(False))
    )
    metrics = _compute_numeric_drift(combined, numeric).unionByName(
        _compute_categorical_drift(combined, categorical)
    )
    all_fields = create_local_df(
        stored.sparkSession, [(field,) for field in fields], "field string"
    )
    return all_fields.join(metrics, "field", "left").fillna(
        0, ["stored_values", "delivered_values", "unseen_values"]
    )


def _compute_categorical_drift(combined: DataFrame, fields: Sequence[str]) -> DataFrame:
    values = combined.unpivot("is_stored", list(fields), "field", "value").dropna()
    counts = _with_totals(materialize(_count_by_side(values, "value")))
    return _aggregate_by_field(
        counts, F.sum(_proportion_diff(*_SIDES)) / 2, unseen=F.col("stored") == 0
    )


def _compute_numeric_drift(combined: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the KS statistic from cumulative sums per range partition, so no task needs all values of a field."""
    struct_exprs = []
    for field in fields:
        # Keep the exact value: distinct integers wider than 53 bits can round to the same double.
        int_expr = (
            quote_identifier(field)
            if isinstance(combined.schema[field].dataType, IntegralType)
            else "NULL"
        )
        struct_exprs.append(
            f"struct({field!r} AS field, double({quote_identifier(field)}) AS value, bigint({int_expr}) AS whole)"
        )
    values = combined.selectExpr(
        "is_stored", f"inline(array({', '.join(struct_exprs)}))"
    ).filter(finite_or_null("value").isNotNull())
    sorted_counts = materialize(_count_by_side(values, "value", "whole")).orderBy(
        "field", "value", "whole"
    )
    counts = materialize(sorted_counts.withColumn("run", F.spark_partition_id()))

    run_window = Window.partitionBy("field").orderBy("run")
    value_window = Window.partitionBy("field", "run")
    offset_exprs = [
        (F.sum(F.sum(side)).over(run_window) - F.sum(side)).alias(f"{side}_before")
        for side in _SIDES
    ]
    offsets = Lookup.build(
        counts.groupBy("field", "run").agg(*offset_exprs), "field", "run"
    )
    cumulative = {
        f"{side}_so_far": F.col(f"{side}_before")
        + F.sum(side).over(value_window.orderBy("value", "whole"))
        for side in _SIDES
    }
    out_of_range = F.expr("stored = 0 AND stored_so_far IN (0, stored_values)")
    return _aggregate_by_field(
        offsets.join(_with_totals(counts)).withColumns(cumulative),
        F.max(_proportion_diff(*cumulative)),
        out_of_range,
    )


def _count_by_side(values: DataFrame, *keys: str) -> DataFrame:
    count_exprs = F.count_if("is_stored").alias("stored"), F.count_if(
        ~F.col("is_stored")
    ).alias("delivered")
    return values.groupBy("field", *keys).agg(*count_exprs)


def _with_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("field").agg(
        *[F.sum(side).alias(f"{side}_values") for side in _SIDES]
    )
    return Lookup.build(totals, "field").join(counts)


def _proportion_diff(stored_col: str, delivered_col: str) -> Column:
    return F.abs(
        F.try_divide(stored_col, "stored_values")
        - F.try_divide(delivered_col, "delivered_values")
    )


def _aggregate_by_field(
    counts: DataFrame, distance: Column, unseen: Column
) -> DataFrame:
    return counts.groupBy("field", "stored_values", "delivered_values").agg(
        F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        F.sum(F.when(unseen, F.col("delivered"))).alias("unseen_values"),
    )
