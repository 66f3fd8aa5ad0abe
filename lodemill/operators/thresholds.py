"""Binary classification metrics at multiple score thresholds, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill.functions.numeric import quote_identifier


def compute_confusion_counts(
    df: DataFrame, score_col: str, label_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per ``threshold``, predicting positive for scores at or above it.

    All thresholds are counted in one pass, in which each partition is reduced to a single row.
    """
    score_col, label_col = quote_identifier(score_col), quote_identifier(label_col)
    predicted_positive_counts = [
        F.expr(
            f"struct({literal} AS threshold, count_if({score_col} >= {literal} AND {label_col}) AS tp,"
            f" count_if({score_col} >= {literal} AND NOT {label_col}) AS fp)"
        )
        for literal in (f"{float(threshold)!r}D" for threshold in thresholds)
    ]
    totals = df.agg(
        F.array(*predicted_positive_counts).alias("accepted"),
        F.expr(f"count_if({label_col}) AS positives"),
        F.expr(f"count_if(NOT {label_col}) AS negatives"),
    )
    return totals.select(F.inline("accepted"), "positives", "negatives").selectExpr(
        "threshold", "tp", "fp", "positives - tp AS fn", "negatives - fp AS tn"
    )


def with_precision_and_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` (null where undefined) to :func:`compute_confusion_counts` output."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
            "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def build_crosstab(counts: DataFrame, fill_value: int | None = None) -> DataFrame:
    """Reshape :func:`compute_confusion_counts` output to ``(threshold, above, matches, non_matches)``.

    Rows where both counts are zero are dropped, and other zero counts are replaced with ``fill_value``.
    """
    stacked = counts.selectExpr(
        "threshold",
        "stack(2, true, tp, fp, false, fn, tn) AS (above, matches, non_matches)",
    )
    cells = {
        name: F.when(F.col(name) > 0, F.col(name)).otherwise(fill_value)
        for name in ("matches", "non_matches")
    }
    return stacked.filter("matches + non_matches > 0").withColumns(cells)
