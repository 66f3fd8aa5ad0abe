"""Numeric helpers that treat missing or undefined values as null instead of raising or returning NaN."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL. Expressions over dozens of columns are much faster to build as SQL strings."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: Column | str) -> Column:
    """Cast ``value`` to double, returning null if it is NaN or infinite."""
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(number) < float("inf"), number)


def finite_or_zero(value: Column | str) -> Column:
    """Cast ``value`` to double, returning 0 if it is null, NaN or infinite."""
    return F.coalesce(finite_or_null(value), F.lit(0.0))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an ``array<double>``."""
    return F.expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    ).cast("array<double>")
