"""Strict type validation for text fields.

Spark's casts are lenient: they trim whitespace and accept ``NaN``, ``1.5d`` or ``yes``. Such values indicate
malformed input, so fields are validated against an exact syntax before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"

# Common formats for each type, length-limited to rule out overflow. Matching text needs no further validation.
FAST_PATH_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]*+)?+",
    "boolean": r"(?i:true|false)",
}


def matches_type(text: Column, sql_type: str) -> Column:
    """Strictly validate non-null ``text`` as an ``int``, ``bigint``, finite ``double``, ``boolean`` or ``string``."""
    if sql_type in ("int", "bigint"):
        return text.rlike(_INTEGER) & text.try_cast(sql_type).isNotNull()
    if sql_type == "double":
        return text.rlike(_DECIMAL) & (F.abs(text.try_cast("double")) < float("inf"))
    if sql_type == "boolean":
        return text.rlike(_BOOLEAN)
    if sql_type == "string":
        return F.lit(True)
    raise ValueError(f"no text syntax is defined for type {sql_type!r}")


def unquote_fields(line: Column) -> Column:
    """Strip one pair of enclosing double quotes, if present, from each field of a comma-separated line."""
    return F.regexp_replace(line, r'"(?<![^,]")([^,]*)"(?![^,])', "$1")
