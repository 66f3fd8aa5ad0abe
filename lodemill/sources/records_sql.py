"""DuckDB SQL fragments for type validation, shared by the validation queries for each line format."""

_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "boolean": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
}


def matches_type_sql(expr: str, sql_type: str) -> str:
    """Build a SQL predicate that tests if ``expr`` is a valid ``sql_type``. Null yields null, except for strings."""
    if sql_type == "string":
        return "true"
    cast_expr = f"try_cast({expr} AS {sql_type})"
    in_range = (
        f"coalesce(isfinite({cast_expr}), false)"
        if sql_type == "double"
        else f"{cast_expr} IS NOT NULL"
    )
    return f"(CASE WHEN {expr} IS NOT NULL THEN regexp_full_match({expr}, '{_TYPE_PATTERNS[sql_type]}') AND {in_range} END)"
