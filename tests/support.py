"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lodemill.plans.local import create_local_df
from lodemill.plans.storage import new_scratch_path
from lodemill.sources.lines import LINES_SCHEMA

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def sample_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted for comparison."""
    return sorted(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True),
        key=_sort_key,
    )


def assert_same_rows(found: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(found) == len(expected)
    for found_row, expected_row in zip(
        sorted(found, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _is_close(found_row, expected_row), f"{found_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.dtypes == list(
        zip(
            expected.columns,
            [_to_spark_type(str(dtype)) for dtype in expected.types],
            strict=True,
        )
    )
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def make_lines_df(
    spark: SparkSession,
    lines: Sequence[str | None],
    file_name: str = "part.txt",
    first_id: int = 1,
) -> DataFrame:
    rows = [(line_id, file_name, line) for line_id, line in enumerate(lines, first_id)]
    return create_local_df(spark, rows, LINES_SCHEMA)


def export_files(data_dir: str, table: str, output_dir: Path) -> str:
    """Recreate the raw source files of an ingested ``(id, file name, text)`` table in ``output_dir``."""
    output_dir.mkdir()
    for _, file_name, text in sorted(
        fetch_sql_rows(data_dir, f"SELECT * FROM {table}")
    ):
        if text is not None:
            with (output_dir / file_name).open("a") as file:
                print(text, file=file)
    return str(output_dir)


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the ``_SUCCESS`` marker path of each table in the current scratch scope."""
    return set(
        Path(urlparse(new_scratch_path(spark, "any")).path).parent.rglob("_SUCCESS")
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: Sequence) -> tuple:
    """Sort by exact values before floats so that rounding errors do not misalign the compared rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and (
            found == expected or all(map(_is_close, found, expected))
        )
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
