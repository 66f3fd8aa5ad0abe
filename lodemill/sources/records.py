"""Parse delimited text into typed records, with a validation status for each line."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.functions.literals import string_literals
from lodemill.functions.numeric import quote_identifier
from lodemill.functions.parsing import FAST_PATH_PATTERNS, matches_type
from lodemill.plans.layout import with_column_once
from lodemill.sources.tables import write_table

GOOD = "good"
SKIPPED = "skipped"
BAD = "bad"


@dataclass(frozen=True)
class Field:
    """A field in a delimited line, validated against ``sql_type``. ``stored_as`` optionally widens the column type."""

    name: str
    sql_type: str
    required: bool = False
    stored_as: str | None = None

    @property
    def column_type(self) -> str:
        return self.stored_as or self.sql_type


def id_field(name: str) -> Field:
    """Create a required ID field. IDs are 32-bit in source files but 64-bit in the tables they are joined to."""
    return Field(name, "int", required=True, stored_as="bigint")


@dataclass(frozen=True)
class LineFormat:
    """Schema and parsing rules for a delimited text format.

    Each line is normalized by ``tidy`` and split on ``separator``. With ``open_ended``, the last field takes the
    rest of the line. Values listed in ``nulls`` are read as null. The ``skip`` predicate matches expected non-data
    lines, such as headers.
    """

    fields: tuple[Field, ...]
    separator: str
    nulls: tuple[str, ...] = ()
    open_ended: bool = False
    tidy: Callable[[Column], Column] = lambda line: line
    skip: Callable[[Column], Column] = lambda line: F.lit(False)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The record schema as a DDL string."""
        return ", ".join(
            f"{quote_identifier(field.name)} {field.column_type}"
            for field in self.fields
        )

    def cells(self, line: Column) -> Column:
        """Normalize and split a line into an array of strings, replacing null markers with null."""
        return F.transform(
            self._split(self.tidy(line)),
            lambda cell: F.when(~cell.isin(*self.nulls), cell),
        )

    def check(self, lines: DataFrame, spelling_of: Sequence[str] = ()) -> DataFrame:
        """Validate a batch or stream of lines, adding ``verdict`` plus ``reason`` if invalid or typed fields if valid.

        A fast-path regex accepts typical lines; only the rest are validated field by field. For fields listed in
        ``spelling_of``, valid lines also keep the raw text as ``<field>_text``.
        """
        line, normalized = F.col("line"), F.col("_tidied")
        errors = self._faults(line)
        is_valid = F.when(normalized.rlike(self._everyday_line()), True).otherwise(
            errors == ""
        )
        verdict = F.when(self.skip(line), SKIPPED).when(is_valid, GOOD).otherwise(BAD)
        validated_df = with_column_once(
            lines.withColumn("_tidied", self.tidy(line)), "verdict", verdict
        )
        split_df = validated_df.withColumn(
            "_cells", F.when(F.col("verdict") == GOOD, self._split(normalized))
        )
        # With the loop for ``reason`` in the same projection, Spark generates the casts as small methods
        # instead of one method too large to compile.
        reason = F.when(F.col("verdict") == BAD, errors).alias("reason")
        raw_cols = [
            F.get("_cells", self.names.index(name)).alias(f"{name}_text")
            for name in spelling_of
        ]
        return split_df.select(
            *lines.columns,
            "verdict",
            reason,
            *map(self._typed_cell, range(len(self.fields))),
            *raw_cols,
        )

    def records(self, validated_df: DataFrame) -> DataFrame:
        """Return ``line_id``, ``file_name`` and the typed fields of the valid lines."""
        return validated_df.filter(F.col("verdict") == GOOD).select(
            "line_id", "file_name", *self.names
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into typed records, dropping invalid and skipped lines."""
        return self.records(self.check(lines))

    def ingest(
        self, lines: DataFrame, output_path: str, strict: bool = False
    ) -> DataFrame:
        """Write the lines with :meth:`store` and return the valid records."""
        return self.records(self.store(lines, output_path, strict))

    def store(
        self,
        lines: DataFrame,
        output_path: str,
        strict: bool = False,
        spelling_of: Sequence[str] = (),
    ) -> DataFrame:
        """Write valid records and quarantined lines, and return both with their validation columns.

        They go to the ``verdict=good`` and ``verdict=bad`` partitions of ``output_path``, so the input is parsed once
        and both are committed together. With ``strict``, the first invalid line fails the job instead.
        """
        is_invalid = F.col("verdict") == BAD
        error_message = F.format_string(
            "bad line %d in %s: %s", "line_id", "file_name", "reason"
        )
        quarantined_line = F.when(
            is_invalid,
            F.raise_error(error_message).cast("string") if strict else F.col("line"),
        )
        validated_df = (
            self.check(lines, spelling_of)
            .filter(F.col("verdict") != SKIPPED)
            .withColumn("line", quarantined_line)
        )
        return write_table(validated_df, output_path, "verdict")

    def _split(self, normalized: Column) -> Column:
        return F.split(
            normalized,
            re.escape(self.separator),
            len(self.fields) if self.open_ended else -1,
        )

    def _typed_cell(self, index: int) -> Column:
        field = self.fields[index]
        cell = f"get(_cells, {index})"
        has_value = (
            " AND ".join(f"{cell} != {null_value!r}" for null_value in self.nulls)
            or "true"
        )
        return F.expr(
            f"try_cast(if({has_value}, {cell}, NULL) AS {field.column_type}) AS {quote_identifier(field.name)}"
        )

    def _everyday_line(self) -> str:
        """Build the fast-path regex. Every match is valid, but not every valid line matches."""
        separator = re.escape(self.separator)
        field_patterns = []
        null_patterns = [
            rf"{re.escape(null_value)}(?![^{separator}])" for null_value in self.nulls
        ]
        for field in self.fields:
            value_pattern = FAST_PATH_PATTERNS.get(field.sql_type, f"[^{separator}]*+")
            if field.required:
                field_patterns.append(
                    "".join(f"(?!{pattern})" for pattern in null_patterns)
                    + value_pattern
                )
            else:
                field_patterns.append("|".join([value_pattern, *null_patterns]))
        return (
            r"\A"
            + separator.join(f"(?>{pattern})" for pattern in field_patterns)
            + r"\z"
        )

    def _faults(self, line: Column) -> Column:
        """Return a line's validation errors, or an empty string. One loop keeps the plan small for wide schemas."""
        names = string_literals(field.name for field in self.fields)
        types = string_literals(field.sql_type for field in self.fields)
        required = F.expr(
            f"array({', '.join(str(field.required) for field in self.fields)})"
        )

        def validate_cell(cell: Column, index: Column) -> Column:
            error = F.when(
                cell.isNull(),
                F.when(required[index], F.concat(names[index], F.lit(" is missing"))),
            )
            for sql_type in dict.fromkeys(field.sql_type for field in self.fields):
                type_error = F.when(
                    ~matches_type(cell, sql_type),
                    F.concat(names[index], F.lit(f" is not a valid {sql_type}")),
                )
                error = error.when(types[index] == sql_type, type_error)
            return error

        cells = self.cells(line)
        num_fields = len(self.fields)
        return (
            F.when(line.isNull(), "the line is unreadable")
            .when(
                F.size(cells) != num_fields,
                F.format_string(
                    f"expected {num_fields} fields, found %d", F.size(cells)
                ),
            )
            .otherwise(F.array_join(F.transform(cells, validate_cell), "; "))
        )


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location, raw text and rejection reason."""
    return validated_df.filter(F.col("verdict") == BAD).select(
        "line_id", "file_name", "line", "reason"
    )


def count_lines_by_verdict(validated_df: DataFrame) -> DataFrame:
    """Count the total, good, skipped and bad lines in each file."""
    counts = [
        F.count_if(F.col("verdict") == verdict).alias(f"{verdict}_lines")
        for verdict in (GOOD, SKIPPED, BAD)
    ]
    return validated_df.groupBy("file_name").agg(
        F.count("*").alias("total_lines"), *counts
    )
