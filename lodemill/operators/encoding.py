"""Encode numeric and categorical fields as a scaled feature vector, using a model that can be saved and reused."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodemill.functions import vectors
from lodemill.functions.literals import double_literals, string_literals
from lodemill.functions.numeric import quote_identifier
from lodemill.operators.profiling import summarize
from lodemill.plans.concurrency import run_concurrently
from lodemill.plans.local import collect_bounded, create_local_df
from lodemill.plans.numbering import number_rows

_SLOT_SCHEMA = "slot int, field string, category string, mean double, stddev double"


def count_categories(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the ``rows`` for each ``field`` and ``category`` in a single pass."""
    values = df.unpivot([], list(fields), "field", "category")
    return values.groupBy("field", "category").agg(F.count("*").alias("rows"))


def build_category_index(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Index :func:`count_categories` from 0 per field, in :class:`FeatureEncoding` order. Supports any cardinality."""
    ranked = number_rows(
        count_categories(df, fields),
        [F.desc("rows"), "category"],
        "place",
        within=["field"],
    )
    return ranked.selectExpr(
        "field", "category", "int(place - 1) AS category_index", "rows"
    )


@dataclass(frozen=True)
class FeatureSlot:
    """Fitted statistics for a numeric ``field``, or for the 0/1 indicator of one ``category`` of a field."""

    field: str
    category: str | None
    mean: float
    stddev: float


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted model for one-hot encoding and feature scaling.

    A vector holds the numeric fields in the given order, then each categorical field's indicators by descending
    frequency, with ties in code point order. The last category is dropped because the others imply it.
    Every slot is divided by its sample standard deviation, without centring, and a constant slot becomes 0.
    """

    numbers: Sequence[FeatureSlot]
    indicators: dict[str, list[FeatureSlot]]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> FeatureEncoding:
        """Fit on rows with no missing values. Indicator moments come from counts, so no one-hot columns are built."""

        def fit_numeric() -> list[FeatureSlot]:
            summaries = (
                {row.field: row for row in summarize(df, numeric).collect()}
                if numeric
                else {}
            )
            return [
                _build_numeric_slot(summaries[field])
                for field in numeric
                if summaries[field]["count"]
            ]

        def fit_categorical() -> dict[str, list[FeatureSlot]]:
            if not categorical:
                return {}
            counts = collect_bounded(count_categories(df, categorical), "categories")
            counts_by_field = {
                field: [row for row in counts if row.field == field]
                for field in categorical
            }
            return {
                field: _build_one_hot_slots(rows)
                for field, rows in counts_by_field.items()
                if rows
            }

        return cls(*run_concurrently(df.sparkSession, fit_numeric, fit_categorical))

    @classmethod
    def from_table(cls, table: DataFrame) -> FeatureEncoding:
        """Load an encoding serialised by :meth:`to_table`."""
        slots = [FeatureSlot(*row[1:]) for row in sorted(table.collect())]
        indicators: dict[str, list[FeatureSlot]] = {}
        for slot in slots:
            if slot.category is not None:
                indicators.setdefault(slot.field, []).append(slot)
        return cls([slot for slot in slots if slot.category is None], indicators)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the encoding to a DataFrame, including each field's dropped last category."""
        return _slots_to_df(
            spark,
            [
                *self.numbers,
                *(slot for slots in self.indicators.values() for slot in slots),
            ],
        )

    @property
    def slots(self) -> list[FeatureSlot]:
        """The slots of the vector, in order. Empty if the encoding was fitted on no rows."""
        return [
            *self.numbers,
            *(slot for slots in self.indicators.values() for slot in slots[:-1]),
        ]

    def slot_table(self, spark: SparkSession) -> DataFrame:
        """Return :attr:`slots` as a DataFrame, indexed from 0."""
        return _slots_to_df(spark, self.slots)

    def knows_categories(self) -> Column:
        """Return whether all of a row's categories were seen during fitting. Only such rows can be encoded."""
        all_known = F.lit(bool(self.numbers or self.indicators))
        for field in self.indicators:
            all_known &= self.index(field) >= 0
        return all_known

    def index(self, field: str) -> Column:
        """Return the zero-based index of a row's category by descending frequency, or -1 if it is unseen."""
        categories = string_literals(
            slot.category for slot in self.indicators.get(field, [])
        )
        return F.array_position(categories, F.col(field)).cast("int") - 1

    def one_hot(self, field: str, scaled: bool = False) -> Column:
        """One-hot encode a categorical field."""
        length = len(self.indicators.get(field, [])[:-1])
        return vectors.one_hot(
            self.index(field), length, self._height(field) if scaled else F.lit(1.0)
        )

    def vector(self) -> Column:
        """Return a row's scaled feature vector as ``array<double>``."""
        return F.concat(
            self._scaled_numbers(),
            *[self.one_hot(field, scaled=True) for field in self.indicators],
        )

    def point(self) -> Column:
        """Return :meth:`vector` as a sparse ``struct<size, slots, values>`` with exactly one entry per field.

        A field's dropped last category has no slot, so it is encoded as a zero added to the preceding slot.
        """
        slots, size = [], len(self.numbers)
        for field, indicators in self.indicators.items():
            slots.append(
                F.least(
                    size + self.index(field), F.lit(max(size + len(indicators) - 2, 0))
                )
            )
            size += len(indicators) - 1
        numeric_slots = F.slice(
            F.sequence(F.lit(0), F.lit(len(self.numbers))), 1, len(self.numbers)
        )
        return F.struct(
            F.lit(size).alias("size"),
            F.concat(numeric_slots, F.array(*slots)).alias("slots"),
            F.concat(
                self._scaled_numbers(), F.array(*map(self._height, self.indicators))
            ).alias("values"),
        )

    def _scaled_numbers(self) -> Column:
        scaled = (
            (
                f"{quote_identifier(slot.field)} / double('{slot.stddev!r}')"
                if slot.stddev
                else "0D"
            )
            for slot in self.numbers
        )
        return F.expr(f"array({', '.join(scaled)})").cast("array<double>")

    def _height(self, field: str) -> Column:
        scale_factors = [1 / slot.stddev for slot in self.indicators[field][:-1]]
        return F.get(double_literals([*scale_factors, 0]), self.index(field))


def _build_numeric_slot(summary: Row) -> FeatureSlot:
    # Merging partial variances leaves a small rounding error on a constant column, which scaling would amplify.
    return FeatureSlot(
        summary.field,
        None,
        summary.mean,
        0.0 if summary["min"] == summary["max"] else summary.stddev,
    )


def _build_one_hot_slots(counts: list[Row]) -> list[FeatureSlot]:
    total = sum(row.rows for row in counts)
    slots = []
    for row in sorted(counts, key=lambda row: (-row.rows, row.category)):
        variance = row.rows * (total - row.rows) / (total * max(total - 1, 1))
        slots.append(
            FeatureSlot(row.field, row.category, row.rows / total, math.sqrt(variance))
        )
    return slots


def _slots_to_df(spark: SparkSession, slots: Sequence[FeatureSlot]) -> DataFrame:
    return create_local_df(
        spark,
        [(index, *astuple(slot)) for index, slot in enumerate(slots)],
        _SLOT_SCHEMA,
    )
