"""Joins between a large, possibly skewed table and a lookup table of any size."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lodemill.functions.literals import double_literals
from lodemill.plans.layout import get_shuffle_partitions
from lodemill.plans.storage import materialize

BROADCAST_SETTING = "spark.lodemill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 24
_CELLS_PER_PARTITION = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join ``keys`` and an upper bound on its in-memory size.

    A table within the broadcast limit is broadcast, so the other side is not shuffled. Above the limit both sides
    are shuffled, and hot keys are salted to spread their rows across partitions.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def build(cls, table: DataFrame, *keys: str) -> Lookup:
        """Materialize ``table`` and estimate its size."""
        return cls.measure(materialize(table), *keys)

    @classmethod
    def measure(cls, table: DataFrame, *keys: str) -> Lookup:
        """Estimate the size of a table that is already materialized, and so is cheap to read twice."""
        row_bytes = _ROW_OVERHEAD_BYTES + _estimate_bytes(F.struct("*"), table.schema)
        return cls(table, keys, table.agg(F.sum(row_bytes)).first()[0] or 0)

    @classmethod
    def bounded(cls, table: DataFrame, *keys: str, max_rows: int) -> Lookup:
        """Create a lookup without scanning ``table``, which must have fixed-width columns and at most ``max_rows``."""
        return cls(
            table,
            keys,
            max_rows * (_ROW_OVERHEAD_BYTES + _SLOT_BYTES * len(table.columns)),
        )

    def renamed(self, **names: str) -> Lookup:
        """Return a copy with columns renamed as ``old='new'``."""
        keys = tuple(names.get(key, key) for key in self.keys)
        return replace(
            self,
            table=self.table.toDF(
                *[names.get(name, name) for name in self.table.columns]
            ),
            keys=keys,
        )

    def one_of(self, num_lookups: int) -> Lookup:
        """Return a copy limited to ``1 / num_lookups`` of the broadcast limit. Use this in iterative algorithms."""
        return replace(self, size_bytes=self.size_bytes * num_lookups)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        limit = self.table.sparkSession.conf.get(
            BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(limit)

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        salted: bool = True,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to the lookup table with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

        Salting requires an extra pass over the join keys of ``facts``. If they are mostly unique, set ``salted=False``
        and let Spark split any skewed partitions. ``keys_df`` is an optional cheaper DataFrame with the same keys to
        scan in that pass instead.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined as {how!r}")
        if self.is_broadcast:
            return facts.join(F.broadcast(self.table), list(self.keys), how)
        if not salted:
            return facts.join(self.table.hint("merge"), list(self.keys), how)
        return self._salted_join(facts, how, facts if keys_df is None else keys_df)

    def _salted_join(self, facts: DataFrame, how: str, keys_df: DataFrame) -> DataFrame:
        """Join on salted keys. Each of a fixed number of hash buckets gets one salt per partition's worth of rows."""
        partitions = get_shuffle_partitions(facts.sparkSession)
        key_hash = F.xxhash64(
            *[F.col(key).cast(self.table.schema[key].dataType) for key in self.keys]
        )
        bucket = F.pmod(key_hash, F.lit(_CELLS_PER_PARTITION * partitions)).cast("int")
        row_counts = dict(keys_df.groupBy(bucket).count().collect())
        target_rows = max(sum(row_counts.values()) / partitions, 1)
        salt_counts = (
            math.ceil(row_counts.get(i, 1) / target_rows)
            for i in range(_CELLS_PER_PARTITION * partitions)
        )
        num_salts = F.get(double_literals(salt_counts).cast("array<int>"), bucket)
        # Salting by input partition id spreads even identical rows and is deterministic across task retries.
        salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
        salted_table = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(
            salted_table.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(0),
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return slot_bytes + F.coalesce(array_bytes, F.lit(0))
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_bytes
