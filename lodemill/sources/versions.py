"""Versioned results, stored as numbered sets of immutable Parquet tables."""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodemill.sources import filesystem
from lodemill.sources.tables import write_tables

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Versions:
    """A directory of versions numbered consecutively from 0. Assumes a single writer at a time.

    Each write attempt uses its own subdirectory and becomes visible only once its commit marker exists, so readers
    never see partial writes. Commits need no renames or overwrites, which makes them safe on object stores too.
    The root directory is never listed, so lookups stay fast as the history grows.
    """

    spark: SparkSession
    folder: str

    def __contains__(self, version: int) -> bool:
        return self._committed(version) is not None

    def numbers(self) -> range:
        """Return the committed versions, oldest first, using exponential search to find the latest."""
        upper_bound = 0
        while upper_bound in self:
            upper_bound = 2 * upper_bound + 1
        return range(
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2,
                key=lambda version: version not in self,
            )
        )

    def commit(self, version: int, tables: Mapping[str, DataFrame]) -> None:
        """Atomically commit ``tables`` as ``version``, which must be the next in sequence."""
        if version in self:
            raise FileExistsError(
                f"version {version} of {self.folder} is already committed"
            )
        if version and version - 1 not in self:
            raise FileNotFoundError(
                f"version {version - 1} of {self.folder} is missing"
            )
        attempt_dir = f"{self.folder}/{version:010d}/{uuid.uuid4().hex}"
        write_tables(tables, attempt_dir)
        filesystem.create_marker(self.spark, f"{attempt_dir}/{_COMMIT_MARKER}")

    def read(self, table: str, versions: Iterable[int]) -> DataFrame:
        """Read the union of ``table`` across the given versions."""
        version_dirs = [self._committed(version) for version in versions]
        if not version_dirs or None in version_dirs:
            raise FileNotFoundError(
                f"no such version has been committed to {self.folder}"
            )
        return self.spark.read.parquet(
            *[f"{version_dir}/{table}" for version_dir in version_dirs]
        )

    def latest(self, table: str) -> DataFrame:
        """Read ``table`` from the latest committed version."""
        return self.read(table, self.numbers()[-1:])

    def _committed(self, version: int) -> str | None:
        markers = filesystem.glob(
            self.spark, f"{self.folder}/{version:010d}/*/{_COMMIT_MARKER}"
        )
        return markers[0].removesuffix(f"/{_COMMIT_MARKER}") if markers else None
