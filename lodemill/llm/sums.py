"""Aggregate a table of any size into model-sized statistics by summing one array per task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodemill.llm.arrays import unflatten_bytes

_SCHEMA = "offset bigint, cells binary"
_CELLS_PER_ROW = 1 << 13


def aggregate_array(
    df: DataFrame,
    shape: tuple[int, ...],
    dtype: type,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a zero-initialized array by calling ``accumulate(acc, batch)`` on every batch.

    Each task computes a partial sum. The partial arrays are split into chunks and reduced on the executors, so the
    driver collects only one array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(acc, batch)
        if acc.any():
            offsets = np.arange(0, acc.size, _CELLS_PER_ROW)
            chunks = unflatten_bytes(
                acc.ravel(), np.append(offsets, acc.size) * acc.itemsize
            )
            yield pa.record_batch(
                {"offset": offsets, "cells": chunks.cast(pa.binary())}
            )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, chunk in zip(
                batch["offset"].to_pylist(), batch["cells"], strict=True
            ):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    chunk.as_buffer(), dtype
                )
        if sums:
            yield pa.record_batch(
                {
                    "offset": list(sums),
                    "cells": [chunk.tobytes() for chunk in sums.values()],
                }
            )

    chunks = (
        df.mapInArrow(sum_partition, _SCHEMA)
        .repartition("offset")
        .mapInArrow(sum_chunks, _SCHEMA)
        .toArrow()
    )
    if not len(chunks):
        return np.zeros(shape, dtype)
    return np.frombuffer(
        b"".join(chunks.sort_by("offset")["cells"].to_pylist()), dtype
    ).reshape(shape)
