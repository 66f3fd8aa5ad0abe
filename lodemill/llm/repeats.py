"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A full suffix array sorts entire suffixes, but finding repeats of ``depth`` bytes only requires sorting on the first
``depth`` bytes, called the suffix's *window*. An MSD radix sort does this, pruning each suffix as soon as it is the
only member of its group. The groups that remain after the last digit are exactly the repeated windows.

The leading digit is the partition key. Rather than the window's first bytes, it is the window's *minimizer*, the
minimum hash over its substrings of a fixed length, because adjacent windows usually share it. A *run* of such windows
is counted and shuffled as one row and one string instead of one row per suffix. Oversized buckets are split further
using minimizers of longer substrings. Hashes are only used for partitioning; equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    flatten_bytes,
    unflatten_bytes,
    is_run_start,
    sizes_to_parent_indices,
    chunk_slices,
    concat_ranges,
    text_chunk_slices,
    rebatch_by_key,
)
from lodemill.llm.documents import document_key, text_or_empty
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize

# Long texts are split into overlapping chunks of this many windows, which also caps the length of a run.
_WINDOWS_PER_CHUNK = 1 << 16
_SORT_BATCH_SIZE = 1 << 14
_MAX_DIGIT_WIDTH = 128


def remove_repeats(
    documents: DataFrame, depth: int = 400, bucket_bytes: int = 1 << 19
) -> DataFrame:
    """Remove repeated substrings from each document's UTF-8 bytes and return ``(doc_id, n_bytes, spans, kept)``.

    A byte is removed if it falls in a ``depth``-byte substring that also occurs elsewhere, in the same or another
    document. All occurrences are removed; they may overlap but never cross a document boundary. ``spans`` holds the
    maximal removed ranges as (start, end), and ``kept`` holds the remaining bytes, which may be cut mid-character.
    Null text is treated as empty, and duplicate rows count as repeats of each other. No sorted bucket exceeds
    ``bucket_bytes``, however repetitive the corpus is.
    """
    if depth < 1:
        raise ValueError("depth must be at least one byte")
    contents = documents.select(
        document_key(), text_or_empty().cast("binary").alias("content")
    )
    repeated_runs = _find_repeated_runs(contents, depth, bucket_bytes)
    extent = F.struct(
        "start", (F.col("start") + F.col("windows") + (depth - 1)).alias("end")
    )
    extents = repeated_runs.groupBy("document").agg(
        F.sort_array(F.collect_set(extent)).alias("extents")
    )
    # This join reuses the shuffle of the texts from the earlier join that fetched each run's bytes.
    joined = contents.join(extents.hint("merge"), "document", "left")
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "spans array<struct<start: int, end: int>>, kept binary"
    )
    has_repeats = F.col("extents").isNotNull()
    return joined.withColumn(
        "cut", remove_spans_udf(F.when(has_repeats, F.col("content")), "extents")
    ).select(
        F.col("document.id").alias("doc_id"),
        F.length("content").cast("bigint").alias("n_bytes"),
        "cut.spans",
        F.when(has_repeats, F.col("cut.kept"))
        .otherwise(F.col("content"))
        .alias("kept"),
    )


def find_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return indices into ``starts`` for suffixes that share a ``depth``-byte prefix with another in their group.

    Equal values in ``groups`` must be contiguous. Each pass sorts and splits every group on its next digit. Digits
    get wider with depth, since suffixes with a long common prefix usually keep matching, and a group whose digits are
    all equal needs no sorting.
    """
    candidates = np.arange(len(starts))
    is_group_start = is_run_start(groups)
    prefix_len = 0
    while prefix_len < depth and len(candidates):
        width = min(max(prefix_len, 8), _MAX_DIGIT_WIDTH, depth - prefix_len)
        digits = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=1)[
            starts[candidates] + prefix_len
        ]
        is_mismatch = is_run_start(digits) & ~is_group_start
        if is_mismatch.any():
            groups = np.cumsum(is_group_start)
            unsorted = np.flatnonzero(
                np.isin(groups, groups[is_mismatch], kind="table")
            )
            keys = (
                digits[unsorted].view(">u8").astype(np.uint64)
                if width == 8
                else digits[unsorted]
            )
            order = unsorted[np.lexsort((keys, groups[unsorted]))]
            candidates[unsorted] = candidates[order]
            is_group_start[unsorted] |= is_run_start(digits[order])
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        candidates = candidates[has_match]
        is_group_start = is_group_start[has_match]
        prefix_len = prefix_len + width
    return candidates


def _find_repeated_runs(
    contents: DataFrame, depth: int, bucket_bytes: int
) -> DataFrame:
    """Return ``(document, start, windows)`` for runs of consecutive repeated windows. Runs may overlap."""
    location_schema = _location_schema(contents)
    first_width, *remaining_widths = _minimizer_widths(depth)
    last_start = F.length("content") - depth
    chunks = (
        contents.filter(last_start >= 0)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), last_start, F.lit(_WINDOWS_PER_CHUNK))),
        )
        .selectExpr(
            "document",
            "start",
            f"substr(content, start + 1, {_WINDOWS_PER_CHUNK + depth - 1}) AS bytes",
        )
    )
    split_runs = partial(_split_into_runs, depth=depth)
    runs_schema = f"{location_schema}, bucket bigint, periodic boolean"
    runs = materialize(
        chunks.mapInArrow(
            partial(split_runs, width=first_width, with_bytes=False), runs_schema
        )
    )

    # Most runs are in singleton buckets. Filter them out before shuffling any of their bytes.
    is_oversized = (F.sum(F.col("windows") + depth) > bucket_bytes).alias("crowded")
    bucket_stats = runs.groupBy("bucket").agg(
        ((F.count("*") > 1) | F.bool_or("periodic")).alias("shared"), is_oversized
    )
    buckets = Lookup.build(bucket_stats.filter("shared").drop("shared"), "bucket")
    candidates = buckets.join(runs)
    sortable_dfs = [
        _with_bytes(
            contents.join(
                _group_runs_by_document(candidates.filter("NOT crowded")).hint("merge"),
                "document",
            ),
            depth,
        )
    ]

    skewed_runs, repeated_dfs = None, []
    if not buckets.table.filter("crowded").isEmpty():
        runs_by_document = Lookup.build(
            _group_runs_by_document(candidates.filter("crowded")), "document"
        )
        skewed_runs = materialize(
            _with_bytes(runs_by_document.join(contents, salted=False), depth)
        )
    while skewed_runs is not None:
        duplicate_runs, distinct_runs = _deduplicate_runs(skewed_runs)
        repeated_dfs.append(duplicate_runs)
        if not remaining_widths:
            # The last minimizer covered the whole window, so only duplicates could have made a bucket oversized.
            sortable_dfs.append(distinct_runs)
            break
        refine_runs = partial(
            split_runs, width=remaining_widths.pop(0), with_bytes=True
        )
        runs = materialize(
            distinct_runs.mapInArrow(refine_runs, f"{runs_schema}, bytes binary").drop(
                "periodic"
            )
        )
        oversized_buckets = Lookup.build(
            runs.groupBy("bucket").agg(is_oversized).filter("crowded"), "bucket"
        )
        sortable_dfs.append(oversized_buckets.join(runs, "left_anti"))
        skewed_runs = (
            oversized_buckets.join(runs, "left_semi")
            if oversized_buckets.size_bytes
            else None
        )

    bucketed = (
        reduce(DataFrame.unionByName, sortable_dfs)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return reduce(
        DataFrame.unionByName,
        repeated_dfs,
        bucketed.mapInArrow(partial(_sort_buckets, depth=depth), location_schema),
    )


def _minimizer_widths(depth: int) -> list[int]:
    """Return widths from a quarter of the window up to all of it, with 8x fewer candidate substrings at each step."""
    widths = [max(depth // 4, 1)]
    while widths[-1] < depth:
        widths.append(depth - (depth - widths[-1]) // 8)
    return widths


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("document").agg(
        F.collect_set(F.struct("start", "windows", "bucket")).alias("runs")
    )


def _with_bytes(documents: DataFrame, depth: int) -> DataFrame:
    """Explode each document's ``runs`` and add the ``bytes`` of ``content`` covered by each run's windows."""

    def extract_run_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_chunk_slices(batch["content"], 1 << 20)
        ):
            runs, contents = (
                pa.RecordBatch.from_struct_array(chunk["runs"].flatten()),
                chunk["content"].to_pylist(),
            )
            doc_indices = sizes_to_parent_indices(
                chunk["runs"].value_lengths().to_numpy()
            )
            locations = zip(
                doc_indices.tolist(),
                runs["start"].to_pylist(),
                runs["windows"].to_pylist(),
                strict=True,
            )
            run_bytes = [
                contents[doc_index][start : start + windows + depth - 1]
                for doc_index, start, windows in locations
            ]
            runs = runs.add_column(0, "document", chunk["document"].take(doc_indices))
            yield runs.append_column("bytes", pa.array(run_bytes))

    return documents.mapInArrow(
        extract_run_bytes, f"{_location_schema(documents)}, bucket bigint, bytes binary"
    )


def _location_schema(df: DataFrame) -> str:
    return f"document {df.schema['document'].dataType.simpleString()}, start int, windows int"


def _deduplicate_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the locations of all duplicated runs, whose windows all repeat, and one run per distinct ``bytes``."""
    representative = F.min(F.struct("document", "start", "windows", "bucket")).alias(
        "one"
    )
    distinct_runs = materialize(
        runs.groupBy("bytes").agg(representative, F.count("*").alias("copies"))
    )
    duplicates = Lookup.measure(
        distinct_runs.filter("copies > 1").select("bytes"), "bytes"
    )
    return duplicates.join(runs, "left_semi").select(
        "document", "start", "windows"
    ), distinct_runs.select("one.*", "bytes")


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], depth: int, width: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Split the windows of each row's ``bytes`` into runs that share a minimizer, which becomes their ``bucket``.

    A run is ``periodic`` if its minimizer recurs after the first window. Only periodic runs can have internal repeats.
    """
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_chunk_slices(batch["bytes"], 1 << 15)
    ):
        data, offsets = flatten_bytes(chunk["bytes"])
        hashes = SpanHasher(data).sliding(width)
        minimizers = _sliding_minimum(hashes, depth - width + 1)
        row_ends = offsets[1:] - (depth - 1)
        starts = np.union1d(np.flatnonzero(is_run_start(minimizers)), offsets[:-1])
        rows = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(np.append(starts[1:], len(minimizers)), row_ends[rows])
        rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))
        recurrences = np.flatnonzero(hashes[depth - width :] == minimizers)
        runs = _build_location_columns(
            chunk, rows, starts - offsets[rows], ends - starts
        ) | {
            "bucket": minimizers[starts].view(np.int64),
            "periodic": np.searchsorted(recurrences, ends)
            > np.searchsorted(recurrences, starts + 1),
        }
        if with_bytes:
            lengths = ends - starts + depth - 1
            runs["bytes"] = unflatten_bytes(
                data[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
            ).cast(pa.binary())
        yield pa.record_batch(runs)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes a few buckets at a time and yield the runs of repeated windows."""
    for batch in rebatch_by_key(batches, "bucket"):
        bucket_offsets = np.append(
            np.flatnonzero(is_run_start(batch["bucket"].to_numpy())), len(batch)
        )
        for buckets in chunk_slices(
            np.diff(sizes_to_offsets(batch["windows"].to_numpy())[bucket_offsets]),
            _SORT_BATCH_SIZE,
        ):
            chunk = batch[bucket_offsets[buckets.start] : bucket_offsets[buckets.stop]]
            data, offsets = flatten_bytes(chunk["bytes"])
            windows = chunk["windows"].to_numpy()
            starts = concat_ranges(offsets[:-1], windows)
            rows = sizes_to_parent_indices(windows)
            matches = np.sort(
                find_repeated_suffixes(
                    data, starts, chunk["bucket"].to_numpy()[rows], depth
                )
            )
            run_starts = np.flatnonzero(
                is_run_start(matches - np.arange(len(matches)) + rows[matches])
            )
            first_windows = matches[run_starts]
            lengths = np.diff(np.append(run_starts, len(matches)))
            yield pa.record_batch(
                _build_location_columns(
                    chunk,
                    rows[first_windows],
                    starts[first_windows] - offsets[rows[first_windows]],
                    lengths,
                )
            )


def _build_location_columns(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, windows: np.ndarray
) -> dict:
    """Build the ``(document, start, windows)`` columns for runs from their byte offsets within the given rows."""
    return {
        "document": batch["document"].take(rows),
        "start": (batch["start"].to_numpy()[rows] + offsets).astype(np.int32),
        "windows": windows.astype(np.int32),
    }


def _remove_spans(contents: pa.Array, extent_lists: pa.Array) -> pa.Array:
    """Merge each document's sorted extents where they overlap or touch; return these ``spans`` and the ``kept`` bytes."""
    extents = extent_lists.flatten()
    doc_indices = sizes_to_parent_indices(
        extent_lists.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        doc_indices << 32 | extents.field(name).to_numpy() for name in ("start", "end")
    )
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = starts > np.append(-1, running_max_end[:-1])
    starts = starts[is_span_start].astype(np.int32)
    ends = running_max_end[np.roll(is_span_start, -1)].astype(np.int32)
    offsets = sizes_to_offsets(
        np.bincount(doc_indices[is_span_start], minlength=len(contents))
    )
    cleaned = []
    for content, (first, last) in zip(
        contents.fill_null(b"").to_pylist(), pairwise(offsets), strict=True
    ):
        gaps = zip([0, *ends[first:last]], [*starts[first:last], None], strict=True)
        cleaned.append(b"".join(content[start:end] for start, end in gaps))
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return pa.StructArray.from_arrays(
        [spans, pa.array(cleaned, pa.binary())], ["spans", "kept"]
    )
