"""NumPy views and helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of this many bytes so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_POWER_BLOCK_SIZE = 512


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element, given the sizes of consecutive items."""
    return np.repeat(np.arange(len(sizes)), sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> list[slice]:
    """Group consecutive items into slices whose total size, excluding the last item, is below ``chunk_size``."""
    starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // chunk_size)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def text_chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Group whole texts into slices of about ``chunk_bytes`` bytes and at most ``chunk_bytes / 16`` texts."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, chunk_bytes
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Rebuild a binary array from the output of :func:`flatten_bytes` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list array. Null lists are treated as empty."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans batches. The input must be sorted by the numeric column ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with an edge from each non-minimum node to the minimum node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that each output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(_BASE)
    return values ^ (values >> 29)


class SpanHasher:
    """Position-independent polynomial rolling hash over an array. Each span is hashed from two prefix sums."""

    def __init__(self, symbols: np.ndarray):
        self._sums = _powers(_BASE, len(symbols) + 1)
        self._sums[1:] *= symbols
        np.cumsum(self._sums, out=self._sums)
        self._unshift = _powers(_INVERSE_BASE, len(symbols) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span ``[starts[i], ends[i])``."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Return the hashes of all sliding windows of the given width, in order."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._unshift[: len(hashes)]
        return hashes


class HashIndex:
    """Index over a sorted hash array. A prefilter on the leading bits rejects most misses before the binary search."""

    _SHIFT = 44

    def __init__(self, sorted_hashes: np.ndarray):
        self.known = sorted_hashes
        self._occupied = np.zeros(1 << (64 - self._SHIFT), bool)
        self._occupied[sorted_hashes >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``hashes`` and their corresponding positions in ``self.known``."""
        candidates = np.flatnonzero(
            self._occupied.take((hashes >> self._SHIFT).view(np.int64))
        )
        positions = np.searchsorted(self.known, hashes[candidates]).clip(
            max=len(self.known) - 1
        )
        is_match = self.known[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2^64, starting at exponent 0."""
    row_exponents = (
        np.arange(-(-count // _POWER_BLOCK_SIZE), dtype=np.uint64) * _POWER_BLOCK_SIZE
    )
    column_exponents = np.arange(_POWER_BLOCK_SIZE, dtype=np.uint64)
    return np.multiply.outer(
        np.uint64(base) ** row_exponents, np.uint64(base) ** column_exponents
    ).ravel()[:count]
