"""64-bit hashes of byte spans, computed on numpy arrays for a whole Arrow batch."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def give_back_memory() -> None:
    """Return freed memory to the system, which a Python worker keeps otherwise, even between its tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of `column`, or one longer row.

    Slices are copies: a large batch is given back to the system before the next one arrives.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.take(pa.array(range(start, stop)))
            start = stop
        del batch
        give_back_memory()


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and the offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """`base**i` for each i below `count`, as products of a few low and high powers."""
    low = np.multiply.accumulate(np.r_[np.uint64(1), np.full(1023, base)])
    high = np.multiply.accumulate(np.r_[np.uint64(1), np.full(count // 1024, low[-1:] * base)])
    return np.multiply.outer(high, low).ravel()[:count]


def prefix_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of `values[i] * M**i`, and the powers `M**-i`, both modulo 2**64.

    The hash of the span [a, b) is `(sums[b] - sums[a]) * inverse[a]`; it
    depends on the span's values alone.
    """
    powers, inverse = _powers(MULTIPLIER, len(values)), _powers(_INVERSE, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    return sums, inverse
