"""Whole texts as byte buffers inside Arrow tasks, and content-defined cut points over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

#: Window of the rolling hash in bytes; a cut depends on these bytes alone.
ROLL = 16
_GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the texts of a slice hold about ``limit`` bytes.

    A text is never split, so a slice may hold one longer text alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        edges = np.flatnonzero(np.diff(block)) + 1
        for start, end in zip(np.r_[0, edges], np.r_[edges, batch.num_rows]):
            yield batch.slice(int(start), int(end - start))
    pa.default_memory_pool().release_unused()  # the worker may serve another task, with needs of its own


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offsets of each (null is empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def content_cuts(data: np.ndarray, offsets: np.ndarray, mean: int, longest: int) -> np.ndarray:
    """Positions that split every text into chunks at places its content chooses.

    A cut follows each byte where a rolling hash of the last 16 bytes falls
    below ``2**32 / mean``; gaps over ``longest`` bytes are cut at that
    length.  Equal texts get equal chunks wherever they stand.  Returns the
    sorted chunk edges, those between texts and the outer ones included.
    """
    rolled = _GEAR[data]
    for shift in (1, 2, 4, 8):
        before = rolled.copy()
        rolled[shift:] += before[:-shift] << np.uint32(shift)
    found = np.flatnonzero(rolled < np.uint32(2**32 // mean)) + 1
    start = offsets[np.searchsorted(offsets, found - 1, side="right") - 1]
    edges = np.union1d(found[found - start >= ROLL], offsets)
    more = np.maximum(np.diff(edges) - 1, 0) // longest
    if more.any():
        nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        edges = np.union1d(edges, np.repeat(edges[:-1], more) + nth * longest)
    return edges
