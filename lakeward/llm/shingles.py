"""Word shingles of whole texts as sets of 64-bit hashes, computed on byte buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lakeward.llm.textblocks import text_bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTES = np.random.default_rng(9).integers(1, 2**64, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[np.uint64, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` for i below n, modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(n, base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (a run without ASCII white space, A-Z lower-cased), and each text's first word."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[last] - total[first]) * _power(_INVERSE, len(data))[first]), np.searchsorted(first, offsets)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of each text; a shorter text is one shingle."""
    words, edges = word_hashes(column)
    factors = _power(np.uint64(0xC2B2AE3D27D4EB4F), size + 1)[1:]
    whole = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for at, factor in enumerate(factors):
        whole += words[at : at + len(whole)] * factor
    whole, sets = mix(whole), []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(whole[a : b - size + 1]))
        else:
            sets.append(mix((words[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))[: b - a])
    return sets
