"""Numpy building blocks for whole columns of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_ROLLED: dict[str, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``limit``
    bytes, so that the arrays made from a run stay small. A longer text comes alone."""
    for batch in batches:
        sizes = np.diff(offsets_of(batch.column(column)))
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def offsets_of(column: pa.Array) -> np.ndarray:
    """Offsets of a string, binary or list column (32- or 64-bit), as int64."""
    kind = column.type
    wide = pa.types.is_large_string(kind) or pa.types.is_large_binary(kind) or pa.types.is_large_list(kind)
    raw = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32) if len(column) else np.zeros(1, np.int64)
    return raw[column.offset : column.offset + len(column) + 1].astype(np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one half-open range."""
    edge = np.bincount(starts, minlength=size + 1).astype(np.int64) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edge)[:size] > 0


def _rolled(name: str, factor: int, size: int) -> np.ndarray:
    """Powers of ``factor`` modulo 2**64, kept for the next call."""
    known = _ROLLED.get(name)
    if known is None or len(known) < size:
        known = np.full(max(size, 1 << 16), factor, np.uint64)
        known[0] = 1
        known = _ROLLED[name] = np.multiply.accumulate(known)
    return known[:size]


class WindowHash:
    """64-bit hashes of any window of a symbol array, from one running sum.

    Equal windows have equal hashes wherever they lie; two different windows
    share one with a chance of about 2**-64.
    """

    def __init__(self, symbols: np.ndarray):
        rng = np.random.default_rng(20_240_229)
        if symbols.dtype == np.uint8:
            values = (rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[symbols]
        else:
            values = mixed(symbols.astype(np.uint64) + np.uint64(1))
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(values * _rolled("powers", _BASE, len(symbols)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _rolled("inverse", pow(_BASE, -1, 1 << 64), len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * back[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys; different keys stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
