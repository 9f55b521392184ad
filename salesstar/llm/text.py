"""Texts as bytes: slicing Arrow batches and hashing words without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15

# ASCII white space: blank and the codes 9 to 13
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_SYMBOL = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SYMBOL[ord("A") : ord("Z") + 1] = _SYMBOL[ord("a") : ord("z") + 1]
_SYMBOL[WHITE] = 0


class _Powers:
    """Powers of an odd number modulo 2**64, grown when a longer text asks for more."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            size = max(n, SLICE_BYTES + 1)
            steps = np.full(size, self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP = _Powers(_ODD)
_DOWN = _Powers(pow(_ODD, -1, 2**64))


def slices(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.maximum(_lengths(batch.column(column)), 64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(utf8(texts)[1])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts and ends in it; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash for each word, and the index of each text's first word (one more than texts).

    Words are runs without ASCII white space and end with their text; A-Z
    count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~WHITE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        at = starts[done]
        stop = max(done + 1, int(np.searchsorted(starts, at + SLICE_BYTES)))
        end = starts[stop] if stop < len(starts) else len(data)
        place = starts[done:stop] - at
        values = _SYMBOL[data[at:end]]
        values *= _UP.first(end - at)
        out[done:stop] = np.add.reduceat(values, place) * _DOWN.first(end - at)[place]
        done = stop
    return mix(out), np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x
