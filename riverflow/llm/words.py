"""Vectorised word splitting and hashing of Arrow text columns.

The functions run inside Spark tasks on slices of an Arrow batch, so a task holds the arrays of one
slice at a time whatever the size of its partition. A text is never cut: a slice ends between rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LETTER_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_WORD_STEP_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into parts of about ``limit`` bytes of text, one row at least."""
    text = batch.column(batch.schema.get_field_index(column))
    if len(text) == 0:
        return
    ends = text_bytes(text)[1][1:]  # a null adds no bytes
    start = 0
    while start < len(text):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and where each row starts (and the last ends)."""
    wide = pa.types.is_large_string(text.type)
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[text.offset:text.offset + len(text) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - first


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, hashes, and the first word of each text (and the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split(text: pa.Array, punctuation_apart: bool = False) -> Words:
    """Words between ASCII white space; with ``punctuation_apart``, runs of ASCII punctuation are words
    of their own."""
    data, offsets = text_bytes(text)
    n = len(data)
    kind = np.ones(256, np.uint8)
    kind[[9, 10, 11, 12, 13, 32]] = 0
    if punctuation_apart:
        kind[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
    kinds = np.zeros(n + 1, np.uint8)
    kinds[:n] = kind[data]
    cut = np.ones(n + 1, bool)
    cut[1:] = kinds[1:] != kinds[:-1]
    cut[offsets] = True
    marks = np.flatnonzero(cut)
    inside = kinds[marks[:-1]] > 0
    starts, ends = marks[:-1][inside], marks[1:][inside]
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, _hash_ranges(data, starts, ends), first)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
    steps = np.cumprod(np.full(int(lengths.max()) + 1, _LETTER_STEP, np.uint64))
    letters = data[place + np.repeat(starts, lengths)]
    return mix(np.add.reduceat(_BYTE_CODES[letters] * steps[place], before) + lengths.astype(np.uint64))


class Spans:
    """Hashes of any run of consecutive words in constant time each, from running sums."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        steps = np.ones(n + 1, np.uint64)
        steps[1:] = _WORD_STEP
        back = np.ones(n + 1, np.uint64)
        back[1:] = _WORD_STEP_BACK
        steps, self._back = np.cumprod(steps), np.cumprod(back)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * steps[:n], out=self._sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._back[start] + (stop - start).astype(np.uint64))
