"""Compact, lossless counters of numbers: counting quotient filters.

A key of ``width`` bits is first permuted, which spreads any keys evenly and can be undone. The permuted key is then
split: its upper bits, the quotient, are not stored but follow from where the key stands, and only the lower ones, the
remainder, are. Since quotient and remainder together are the whole key, counts are exact.

Filters are cut into parts by the first bits of the permuted key, so that the same part of many filters can be merged by
one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_FACTOR, _FACTOR_BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def permute(keys: np.ndarray, width: int, back: bool = False) -> np.ndarray:
    """Scatter keys of ``width`` bits among themselves, or undo that."""
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    factor = _FACTOR_BACK if back else _FACTOR
    for _ in range(2):
        if back:
            keys = keys ^ (keys >> half)
        keys = (keys * factor) & mask
        if not back:
            keys = keys ^ (keys >> half)
    return keys


def count(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sum of its ``counts``)."""
    order = np.argsort(keys, kind="stable") if counts is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sums = np.diff(np.r_[first, len(keys)]) if order is None else np.add.reduceat(counts[order], first) if len(first) else counts
    return keys[first], sums.astype(np.int64)


def filters(keys: np.ndarray, width: int, part_bits: int) -> Iterator[tuple[int, bytes]]:
    """Count ``keys`` and write the filter in parts, each with its number."""
    low = width - part_bits
    permuted, counts = count(permute(keys.astype(np.uint64), width))
    parts = (permuted >> np.uint64(low)).astype(np.int64) if part_bits else np.zeros(len(permuted), np.int64)
    cuts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True]) if len(parts) else [0]
    for start, stop in zip(cuts[:-1], cuts[1:]):
        yield int(parts[start]), _pack(permuted[start:stop] & np.uint64((1 << low) - 1), counts[start:stop], low)


def merge(packed: Iterable[bytes], part: int, width: int, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of one part of several filters."""
    low = width - part_bits
    found = [_unpack(data, low) for data in packed]
    keys, counts = count(np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]))
    return permute(keys | np.uint64(part << low), width, back=True).astype(np.int64), counts


def _pack(keys: np.ndarray, counts: np.ndarray, low: int) -> bytes:
    """Slots in order: one bit for each key and one for each quotient say where keys belong; then come the remainders and
    counts of one byte each, and counts that take more."""
    quotient_bits = min(low, len(keys).bit_length())
    remainder_bits = low - quotient_bits
    size = (remainder_bits + 7) // 8
    slots = np.zeros(len(keys) + (1 << quotient_bits), np.uint8)
    slots[(keys >> np.uint64(remainder_bits)).astype(np.int64) + np.arange(len(keys))] = 1
    remainders = (keys & np.uint64((1 << remainder_bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
    return b"".join([np.array([len(keys)], "<i8").tobytes(), np.packbits(slots).tobytes(), remainders.tobytes(),
                     np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()])


def _unpack(data: bytes, low: int) -> tuple[np.ndarray, np.ndarray]:
    n = int(np.frombuffer(data, "<i8", 1)[0])
    quotient_bits = min(low, n.bit_length())
    remainder_bits = low - quotient_bits
    size, at = (remainder_bits + 7) // 8, 8
    taken = (n + (1 << quotient_bits) + 7) // 8
    slots = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, taken, at)))
    at += taken
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :size] = np.frombuffer(data, np.uint8, n * size, at).reshape(n, size)
    at += n * size
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[at + n:], "<i8")
    quotients = (slots - np.arange(n)).astype(np.uint64)
    return quotients << np.uint64(remainder_bits) | remainders.view("<u8").ravel(), counts
