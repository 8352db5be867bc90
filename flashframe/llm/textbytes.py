"""Words of many texts at once, on their UTF-8 bytes.

A batch of texts is one byte array with offsets, as Arrow holds it, so finding
and hashing all words takes a few array operations instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


class Texts(NamedTuple):
    """Rows ``first`` up to ``first + len(offsets) - 1`` of a column: text i is
    ``data[offsets[i]:offsets[i + 1]]``; a NULL text is empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """``column`` in runs of whole texts of about ``max_bytes``; a longer text comes alone."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if column.null_count and np.diff(at)[column.is_null().to_numpy(zero_copy_only=False)].any():
        yield from text_slices(column.fill_null(""), max_bytes)
        return
    all_bytes = np.frombuffer(data or b"", dtype=np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + max_bytes, side="right")) - 1)
        stop = min(stop, len(column))
        yield Texts(start, all_bytes[at[start] : at[stop]], at[start : stop + 1] - at[start])
        start = stop


def word_bounds(texts: Texts, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``separators`` flags the 256 byte values."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    np.logical_not(separators[texts.data], out=inside[1:-1])
    edges = inside[1:] != inside[:-1]
    # A word ends with its text even if the next one starts with a word.
    cuts = texts.offsets[1:-1]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    starts = np.flatnonzero(edges & inside[1:])
    ends = np.flatnonzero(edges & inside[:-1])
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20260105).integers(1, 1 << 63, 256, dtype=np.uint64)


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word ``data[start:end]``, equal for equal words anywhere."""
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])
