"""Vectorised words of whole text columns: hashes and offsets, one Arrow batch at a time.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; these are ASCII in UTF-8,
so splitting bytes equals splitting characters. Letters A-Z count as a-z when ``lower`` is set.
Equal words get equal 64-bit hashes in every process; different words collide with a chance of
about 2**-64 each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_UP: np.ndarray = _powers(0, _BASE)
_DOWN: np.ndarray = _powers(0, _INVERSE)


class Words(NamedTuple):
    """Words of consecutive texts: word i of text t is ``hashes[first[t] + i]``."""

    rows: slice
    hashes: np.ndarray
    first: np.ndarray


def _hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in data; bounds are the texts' offsets. Texts never share a word."""
    global _UP, _DOWN
    if len(data) + 1 > len(_UP):
        _UP, _DOWN = _powers(len(data) + 1, _BASE), _powers(len(data) + 1, _INVERSE)
    filled = ~_SPACE[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = filled[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    cut = np.zeros(len(data) + 1, bool)
    cut[inner] = True
    starts = np.flatnonzero(filled & (~before | cut[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = filled[1:]
    cut[len(data)] = True
    ends = np.flatnonzero(filled & (~after | cut[1:])) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[lower][data] * _UP[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def words(column: pa.Array, lower: bool = True) -> Iterator[Words]:
    """The words of every text of an Arrow column, in slices of a few MB; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, "right")) - 1)
        bounds = offsets[at : to + 1] - offsets[at]
        hashes, first = _hash_words(data[offsets[at] : offsets[to]], bounds, lower)
        yield Words(slice(at, to), hashes, first)
        at = to
