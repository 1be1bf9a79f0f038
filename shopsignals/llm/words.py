"""Words of many texts at once, as flat NumPy arrays.

Texts arrive in Arrow batches. ``slices`` cuts a batch into runs of whole texts
of bounded total size, so that the working memory of a task depends on the
longest text and not on the batch. Words are runs of bytes other than ASCII
white space. A word is known by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_rng = np.random.default_rng(20240611)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _BYTE_CODE.copy()
_FOLDED[65:91] = _BYTE_CODE[97:123]
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)
_places = np.cumprod(np.full(64, _STEP))


class Texts(NamedTuple):
    """Whole texts laid end to end; text i is ``data[bounds[i]:bounds[i + 1]]``, row ``first + i`` of its batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text (as UTF-8) or binary column and the bounds of its rows; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Runs of consecutive texts of at most ``limit`` bytes, or of one longer text."""
    if not len(column):
        return
    data, bounds = flat(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield Texts(at, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        at = end


def spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (one more at the end)."""
    data, bounds = texts.data, texts.bounds
    solid = _SOLID[data]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    full = np.flatnonzero(np.diff(bounds))
    starts[bounds[full]] = solid[bounds[full]]
    ends[bounds[full + 1] - 1] = solid[bounds[full + 1] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold`` A-Z count as a-z."""
    global _places
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    if lengths.max() > len(_places):
        _places = np.cumprod(np.full(int(lengths.max()) * 2, _STEP))
    solid = texts.data[_SOLID[texts.data]]
    heads = np.cumsum(lengths) - lengths
    places = np.arange(len(solid), dtype=np.int32) - np.repeat(heads.astype(np.int32), lengths)
    return mix(np.add.reduceat((_FOLDED if fold else _BYTE_CODE)[solid] * _places[places], heads) + lengths.astype(np.uint64))


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the index of its first word (one more at the end)."""
    starts, ends, firsts = spans(texts)
    return hashes(texts, starts, ends), firsts
