"""Cut texts into runs of neighbouring windows that two texts can only share as a whole or in part.

Of the k-grams in a window (k is a quarter of its length), the one with the smallest hash is the window's
anchor. Equal windows have equal anchors at the same place, so windows need only be compared with those
that share their anchor. Neighbouring windows with one anchor form a run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shopsignals.llm import words

#: Bytes of a window, unless a caller asks for another length.
LENGTH = 400

_rng = np.random.default_rng(977)
_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


class Runs(NamedTuple):
    """Per run: text, first and last window, place and hash of the anchor, and hash of all bytes with the anchor's place among them."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


class Hasher:
    """Hashes of any stretch of a row of bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        global _powers, _inverse
        if len(data) >= len(_powers):
            one = np.ones(1, np.uint64)
            _powers = np.concatenate([one, np.cumprod(np.full(len(data), _BASE, np.uint64))])
            _inverse = np.concatenate([one, np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))])
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _powers[: len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return words.mix((self.sums[end] - self.sums[start]) * _inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` bytes."""
        return words.mix((self.sums[length:] - self.sums[:-length]) * _inverse[: len(self.sums) - length])


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key in every window of ``width`` keys."""
    # Running minima from both ends of fixed blocks: every window is the end of one and the start of the next.
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def runs(texts: words.Texts, length: int = LENGTH) -> Runs:
    """All runs of the texts, in order; texts shorter than a window have none. Windows count from their text's start."""
    data, bounds = texts.data, texts.bounds
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none.view(np.uint64), none.view(np.uint64))
    hasher = Hasher(data)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    grams = hasher.every(length // 4)
    place = (smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - length // 4 + 1) & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    # A run also ends with its text, and windows that reach into the next text don't count.
    starts = np.union1d(starts, bounds[:-1][bounds[:-1] < len(place)])
    text = np.searchsorted(bounds, starts, "right") - 1
    last = np.minimum(np.append(starts[1:], len(place)) - 1, bounds[text + 1] - length)
    own = last >= starts
    text, first, last = text[own], starts[own], last[own]
    anchor = place[first]
    whole = words.mix(hasher.of(first, last + length) + (anchor - first).astype(np.uint64))
    return Runs(text, first - bounds[text], last - bounds[text], anchor - bounds[text], grams[anchor], whole)
