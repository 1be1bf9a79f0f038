"""Suffix arrays of byte strings by induced sorting, with NumPy doing a whole bucket at a time.

A suffix is of type S if it is smaller than the next one, else L; an S suffix after an L
one is leftmost-smaller. The stretches between leftmost-smaller suffixes are sorted and named, the string of names is
sorted in turn, and the order of all other suffixes follows from that in two linear scans.
"""

from __future__ import annotations

import numpy as np

from shopsignals.llm.anchors import Hasher


def types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S. The last character must be smaller than all others."""
    step = np.diff(text)
    turns = np.flatnonzero(step)
    return np.append(np.repeat(step[turns] > 0, np.diff(turns, prepend=-1)), True)


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the given order of the leftmost-smaller suffixes."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    heads = ends - counts
    array = np.full(len(text), -1, np.int32)

    def put(rows: np.ndarray, edge: np.ndarray, way: int) -> None:
        """Append rows to their buckets in order, from the front (way 1) or from the back (-1)."""
        if len(rows):
            order = np.argsort(text[rows], kind="stable")
            rows = rows[order]
            bucket = text[rows]
            own = np.bincount(bucket, minlength=len(counts))
            rank = np.arange(len(rows)) - (np.cumsum(own) - own)[bucket]
            array[edge[bucket] + (rank if way > 0 else -1 - rank)] = rows
            edge += way * own

    def before(rows: np.ndarray, kind: bool) -> np.ndarray:
        rows = rows[rows > 0] - 1
        return rows[small[rows] == kind]

    tails = ends.copy()
    put(leftmost[::-1], tails, -1)
    front = heads.copy()
    for c in np.flatnonzero(counts).tolist():
        at = heads[c]
        while at < front[c]:
            at, new = front[c], array[at : front[c]].copy()
            put(before(new, False), front, 1)
        put(before(array[tails[c] : ends[c]].copy(), False), front, 1)
    back = ends.copy()
    for c in np.flatnonzero(counts).tolist()[::-1]:
        at = ends[c]
        while at > back[c]:
            at, new = back[c], array[back[c] : at][::-1].copy()
            put(before(new, True), back, -1)
        put(before(array[heads[c] : front[c]][::-1].copy(), True), back, -1)
    array[0] = len(text) - 1
    return array


def order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes of a string of names, by at least their first ``depth`` names."""
    known = 1
    while known < depth and names.max(initial=0) + 1 < len(names):
        bits = int(names.max() + 1).bit_length()
        key = names + 1
        for i in range(1, 63 // bits):
            key = (key << bits) + np.append(names[i * known :] + 1, np.zeros(min(i * known, len(names)), np.int64))
        names, known = np.unique(key, return_inverse=True)[1], known * (63 // bits)
    return np.argsort(names, kind="stable")


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes, ordered by at least their first ``depth`` bytes."""
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    small = types(text)
    is_leftmost = small & np.concatenate([[False], ~small[:-1]])
    places = np.flatnonzero(is_leftmost).astype(np.int32)
    rough = induce(text, small, places)
    ordered = rough[is_leftmost[rough]]
    following = np.full(len(text), len(data), np.int32)
    following[places[:-1]] = places[1:]
    stretch = Hasher(data).of(ordered, np.minimum(following[ordered] + 1, len(data)))
    length = following[ordered] - ordered
    names = np.zeros(len(text), np.int64)
    names[ordered] = np.cumsum(np.append(False, (stretch[1:] != stretch[:-1]) | (length[1:] != length[:-1])))
    # Each stretch is at least two bytes long.
    return induce(text, small, places[order_names(names[places], depth // 2 + 1)])[1:]


def repeated(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the valid places start ``length`` bytes that also start at another valid place, and which of them are not the first to do so.

    Neighbours in the suffix array share the longest prefixes; of those only whether they reach ``length`` counts.
    """
    array = suffix_array(data, length)
    array = array[valid[array]]
    windows = Hasher(data).every(length)[array]
    same = windows[1:] == windows[:-1]
    twice, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    twice[array[1:][same]] = twice[array[:-1][same]] = later[array[1:][same]] = True
    return twice, later
