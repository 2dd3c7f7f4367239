"""Bit-sliced comparison of 64-bit fingerprints in numpy.

Fingerprints are stored vertically: plane ``i`` holds bit ``i`` of all of them,
64 fingerprints to a machine word.  One bitwise operation then advances 64
comparisons, and distances build up in carry-save counters (three bits and an
overflow flag per comparison) instead of one integer each.
"""

from __future__ import annotations

import numpy as np

BITS = 64
#: Planes that are added between two looks at whether any comparison is still open.
STRIDE = 8


def to_planes(values: np.ndarray) -> np.ndarray:
    """Planes [64, words] of ``values`` (uint64); lanes past the end are zero."""
    words = -(-len(values) // BITS)
    padded = np.zeros(words * BITS, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _lanes(count: int) -> np.ndarray:
    """One set bit for each of ``count`` comparisons."""
    return np.packbits(np.arange(-(-count // BITS) * BITS) < count, bitorder="little").view("<u8")


def _beyond(ones, twos, fours, over, radius: int) -> np.ndarray:
    """Which counters exceed ``radius`` (0 to 7)."""
    more, equal = over.copy(), ~over
    for digit, counter in ((4, fours), (2, twos), (1, ones)):
        if radius & digit:
            equal &= counter
        else:
            more |= equal & counter
            equal &= ~counter
    return more


def _within(differences, lanes: np.ndarray, radius: int) -> np.ndarray:
    """Set bits where at most ``radius`` planes differ.

    ``differences(i)`` gives the differing lanes of plane ``i``; ``lanes`` has a
    set bit for each comparison that counts.  Stops as soon as every
    comparison in the block exceeds the radius.
    """
    ones, twos, fours = (np.zeros(lanes.shape, dtype="<u8") for _ in range(3))
    over = ~lanes
    for i in range(0, BITS, 2):
        first, second = differences(i), differences(i + 1)
        half = ones ^ first
        carry = (ones & first) | (half & second)
        ones = half ^ second
        upper = twos & carry
        twos ^= carry
        over |= fours & upper
        fours ^= upper
        if (i + 2) % STRIDE == 0:
            near = ~_beyond(ones, twos, fours, over, radius)
            if not near.any():
                break
    return near


def pairs_within(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Whether ``a[i]`` and ``b[i]`` differ in at most ``radius`` bits, for each i."""
    planes = to_planes(a ^ b)
    near = _within(lambda i: planes[i], _lanes(len(a)), radius)
    return np.unpackbits(near.view(np.uint8), bitorder="little")[:len(a)].astype(bool)


def block_links(a: np.ndarray, b: np.ndarray, radius: int, queries: int = 64) -> np.ndarray:
    """Group two blocks of fingerprints by nearness.

    Compares every value of ``a`` with every value of ``b`` and returns links
    [n, 2] that connect whatever is connected by pairs within ``radius``: fewer
    links than values, however many pairs are near.
    """
    values = np.concatenate([a, b])
    labels = np.arange(len(values))
    planes, lanes = to_planes(b), _lanes(len(b))
    for start in range(0, len(a), queries):
        part = a[start:start + queries]
        # bit i of a query, spread over a whole word
        spread = (np.uint64(0) - ((part[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)))
        near = _within(lambda i: planes[i] ^ spread[:, i, None],
                       np.broadcast_to(lanes, (len(part), len(lanes))), radius)
        for row in np.flatnonzero(near.any(axis=1)):
            found = np.flatnonzero(np.unpackbits(near[row].view(np.uint8), bitorder="little"))
            _merge(labels, np.append(found + len(a), start + row))
    moved = np.flatnonzero(labels != np.arange(len(values)))
    return np.stack([values[moved], values[labels[moved]]], axis=1)


def _merge(labels: np.ndarray, members: np.ndarray) -> None:
    groups = np.unique(labels[members])
    if len(groups) > 1:
        labels[np.isin(labels, groups)] = groups[0]
