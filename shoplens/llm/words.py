"""Word hashes of whole texts, computed over byte arrays."""

from __future__ import annotations

import numpy as np

#: For each byte: itself (A-Z lower-cased) if it belongs to a word, else 0.
#: Digits, ASCII letters and all bytes of non-ASCII characters do.
WORD_BYTES = np.array([
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
    for b in range(256)], dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class WordHasher:
    """Hashes all words of a text at once; equal words have equal hashes."""

    def __init__(self):
        self._up, self._down = _powers(_BASE, 1 << 15), _powers(_INVERSE, 1 << 15)

    def __call__(self, text: bytes) -> np.ndarray:
        """A 64-bit hash for each word, in text order."""
        chars = WORD_BYTES[np.frombuffer(text, dtype=np.uint8)]
        inside = chars != 0
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(inside) and inside[0]:
            starts = np.append(0, starts)
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        if len(chars) > len(self._up):
            self._up, self._down = (_powers(b, 2 * len(chars)) for b in (_BASE, _INVERSE))
        # a polynomial over the word's bytes, shifted back to the word's start
        sums = np.add.reduceat(chars * self._up[:len(chars)], starts)
        return mixed(sums * self._down[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over its whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + count]
    return mixed(total)
