"""Hashes of words and byte windows, computed for a whole text at once.

Each byte has a random number, weighted by a power of an odd base that grows with
its position.  Differences of the running sums, scaled back to position 0, are the
hashes of any stretches of the text.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:count]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte stretches from `starts` up to `ends`."""
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, in order.  ASCII white space alone separates words."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside))
    return stretch_hashes(running_sums(data), edges[::2], edges[1::2])


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words, A-Z in lower case.

    A shorter text is one run as a whole; one without words has none.
    """
    words = word_hashes(np.frombuffer(text_bytes(text).lower(), dtype=np.uint8))
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(_BASE) + words[i : i + len(runs)])
    return np.unique(runs)
