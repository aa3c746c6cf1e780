"""64-bit hashes of the words and shingles of a UTF-8 text, computed over whole arrays."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(2 * len(self.up), n, 1 << 16)
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (
                np.cumprod(np.where(np.arange(size) == 0, np.uint64(1), np.uint64(b)), dtype=np.uint64)
                for b in (_BASE, inverse))
        return self.up[:n], self.down[:n]


_powers = _Powers()
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text (as bytes) start and end; words are runs without white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span; equal spans have equal hashes wherever they stand."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, with A-Z as a-z."""
    data = np.frombuffer(text.lower(), np.uint8)
    return span_hashes(data, *word_bounds(data))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """The distinct hashes, ascending, of all runs of ``width`` words; a shorter text is one run, an empty one none."""
    words = word_hashes(text)
    if not len(words):
        return words
    if len(words) < width:
        width = len(words)
    runs = len(words) - width + 1
    total = np.full(runs, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(_BASE) + words[i : i + runs])
    return np.unique(total)
