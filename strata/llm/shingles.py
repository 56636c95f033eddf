"""Word shingles and MinHash signatures of texts as numpy arrays.

Words are runs of bytes other than space and tab to carriage return, with A to
Z in lower case.  All hashes depend on the bytes alone, never on the process.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        size = 1 << n.bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def _mixed(x: np.ndarray) -> np.ndarray:
    for m in _MIX:
        x = (x ^ (x >> np.uint64(33))) * m
    return x ^ (x >> np.uint64(33))


class Words:
    """The words of a text, as byte ranges that can be hashed in part."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text.lower(), np.uint8)
        up, self._down = _power(len(data) + 1)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_SPACE[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[: len(data)], out=self._sums[1:])
        self.start, self.end = edges[0::2], edges[1::2]

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """One 64-bit hash a word, in order; of ``start`` to ``end`` if given."""
        start, end = self.start if start is None else start, self.end if end is None else end
        return _mixed((self._sums[end] - self._sums[start]) * self._down[start])


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """The ascending distinct hashes of all runs of ``k`` words; with fewer
    words that of the whole sequence, and none without words."""
    words = Words((text or "").encode("utf-8", "surrogatepass")).hashes()
    if not len(words):
        return words
    n = min(k, len(words))
    up, _ = _power(k + 1)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * up[i + 1]
    return np.unique(_mixed(total))


def minhash_family(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    rnd = np.random.default_rng(seed)
    return (rnd.integers(0, 1 << 32, (n, 1), np.uint32) | np.uint32(1)), rnd.integers(0, 1 << 32, (n, 1), np.uint32)


def minhash(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The signature of a non-empty shingle set, one uint32 a hash function."""
    a, b = family
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(low[i : i + 4096] * a + b).min(axis=1) for i in range(0, len(low), 4096)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)
