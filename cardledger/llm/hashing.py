"""Hashes of any part of a byte string, from running sums."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each number over all of its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Polynomial hashes modulo 2 ** 64. The powers grow with the longest string and are used again."""

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)

    def of(self, raw: np.ndarray) -> RollingHash:
        """Takes the string whose parts are asked for next."""
        if len(raw) >= len(self.up):
            self._grow(2 * len(raw))
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_CODES[raw] * self.up[: len(raw)], out=self.sums[1:])
        return self

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the parts from each start to its end."""
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all parts of one width, by their start."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.down[:n]
