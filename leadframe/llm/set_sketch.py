"""SetSketch registers of hashed sets: exponentially spaced minima that merge and collide like the sets.

Register i keeps the minimum over the set of an exponential variate drawn from the
element's hash, rounded down on a logarithmic scale. The register-wise maximum of two
sketches is the sketch of the union. Equal registers are about as likely as the sets
are similar, so runs of registers serve as bands, and the numbers of larger, smaller
and equal registers give a joint likelihood for the similarity.
"""

from __future__ import annotations

import numpy as np

# Ratio between two neighbouring register values.
BASE = 1.02
_RATE = 20.0  # shifts the scale so that single elements still get values above 0
_TOP = 65535

_ELEMENTS = 4096  # hashed at once, to stay within the processor's cache


class SetSketch:
    def __init__(self, registers: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.registers = registers
        self._factors = draw.integers(0, 1 << 32, registers, dtype=np.uint32)[:, None] | np.uint32(1)
        self._offsets = draw.integers(0, 1 << 32, registers, dtype=np.uint32)[:, None]

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """Per register the smallest 32-bit value of the set; the largest possible one for an empty set."""
        least = np.full(self.registers, 0xFFFFFFFF, np.uint32)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), _ELEMENTS):
            values = self._factors * short[i : i + _ELEMENTS]
            values += self._offsets
            np.minimum(least, values.min(axis=1), out=least)
        return least

    @staticmethod
    def registers_of(minima: np.ndarray) -> np.ndarray:
        """The register values for minima of any shape: the exponential variate's place on the logarithmic scale."""
        exponential = -np.log1p(-(minima.astype(np.float64) + 0.5) / 2.0**32) / _RATE
        return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, _TOP).astype(np.uint16)


def _unequal(share: np.ndarray) -> np.ndarray:
    """Probability that one register is larger by a set's own elements, of which it has ``share`` of the union."""
    return -np.log1p(-np.clip(share, 1e-12, 1 - 1e-12) * (BASE - 1) / BASE) / np.log(BASE)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, steps: int = 64) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of each pair of sketches (rows), given the sets' sizes.

    The likelihood is taken at ``steps`` similarities from 0 to the largest that the sizes allow.
    """
    larger, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - larger - smaller
    part_a = size_a / np.maximum(size_a + size_b, 1)
    part_b = 1 - part_a
    most = np.minimum(size_a, size_b) / np.maximum(np.maximum(size_a, size_b), 1)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    for step in range(steps + 1):
        j = most * step / steps
        p, q = _unequal(part_a - part_b * j), _unequal(part_b - part_a * j)
        value = larger * np.log(p) + smaller * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-12, 1))
        better = value > best
        best, found = np.where(better, value, best), np.where(better, j, found)
    return found
