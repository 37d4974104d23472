"""Word hashes of many texts at once, with numpy on the UTF-8 bytes.

A word is a run of bytes that are not separators. Its 64-bit hash is a polynomial
over its bytes, read off running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are scanned in slices of about this many bytes; one longer text is one slice.
# A scan holds about a hundred times as much in arrays, in every Python worker.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, blank.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# All ASCII bytes but letters and digits; bytes of other alphabets count as letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers[kind]
    if len(have) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        have = np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size - 1, base, np.uint64))])
        _powers[kind] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row starts) per slice; a null text is empty.

    One blank follows each text, so words never run from one text into the next.
    Row starts have one more entry than the slice has rows.
    """
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        cuts = ends[row : stop + 1] - ends[row]
        part = np.insert(data[ends[row] : ends[stop]], cuts[1:], 32)
        yield row, part, cuts + np.arange(len(cuts))
        row = stop


class RangeHashes:
    """Hashes of byte ranges; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = self._sums[1:]
        np.add(data, np.uint64(1), out=terms)
        terms *= _power("up", _BASE, len(data))
        np.cumsum(terms, out=terms)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power("down", _BASE_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


class Words:
    """The words of one slice, lower-cased (A-Z) by default: byte ranges, hashes, and the range of words of each row."""

    def __init__(self, data: np.ndarray, row_starts: np.ndarray, separators: np.ndarray = WHITE_SPACE, letters: np.ndarray = LOWER):
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~separators[data]
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.rows = np.searchsorted(self.starts, row_starts)
        self.range_hashes = RangeHashes(letters[data])
        self.hashes = self.range_hashes(self.starts, self.ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter sequence is one run; none for no words."""
    run = min(size, len(words))
    if not run:
        return words
    total = np.full(len(words) - run + 1, np.uint64(run * 2 + 1))
    for i in range(run):
        total = total * _BASE + words[i : i + len(total)]
    return mix(total)
