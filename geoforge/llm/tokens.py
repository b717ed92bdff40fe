"""Words and word n-grams of whole Arrow batches of text, as numpy arrays.

A batch's UTF-8 bytes are looked at once, all documents together: bytes are
classed as inside or outside a word, word borders follow from the changes, and
prefix sums of a polynomial give every word's 64-bit hash without a Python
loop over words.  ``text_chunks`` cuts a batch so that the temporary arrays
stay small whatever the batch holds; only a single very long text makes a
larger chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Upper-case ASCII letters become lower-case; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words as runs of anything but ASCII white space.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, *range(9, 14)]] = False

# Words as runs of ASCII digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=_U64)
    down = np.ones(1, dtype=_U64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=_U64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


@dataclass
class Words:
    """The words of some texts.  ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        _Powers.reach(len(self.data) + 1)
        prefix = np.zeros(len(self.data) + 1, dtype=_U64)
        np.cumsum((self.data.astype(_U64) + _U64(1)) * _Powers.up[: len(self.data)], out=prefix[1:])
        return mix64((prefix[self.ends] - prefix[self.starts]) * _Powers.down[self.starts])

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` consecutive words of one text."""
        run, left = self._runs(n)
        at = np.flatnonzero(left >= n)
        return at, mix64(run[at])

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, and where each text's runs begin.

        A text with fewer words, but not none, has its whole word sequence as its one run.
        """
        run, left = self._runs(n)
        counts = self.counts
        keep = left >= n
        keep[self.first[np.flatnonzero((counts > 0) & (counts < n))]] = True
        begin = np.concatenate([[0], np.cumsum(np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64)))])
        return mix64(run[keep]), begin

    def _runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For every word: a hash of it and the up to n - 1 next words, and the words left in its text."""
        h = self.hashes()
        run = np.zeros(len(h), dtype=_U64)
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(h))
        for j in range(min(n, len(h))):
            part = mix64(h[j:] + _U64(j + 1))
            inside = left[: len(h) - j] > j
            run[: len(h) - j][inside] += part[inside] * _U64(2 * j + 1)
        return run, left


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row borders in them); a null text counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(borders, borders[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, raw[borders[row] : borders[end]], borders[row : end + 1] - borders[row]
        row = end


def find_words(data: np.ndarray, borders: np.ndarray, kind: np.ndarray) -> Words:
    """Words of lower-cased texts whose bytes ``kind`` marks; no word crosses a text's border."""
    data = LOWER[data]
    inside = kind[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[borders] = False
    after[borders] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, borders))
