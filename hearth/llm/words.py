"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Nothing here loops over words in Python, so a task
handles tens of megabytes of text per second.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are handled in slices of about this many bytes, which bounds the arrays a task holds.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Small letters for capitals, and a space for ASCII punctuation and white space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_FOLD[[b for b in range(0x80) if not chr(b).isalnum()]] = 0x20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more entry at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text that together cover the column; a longer text stands alone."""
    if len(column) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text bytes in lower case with one space for each run of ASCII space and punctuation.

    Also returns where each text begins among them and each byte's place in the original bytes.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return data, bounds, np.zeros(0, np.int64)
    plain = _FOLD[data]
    # Capitals of the Latin-1 letters: C3 80 to C3 9E, but for the multiplication sign.
    plain[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 0x20
    space = plain == 0x20
    stays = np.ones(len(data), bool)
    stays[1:] = ~(space[1:] & space[:-1])
    begins = bounds[:-1][bounds[:-1] < len(data)]
    stays[begins] = ~space[begins]
    origin = np.flatnonzero(stays)
    return plain[origin], np.searchsorted(origin, bounds), origin


@dataclass
class Words:
    """Words of a run of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are ``offsets[i]:offsets[i + 1]``; ``bounds`` are the texts' own bytes.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, equal for equal words wherever they stand."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers_of(_BASE, n), out=sums[1:])
        words = (sums[self.ends] - sums[self.starts]) * _powers_of(_BASE_INVERSE, n + 1)[self.starts]
        return mixed(words + (self.ends - self.starts).astype(np.uint64))

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> Words:
    """Words of every text of an Arrow string array; a null text has none."""
    return words_in(*text_bytes(texts))


def words_in(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of texts given as bytes in a row and where each text begins."""
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    begins, stops = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
    first[begins] = solid[begins]
    last[stops] = solid[stops]
    starts = np.flatnonzero(first)
    return Words(data, bounds, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds))


def phrases(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the position of each run's first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words) - n + 1
    runs = words[:size].copy()
    for i in range(1, n):
        runs *= np.uint64(_BASE)
        runs += words[i : i + size]
    inside = np.ones(len(words), bool)
    for back in range(1, n):
        ends = offsets[1:] - back
        inside[ends[ends >= offsets[:-1]]] = False
    at = np.flatnonzero(inside[:size])
    return mixed(runs[at]), at
