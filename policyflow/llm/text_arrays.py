"""Words and hashes of many texts at once, as numpy arrays.

Python tasks receive texts in Arrow batches.  These helpers look at the bytes
of a whole batch together, so hashing costs a few array passes instead of a
Python step per word.  All hashes are 64 bits wide and depend only on content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(
    0, 2**64, 256, dtype=np.uint64, endpoint=False)

# Word separators: space, tab, line feed, vertical tab, form feed, return.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# The multiplicative inverse of _ODD modulo 2**64.
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_KEPT_POWERS = 1 << 23
_powers_of: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of `base`; up to 64 MB of them are kept for the task's next batches."""
    known = _powers_of.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= _KEPT_POWERS:
            _powers_of[base] = known
    return known[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 offsets; nulls are empty."""
    large = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(large).fill_null(b"" if large == pa.large_binary() else "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _TO_LOWER[data]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span; equal bytes give equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_ODD, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of 64-bit codes follows; one more than there are codes."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_ODD, len(codes)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of codes from `starts` to `ends`."""
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def rolling_hashes(codes: np.ndarray, length: int, sums: np.ndarray | None = None) -> np.ndarray:
    """A hash of each run of `length` consecutive 64-bit codes (len - length + 1 of them)."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = running_sums(codes) if sums is None else sums
    return mix((sums[length:] - sums[:n]) * _powers(_INVERSE, n))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


class Words:
    """The words of a batch of texts: maximal runs of bytes other than separators.

    `starts` and `ends` are byte positions in `data`; the words of text i are
    numbered `first[i]` to `first[i + 1]`.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.offsets = utf8(column)
        if lower:
            self.data = lower_ascii(self.data)
        word = _IS_WORD[self.data]
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(word))]
        begins[inner] = word[inner]
        stops[inner - 1] = word[inner - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def in_runs(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which windows of `length` items lie inside one run; `first` holds the run bounds."""
    n = max(total - length + 1, 0)
    inside = np.zeros(n + 1, dtype=np.int64)
    lows, highs = first[:-1], first[1:] - length + 1
    full = highs > lows
    np.add.at(inside, lows[full], 1)
    np.add.at(inside, np.minimum(highs[full], n), -1)
    return np.cumsum(inside[:n]) > 0


_PLACE_BITS = 24
_SEGMENT = 1 << 17


def minimum_positions(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` values the position of its least one, leftmost on ties.

    Compares the upper 40 bits, so equal windows always choose alike.  The least
    of 2k values comes from two halves of k; segments keep that in cache.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    out = np.empty(n, dtype=np.int64)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    step = max(_SEGMENT, width)
    places = np.arange(min(step + width, len(values)), dtype=np.uint64)
    for at in range(0, n, step):
        part = values[at:at + step + width - 1]
        best, span = (part & ~low) | places[:len(part)], 1
        while span * 2 <= width:
            best = np.minimum(best[:-span], best[span:])
            span *= 2
        size = len(part) - width + 1
        out[at:at + size] = (np.minimum(best[:size], best[width - span:width - span + size]) & low) + np.uint64(at)
    return out


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Which items a window of `length` covers; `starts` marks, for each item, windows that begin there."""
    ends = np.zeros(len(starts) + 1, dtype=np.int64)
    at = np.flatnonzero(starts)
    ends[at] += 1
    np.subtract.at(ends, np.minimum(at + length, len(starts)), 1)
    return np.cumsum(ends[:-1]) > 0


def spread(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column as (row number, value) pairs; null lists have none."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()
