"""Vectorised work on many whole texts at once, inside Spark tasks.

An Arrow column of texts is taken as one NumPy array of UTF-8 bytes plus offsets.  Words, their
64-bit hashes and word shingles of all texts then come from a few array operations.  Columns are cut
into runs of texts of about ``RUN_BYTES``, so the memory of a task does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: ASCII characters other than letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * RUN_BYTES), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_powers, _inverse_powers = _Powers(_BASE), _Powers(_BASE_INVERSE)


class StringHashes:
    """Hashes of any substring of an array of bytes, or of 64-bit word hashes, in constant time: equal parts, equal hash."""

    def __init__(self, data: np.ndarray):
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * _powers.upto(len(data)), out=self._sums[1:])
        self._inverse = _inverse_powers.upto(len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Texts:
    """Some texts end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def hashes(self) -> StringHashes:
        return StringHashes(self.data)

    def pieces(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every maximal run of bytes outside ``separator``, and the count per text."""
        inside = np.append(~separator[self.data], False)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[self.offsets] = inside[self.offsets]
        first[-1] = False
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[1:][self.offsets[1:] > 0] - 1
        last[cuts] = inside[cuts]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return start, end, np.diff(np.searchsorted(start, self.offsets))

    def word_hashes(self, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word in order, and the number of words per text."""
        start, end, counts = self.pieces(separator)
        return self.hashes.of(start, end), counts

    def shingles(self, size: int, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words in order, and their number per text.

        A text with fewer words has one shingle, its whole word sequence; one without words has none.
        """
        words, counts = self.word_hashes(separator)
        start = np.cumsum(counts) - counts
        short = (counts > 0) & (counts < size)
        # Short texts take part as if their first run were whole, and get its right hash afterwards.
        number = np.where(short, 1, np.maximum(counts - size + 1, 0))
        first = np.cumsum(number) - number
        place = np.arange(number.sum()) + np.repeat(start - first, number)
        runs = joined(np.concatenate((words, np.zeros(size, np.uint64))), size)[place]
        for i in np.flatnonzero(short):
            runs[first[i]] = joined(words[start[i] : start[i] + counts[i]], int(counts[i]))[0]
        return runs, number

    def shingle_sets(self, size: int, separator: np.ndarray = WHITE_SPACE) -> list[np.ndarray]:
        """Per text the sorted distinct hashes of its shingles."""
        runs, number = self.shingles(size, separator)
        return [np.unique(r) for r in np.split(runs, np.cumsum(number)[:-1])]


def joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbours; run i starts at i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[k : k + n])
    return out


def runs_of_texts(column: pa.Array, lower: bool = False, size: int = RUN_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut an Arrow column of strings into runs of about ``size`` bytes; yields the first row's index and the texts.  Null is empty."""
    binary = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    binary = binary.cast(pa.large_binary())
    if not len(binary):
        return
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(binary):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        part = data[offsets[row] : offsets[end]]
        yield row, Texts(LOWER[part] if lower else part, offsets[row : end + 1] - offsets[row])
        row = end


def lists_of(arrays: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.Array:
    """An Arrow list column with one array per row; unsigned hashes keep their bits."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64), kind))


def strings_at(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The parts of a byte array from each ``start`` to its ``end``, which must be valid UTF-8, as an Arrow column."""
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[place])).cast(pa.string())
