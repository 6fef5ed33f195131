"""Array helpers over Arrow text columns: words, hashes of words, hashes of word windows.

The texts of a batch lie end to end in one byte buffer, so splitting and hashing run as a
few array passes over that buffer instead of a Python loop over words.  Hashes are
polynomials modulo 2**64 with an odd base: the hash of any stretch is a difference of prefix
sums, multiplied by the inverse power of its start.
"""

from __future__ import annotations

import contextlib
import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of up to this many bytes, which bounds a task's memory.  Tables of powers, which
#: need one entry more and grow in powers of two, just hold a slice.
SLICE_BYTES = (2 << 20) - 1

#: Tab, line feed, vertical tab, form feed, carriage return and space separate words.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_tables: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse modulo 2**64."""
    if len(_tables.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _tables[name] = np.multiply.accumulate(factors)
    return _tables["up"][:n], _tables["down"][:n]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any stretch of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from each ``start`` to before each ``end``, wherever they lie."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def window_hash(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` values; run i starts at value i."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    start = np.arange(count)
    return span_hash(prefix_hash(values), start, start + size)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, as input of ``prefix_hash``."""
    return _BYTE_VALUES[data]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each row's start (one more than rows); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def give_back() -> None:
    """Return freed memory to the system, since workers stay alive between tasks and several share a machine."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        with contextlib.suppress(AttributeError):  # C libraries other than GNU's have no such function
            ctypes.CDLL(None).malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of about ``size`` bytes of text; a longer text comes alone.

    After the last one, memory that the task has freed goes back to the system.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = utf8(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
        del batch
    give_back()


class Words:
    """The words of a batch of texts: maximal runs of bytes that are not ``apart``, ASCII white space by default.

    ``start`` and ``end`` are byte positions in ``data``, ``doc`` the row of each word and
    ``first`` the index of each row's first word (one more than rows).
    """

    def __init__(self, column: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE):
        data, self.offsets = utf8(column)
        self.data = _LOWER[data] if lower else data
        rows = len(self.offsets) - 1
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~apart[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        self.start = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        self.end = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(rows), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hash(prefix_hash(byte_values(self.data)), self.start, self.end)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies in one text."""
        hashes = window_hash(self.hashes(), size)
        inside = np.flatnonzero(self.doc[:len(hashes)] == self.doc[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
        return inside, hashes[inside]
