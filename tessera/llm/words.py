"""Words and word shingles of whole text batches, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Every function here works on one Arrow batch inside
a task. Long batches are cut into slices of a few megabytes, so memory stays
bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
_MASK = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_LONG_WORD = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their bytes, and where each one starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in order. ``bounds[d]:bounds[d + 1]`` are those of text ``d``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes, never inside a text.

    Null texts appear as empty ones.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()  # workers outlive their tasks and would keep it


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and leave every other byte."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Locate the words of every text in ``data``."""
    n = len(data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.ones(n + 1, dtype=bool)
    before[1:] = ~inside
    after = np.ones(n + 1, dtype=bool)
    after[:n] = ~inside
    starts = np.flatnonzero(inside & (before[:n] | edge[:n]))
    ends = np.flatnonzero(inside & (after[1:] | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, which depends on the bytes alone."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    live = np.flatnonzero((lengths > 0) & (lengths <= _LONG_WORD))
    at = 0
    while len(live):
        left = lengths[live] - at
        part = eight[starts[live] + at] & _MASK[np.minimum(left, 8)]
        hashes[live] = mix(hashes[live] ^ part) + np.uint64(0x9E3779B97F4A7C15)
        at += 8
        live = live[left > 8]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values that start at each position (order matters)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD1342543DE82EF95) + hashes[k : k + n]
    return mix(total)
