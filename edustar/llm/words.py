"""Vectorised word splitting and hashing, shared by the operators that look at words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are found and hashed for a whole Arrow array
of texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE_BYTES = (9, 10, 11, 12, 13, 32)
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits of the result depend on all bits of the input."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the offsets between them (null: empty)."""
    array = pa.concat_arrays([c for c in texts.chunks]) if isinstance(texts, pa.ChunkedArray) else texts
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    if len(array) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut an array into runs of rows holding about ``limit`` bytes (one row at least)."""
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


@dataclass
class Words:
    """The words of several texts: where each starts and ends, its 64-bit hash, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i holds the words first[i] : first[i + 1]


class WordHasher:
    """Finds and hashes words. A word's hash depends on its bytes only."""

    def __init__(self, lower: bool = True):
        self.space = np.zeros(256, bool)
        self.space[list(SPACE_BYTES)] = True
        self.fold = np.arange(256, dtype=np.uint8)
        if lower:
            self.fold[65:91] += 32
        self._grow(SEGMENT_BYTES)

    def _grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            out = np.full(size, base, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        self.powers = powers(MULTIPLIER)
        self.inverses = powers(pow(MULTIPLIER, -1, 1 << 64))

    def __call__(self, texts: pa.Array) -> Words:
        data, bounds = text_bytes(texts)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~self.space[data]
        edge = np.zeros(len(data) + 1, bool)  # words end where their text ends
        edge[bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return Words(starts, ends, self._hash(data, starts, ends), np.searchsorted(starts, bounds))

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """sum((byte + 1) * multiplier ** place) of each word, from running sums over segments of the data."""
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            base = starts[at]
            stop = max(at + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, "right")))
            size = int(ends[stop - 1] - base)
            if size > len(self.powers):
                self._grow(size)
            sums = np.zeros(size + 1, np.uint64)
            values = self.fold[data[base : base + size]].astype(np.uint64) + np.uint64(1)
            np.cumsum(values * self.powers[:size], dtype=np.uint64, out=sums[1:])
            out[at:stop] = (sums[ends[at:stop] - base] - sums[starts[at:stop] - base]) * self.inverses[starts[at:stop] - base]
            at = stop
        return mix(out)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the number of the word each run begins with.

    A text of fewer words has no run.
    """
    last = np.repeat(words.first[1:], np.diff(words.first))
    begins = np.flatnonzero(np.arange(len(last)) + width <= last)
    out = np.zeros(len(begins), np.uint64)
    for place in range(width):
        out = out * np.uint64(MULTIPLIER) + words.hashes[begins + place]
    return mix(out), begins


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte by byte, so that the high bytes compress to almost nothing."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """The hashes that ``pack_sorted`` was given."""
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1), dtype=np.uint64)


def hash_ranges(values: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Which slice of sorted hashes falls into each of ``parts`` equal ranges; empty ones are left out."""
    edges = np.array([n * (1 << 64) // parts for n in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(values, edges).tolist(), len(values)]
    for n, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        if stop > start:
            yield n, start, stop
