"""Texts of an Arrow batch as NumPy arrays: words, word hashes and shingles, without a Python loop per word.

A word is a maximal run of characters other than the space and the controls 0x09 to 0x0D.
Hashes have 64 bits and are the same on every machine. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20  # text that is worked on at once; one longer text makes a slice of its own
_PIECE = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least n of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _PIECE + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of units[start:end] for spans in ascending order."""
    out = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, first + _PIECE, "right")))
        part = units[first : int(ends[stop - 1])].astype(np.uint64)
        part += np.uint64(1)
        part *= powers(_BASE, len(part))[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        low, high = starts[at:stop] - first, ends[at:stop] - first
        out[at:stop] = mix((sums[high] - sums[low]) * powers(inverse, len(part) + 1)[low] + (high - low).astype(np.uint64))
        at = stop
    return out


def string_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of large strings, nulls as empty strings."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


class Texts:
    """The bytes of several texts, one after the other; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, column: pa.Array):
        column = column if pa.types.is_large_binary(column.type) else string_column(column)
        buffers = column.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the number of words before it (one entry more than texts)."""
        solid = ~_IS_SPACE[self.data]
        edge = np.empty(len(solid) + 1, bool)
        edge[0] = edge[-1] = True
        edge[1:-1] = ~(solid[1:] & solid[:-1])
        edge[self.offsets] = True
        starts = np.flatnonzero(edge[:-1] & solid)
        ends = np.flatnonzero(edge[1:] & solid) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every word, with A to Z in lower case if asked for, and the number of words before each text."""
        starts, ends, before = self.words()
        return hash_spans(LOWER[self.data] if lower else self.data, starts, ends), before


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words; of the whole sequence if it is shorter; none without words."""
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64)
    size = min(size, n)
    out = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        out *= np.uint64(0xD1342543DE82EF95)
        out += words[k : n - size + 1 + k]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts of whole rows with about SLICE_BYTES of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def by_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch | None], column: str = "text") -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: apply `work` to one slice of rows after the other."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                out = work(part)
                if out is not None and out.num_rows:
                    yield out

    return run
