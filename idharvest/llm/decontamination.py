"""Benchmark passages in training documents: SimHash fingerprints of windows as long as the items.

For every length that a benchmark item has, each window of that many words can be compared
with the items of that length. A window's fingerprint takes each bit from a vote of its word
shingles, weighted by how often they occur. Fingerprints are cut into one more block than the
radius, so two within the radius agree in a block: looking up each block finds all of them.
The pairs found are then compared exactly, by the weighted Jaccard similarity of the shingles.

A window can only reach the threshold if it has that share of an item's shingles, so windows
with fewer shingles that occur in any item are passed over before the fingerprints are made.
A document somewhat shorter than an item can be that item cut short: it is one window as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idharvest.llm.textarrays import Texts, by_slice, shingles

WORDS = 5
PERCENT = 80
RADIUS = 15
ITEMS_AT_ONCE = 20_000  # about; more items are compared in several passes over the documents
WINDOWS_AT_ONCE = 4096
RESULT = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, distance bigint, similarity double"
FOUND = pa.schema([(n, pa.float64() if t == "double" else pa.int64()) for n, t in (c.split() for c in RESULT.split(", "))])

_BLOCKS = np.array_split(np.arange(64), RADIUS + 1)


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """The SimHash of each row of shingles; a shingle votes as often as it occurs."""
    n, length = windows.shape
    votes = np.unpackbits(np.ascontiguousarray(windows).view(np.uint8).reshape(n, length, 8), axis=2, bitorder="little").sum(1, dtype=np.int64)
    return np.packbits(votes * 2 > length, axis=1, bitorder="little").view(np.uint64)[:, 0]


def weighted_similarity(one: np.ndarray, two: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles in which each weighs as often as it occurs."""
    a, n = np.unique(one, return_counts=True)
    b, m = np.unique(two, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = int(np.minimum(n[i], m[j]).sum())
    return common / (len(one) + len(two) - common)


class Benchmark:
    """Items by their number of shingles, with an index from each block of a fingerprint to the items that have it."""

    def __init__(self, texts: list[str], size: int):
        words, before = Texts(pa.array(texts, pa.string())).word_hashes()
        self.sets = [shingles(w, size) if len(w) >= size else np.zeros(0, np.uint64) for w in np.split(words, before[1:-1])]
        self.size = size
        self.members = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.sets]))
        self.begins = np.zeros(1 << 16, bool)  # quickly passes over most shingles that no item has
        self.begins[self.members >> np.uint64(48)] = True
        self.by_length = {}
        for length in sorted({len(s) for s in self.sets if len(s)}):
            items = np.array([i for i, s in enumerate(self.sets) if len(s) == length])
            marks = fingerprints(np.stack([self.sets[i] for i in items]))
            index = []
            for block in _BLOCKS:
                values = self.block(marks, block)
                index.append({int(v): np.flatnonzero(values == v) for v in np.unique(values)})
            self.by_length[length] = items, marks, index

    @staticmethod
    def block(marks: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (marks >> np.uint64(bits[0])) & np.uint64((1 << len(bits)) - 1)

    def within_radius(self, marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item of this length within the radius: places of both, and distances."""
        _, own, index = self.by_length[length]
        found = []
        for block, held in zip(_BLOCKS, index, strict=True):
            values = self.block(marks, block)
            for value in np.unique(values).tolist():
                if value in held:
                    found.append((np.flatnonzero(values == value)[:, None] * len(own) + held[value]).ravel())
        window, item = np.divmod(np.unique(np.concatenate(found)), len(own)) if found else (np.zeros(0, np.int64),) * 2
        distance = np.bitwise_count(marks[window] ^ own[item]).astype(np.int64)
        near = distance <= RADIUS
        return window[near], item[near], distance[near]

    def shared(self, members: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        out = self.begins[members >> np.uint64(48)]
        at = np.flatnonzero(out)
        place = np.minimum(np.searchsorted(self.members, members[at]), len(self.members) - 1)
        out[at] = self.members[place] == members[at]
        return out

    def passages(self, members: np.ndarray, shared: np.ndarray, percent: int) -> list[tuple[int, int, int, int, float]]:
        """(item, first word, words, distance, similarity) of the best window for each item that a document holds."""
        counts = np.r_[0, np.cumsum(shared)]
        best = {}
        for length, (items, _, _) in self.by_length.items():
            width = min(length, len(members))
            if width * 100 < percent * length:
                break
            starts = np.flatnonzero((counts[width:] - counts[:-width]) * (100 + percent) >= percent * (width + length))
            for some in np.split(starts, range(WINDOWS_AT_ONCE, len(starts), WINDOWS_AT_ONCE)) if len(starts) else []:
                windows = members[some[:, None] + np.arange(width)]
                for window, item, distance in zip(*self.within_radius(fingerprints(windows), length), strict=True):
                    item = int(items[item])
                    similarity = weighted_similarity(windows[window], self.sets[item])
                    if similarity * 100 >= percent and similarity > best.get(item, (0,) * 5)[4]:
                        best[item] = item, int(some[window]), width + self.size - 1, int(distance), similarity
        return list(best.values())


def _search(items, size: int, percent: int):
    """For each batch, the passages found and the rows that they are in."""
    ids, texts = zip(*items.value, strict=True)
    benchmark = Benchmark(list(texts), size)

    def find(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int, float]]:
        words, before = Texts(batch.column("text")).word_hashes()
        if len(words) < size or not len(benchmark.members):
            return
        members = shingles(words, size)  # also those that reach into the next text, which are left out below
        shared = benchmark.shared(members)
        for row in np.unique(np.searchsorted(before, np.flatnonzero(shared), "right") - 1).tolist():
            own = slice(before[row], max(before[row], before[row + 1] - size + 1))
            for item, *rest in benchmark.passages(members[own], shared[own], percent):
                yield row, ids[item], *rest

    return find


def _hits(items, size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _search(items, size, percent)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            doc_ids = batch.column("doc_id")
            out = [dict(zip(FOUND.names, (doc_ids[row].as_py(), *rest), strict=True)) for row, *rest in find(batch)]
            return pa.RecordBatch.from_pylist(out, schema=FOUND) if out else None

        yield from by_slice(work)(batches)

    return run


def _clean(items, size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _search(items, size, percent)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            clean = np.ones(batch.num_rows, bool)
            clean[[row for row, *_ in find(batch)]] = False
            return batch.filter(pa.array(clean))

        yield from by_slice(work)(batches)

    return run


def _passes(benchmark: DataFrame) -> Iterator:
    """The items in shared lists of about ITEMS_AT_ONCE."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    passes = -(-items.count() // ITEMS_AT_ONCE)
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        if some:
            yield benchmark.sparkSession.sparkContext.broadcast([tuple(x) for x in some])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Where `docs` (doc_id, text) hold items of `benchmark` (item_id, text), whole or nearly so.

    One row for each document and item: (doc_id, item_id, first_word, n_words, distance, similarity) of
    the most similar window, the first of several; A to Z count as lower case. Windows have the item's
    number of words, or all words of a shorter document. Similarity is that of the `size`-word shingles, `percent` / 100 at least. Null texts
    and those of fewer than `size` words match nothing. Repeated documents are found once for each row;
    repeated items count once. An empty table on either side gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], RESULT)
    for items in _passes(benchmark):
        found = found.union(docs.mapInArrow(_hits(items, size, percent), RESULT))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` (text and any other columns) that hold no passage of `benchmark`."""
    for items in _passes(benchmark):
        docs = docs.mapInArrow(_clean(items, size, percent), docs.schema)
    return docs
