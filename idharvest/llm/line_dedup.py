"""Reversible removal of lines that several documents share.

The index holds one reference for each line and document that has it. From these come exact
counts, so documents can be added to and taken out of the index at any time, and a line that
falls below the limit comes back. Lines at or above the limit are also in cuckoo filters, one
for each shard of the lines. The filters are far smaller than the counts and say for most lines
of a text that they stay; only the others are looked up in the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idharvest.llm.own_columns import keeps_own_columns
from idharvest.llm.textarrays import LOWER, Texts, by_slice, hash_spans, mix
from idharvest.session import shared_dir

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARD_LINES = 500_000  # about
FILTER_BYTES = 64 << 20  # larger filters aren't sent to the workers; then every line is looked up in the counts
SLOTS = 4


class CuckooFilter:
    """A set of 64-bit hashes that may take a hash for a member, but never misses one. Members can be removed."""

    def __init__(self, capacity: int = 0, table: np.ndarray | None = None):
        buckets = 1 << max(1, int(capacity / SLOTS / 0.8)).bit_length()
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else table

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The fingerprint of each hash, never 0, and its two buckets."""
        mask = np.uint64(len(self.table) - 1)
        prints = ((hashes >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        one = hashes & mask
        return prints, one.astype(np.int64), (one ^ (mix(prints.astype(np.uint64)) & mask)).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        prints, one, two = self.places(hashes)
        return (self.table[one] == prints[:, None]).any(1) | (self.table[two] == prints[:, None]).any(1)

    def add(self, hashes: np.ndarray) -> None:
        """Add each hash once; the table grows to take them all."""
        waiting = np.asarray(hashes, np.uint64)
        for mark, one, two in zip(*(x.tolist() for x in self.places(waiting)), strict=True):
            if not self._settle(mark, one, two):
                raise OverflowError("the filter is full")

    def _settle(self, mark: int, one: int, two: int) -> bool:
        mask = len(self.table) - 1
        for bucket in (one, two):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = two
        for turn in range(500):
            slot = turn % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket ^= int(mix(np.array([mark], np.uint64))[0]) & mask
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes that were added before."""
        for mark, *buckets in zip(*(x.tolist() for x in self.places(np.asarray(hashes, np.uint64))), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        capacity = len(hashes)
        while True:
            made = cls(capacity)
            try:
                made.add(hashes)
            except OverflowError:
                capacity = 2 * capacity + SLOTS
            else:
                return made


def line_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every line, trimmed and with A to Z in lower case, its length in characters, and the lines before each text."""
    texts = Texts(column)
    starts, ends, _ = texts.words()
    breaks = np.flatnonzero(texts.data == 10)
    number = np.arange(len(texts)) + np.searchsorted(breaks, texts.offsets[:-1])
    first = np.insert(breaks + 1, np.searchsorted(breaks, texts.offsets[:-1]), texts.offsets[:-1])
    last = np.r_[breaks, texts.offsets[1:]]
    last.sort(kind="stable")
    low, high = np.searchsorted(starts, first), np.searchsorted(ends, last, "right")
    filled = low < high
    begin, end = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    begin[filled], end[filled] = starts[low[filled]], ends[high[filled] - 1]
    keys = np.zeros(len(first), np.uint64)
    keys[filled] = hash_spans(LOWER[texts.data], begin[filled], end[filled])
    characters = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
    return keys, characters[end] - characters[begin], np.r_[number, len(first)]


def references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(line, doc_id) for every distinct line of at least `min_chars` characters; rows without doc_id have none."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, size, before = line_keys(batch.column("text"))
        rows = pd.DataFrame({"line": keys.view(np.int64), "row": np.repeat(np.arange(len(before) - 1), np.diff(before))})[size >= min_chars].drop_duplicates()
        return pa.record_batch({"line": rows["line"].to_numpy(), "doc_id": batch.column("doc_id").take(pa.array(rows["row"].to_numpy()))})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    return rows.mapInArrow(by_slice(work), "line bigint, doc_id bigint")


def added(index: DataFrame, docs: DataFrame) -> DataFrame:
    """The references of an index once documents are added. Documents that it has already change nothing."""
    return index.union(references(docs)).distinct()


def removed(index: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The references of an index once the documents with these ids are taken out."""
    return index.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select("line", "doc_id")


def shared_lines(index: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(line, n_documents, keeper): the lines that enough documents refer to; the keeper has the largest id."""
    counts = index.groupBy("line").agg(F.count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_documents") >= min_documents)


def filters(shared: DataFrame) -> DataFrame:
    """(shard, shards, buckets): the cuckoo filter of each shard of the shared lines."""
    shards = 1 + shared.count() // SHARD_LINES

    def build(lines: pa.Table) -> pa.Table:
        hashes = lines["line"].to_numpy()
        return pa.table({"shard": [int(hashes[0] % shards)], "shards": [shards], "buckets": [CuckooFilter.of(np.unique(hashes).view(np.uint64)).table.tobytes()]})

    return shared.groupBy(F.pmod("line", F.lit(shards))).applyInArrow(build, "shard bigint, shards bigint, buckets binary")


def possibly_shared(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of `lines` (line, doc_id) that the filters `known` may hold; all rows if the filters are too large to send."""
    size = known.agg(F.sum(F.octet_length("buckets"))).first()[0]
    if size is None or size > FILTER_BYTES:
        return lines if size else lines.limit(0)
    sent = lines.sparkSession.sparkContext.broadcast([tuple(r) for r in known.collect()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = [(shard, n, CuckooFilter(table=np.frombuffer(b, np.uint16).reshape(-1, SLOTS))) for shard, n, b in sent.value]
        for batch in batches:
            keys = batch.column("line").to_numpy()
            held = np.zeros(len(keys), bool)
            for shard, n, members in shards:
                own = np.flatnonzero(keys % n == shard)
                held[own] = members.holds(keys[own].view(np.uint64))
            yield batch.filter(pa.array(held))

    return lines.mapInArrow(run, lines.schema)


def without_lines(docs: DataFrame, gone: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """`docs` without the lines that `gone` (doc_id, line) lists for them, with _n_lines before that and _n_dropped."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("_gone")
        keys, size, before = line_keys(batch.column("text"))
        dropped = np.zeros(batch.num_rows, np.int64)
        texts = batch.column("text").to_pylist()
        for row in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)).tolist():
            own = slice(before[row], before[row + 1])
            stays = ~np.isin(keys[own].view(np.int64), lists[row].values.to_numpy()) | (size[own] < min_chars)
            dropped[row] = (~stays).sum()
            if dropped[row]:
                texts[row] = "\n".join(line for line, stay in zip(texts[row].split("\n"), stays.tolist(), strict=True) if stay)
        columns = {n: pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names if n != "_gone"}
        return pa.record_batch(columns | {"_n_lines": np.diff(before), "_n_dropped": dropped})

    lists = gone.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone"))
    rows = docs.withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([*rows.schema.fields, T.StructField("_n_lines", T.LongType()), T.StructField("_n_dropped", T.LongType())])
    return rows.join(lists, rows.doc_id == lists._id, "left").drop("_id").mapInArrow(by_slice(work), schema)


@keeps_own_columns
def deduplicated(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, index: DataFrame | None = None) -> DataFrame:
    """`docs` (doc_id, text, others) without shared lines, with _n_lines before that and _n_dropped.

    Lines are compared without white space at both ends and with A to Z in lower case. One of at least
    `min_chars` characters that at least `min_documents` documents of the index hold stays only in the
    document with the largest id, all of its occurrences there. `index` has the references to go by, those of `docs` if
    there is none. A null text has one empty line and stays null. Rows with the same doc_id are one
    document; a row without doc_id counts for no line and keeps all of its lines.
    """
    shared_dir(docs.sparkSession)
    own = references(docs, min_chars)
    if index is None:
        index = own = own.checkpoint()
    shared = shared_lines(index, min_documents).checkpoint()
    found = possibly_shared(own, filters(shared)).join(shared, "line").where("doc_id <> keeper")
    return without_lines(docs, found.select("doc_id", "line"), min_chars)
