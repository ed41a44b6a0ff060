"""Passages that occur in several documents, found byte by byte through a prefix-free parse.

A rolling hash over GRAM bytes cuts every text into phrases: within any string of LENGTH bytes the
smallest hash is a trigger, so equal strings are cut at the same place wherever they stand. The
phrases of a trigger are the LENGTH-byte strings it was chosen for, one stretch of text. The
dictionary of triggers is small next to the text. Triggers that one document alone has can't
belong to a repeated string, and only the stretches at the others are put in order and compared.
Suffixes are ordered by trigger and by the hash of their first LENGTH bytes, not by letters, since
only the equality of these bytes matters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idharvest.llm.own_columns import keeps_own_columns
from idharvest.llm.textarrays import Texts, by_slice, mix

LENGTH = 50
GRAM = 16
TRIGGER_BITS = 48  # two triggers that are equal in these only cost a comparison more
BASE = 0xD6E8FEB86659FD93


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes from each place on."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(data) - length + 1, np.uint64)
    reach, done, block = 1, 0, data.astype(np.uint64) + np.uint64(1)
    while True:  # block has the hashes of `reach` bytes; those of the bits of `length` are put together
        if length & reach:
            out *= np.uint64(pow(BASE, reach, 1 << 64))
            out += block[done : done + len(out)]
            done += reach
        if done == length:
            return mix(out)
        block = block[:-reach] * np.uint64(pow(BASE, reach, 1 << 64)) + block[reach:]
        reach *= 2


def triggers(texts: Texts, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each trigger its hash, and the first and last start of the strings of `length` bytes that it was chosen for."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < length:
        return none, none, none
    grams = rolling(texts.data, gram)
    bits = np.uint64(len(grams).bit_length())
    low = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first is smaller
    window, reach = length - gram + 1, 1
    while reach * 2 <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if window > reach:
        low = np.minimum(low[: len(low) - (window - reach)], low[window - reach :])
    chosen = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.ones(len(chosen) + length, bool)  # false where a string would reach into the next text
    for end in texts.offsets[1:-1].tolist():
        whole[max(0, end - length + 1) : end] = False
    whole = whole[: len(chosen)]
    new = np.r_[True, (chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1])]
    new[texts.offsets[texts.offsets < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(chosen)] - 1
    first, last = first[whole[first]], last[whole[first]]
    return (grams[chosen[first]] >> np.uint64(64 - TRIGGER_BITS)).view(np.int64), first, last


def _dictionary(length: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        found, first, _ = triggers(texts, length)
        rows = pa.record_batch({"trigger": found, "doc_id": batch.column("doc_id").take(pa.array(np.searchsorted(texts.offsets, first, "right") - 1))})
        return rows.filter(rows.column("doc_id").is_valid())

    return by_slice(work)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Batches of sorted rows, each with whether its first trigger continues the last one of the batch before."""
    before = None
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("trigger")[0].as_py() == before
            before = batch.column("trigger")[-1].as_py()


def _in_several(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by trigger and doc_id: the rows of triggers that at least two documents have."""
    held, several = None, False  # the first row of the open trigger, and whether a second document has come
    for batch, continued in _runs(batches):
        trigger, doc = batch.column("trigger").to_numpy(), batch.column("doc_id").to_numpy()
        if held is not None and not several:
            trigger, doc = np.r_[held[0], trigger], np.r_[held[1], doc]
        fresh = np.r_[True, (trigger[1:] != trigger[:-1]) | (doc[1:] != doc[:-1])]
        trigger, doc = trigger[fresh], doc[fresh]
        first = np.flatnonzero(np.r_[True, trigger[1:] != trigger[:-1]])
        count = np.diff(np.r_[first, len(trigger)])
        if continued and several:
            count[0] += 2
        shared = np.repeat(count > 1, np.diff(np.r_[first, len(trigger)]))
        several = bool(count[-1] > 1)
        held = (trigger[-1], doc[-1])
        yield pa.record_batch({"trigger": trigger[shared], "doc_id": doc[shared]})


def _stretches(length: int):
    """The bytes around the triggers that are listed for a text. A place is the text's mark and the offset in it."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        found, first, last = triggers(texts, length)
        row = np.searchsorted(texts.offsets, first, "right") - 1
        begin = np.searchsorted(row, np.arange(len(texts) + 1))
        lists = batch.column("_triggers")
        known = np.zeros(len(found), bool)
        for k in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)).tolist():
            known[begin[k] : begin[k + 1]] = np.isin(found[begin[k] : begin[k + 1]], lists[k].values.to_numpy())
        found, first, last, row = found[known], first[known], last[known], row[known]
        size = last - first + length
        ends = np.r_[0, np.cumsum(size)]
        data = texts.data[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        stretch = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        place = (batch.column("_mark").to_numpy()[row] << 32) + first - texts.offsets[row]
        return pa.record_batch({"trigger": found, "doc_id": batch.column("doc_id").take(pa.array(row)), "place": place, "stretch": stretch})

    return by_slice(work)


def _earlier(length: int):
    """From stretches sorted by trigger and doc_id: (doc_id, place, until) of runs of strings that a smaller doc_id has."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # strings of the open trigger, with the smallest doc_id
        for batch, continued in _runs(batches):
            stretches = Texts(batch.column("stretch").cast(pa.large_binary()))
            hashes = rolling(stretches.data, length)
            size = np.diff(stretches.offsets) - length + 1
            row = np.repeat(np.arange(len(size)), size)
            inside = np.arange(len(row)) - np.repeat(np.r_[0, np.cumsum(size)[:-1]], size)
            hashes = hashes[stretches.offsets[row] + inside]
            doc = batch.column("doc_id").to_numpy()[row]
            known = len(seen) if continued else 0
            every, docs = np.r_[seen[:known], hashes], np.r_[owner[:known], doc]
            unique, at, which = np.unique(every, return_index=True, return_inverse=True)  # the first has the smallest doc_id
            repeated = docs[at][which][known:] < doc
            last = batch.column("trigger").to_numpy() == batch.column("trigger")[-1].as_py()
            open_ = np.unique(which[np.r_[np.full(known, last[0]), last[row]].astype(bool)])
            seen, owner = unique[open_], docs[at][open_]
            edge = np.flatnonzero(repeated & ~np.r_[False, repeated[:-1] & (row[1:] == row[:-1])])
            stop = np.flatnonzero(repeated & ~np.r_[repeated[1:] & (row[1:] == row[:-1]), False])
            place = batch.column("place").to_numpy()[row[edge]] + inside[edge]
            yield pa.record_batch({"doc_id": doc[edge], "place": place, "until": place + (stop - edge) + length})

    return run


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        marks, lists = batch.column("_mark").to_numpy(), batch.column("_repeats")
        change = np.zeros(len(texts.data) + 1, np.int32)
        for k in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)).tolist():
            start, until = (lists[k].values.field(n).to_numpy() for n in ("place", "until"))
            own = start >> 32 == marks[k]
            for value, places in ((1, start[own]), (-1, until[own])):
                np.add.at(change, (places & 0xFFFFFFFF) + texts.offsets[k], value)
        copies = np.flatnonzero(batch.column("_copy").fill_null(False).to_numpy(zero_copy_only=False))
        np.add.at(change, texts.offsets[copies], 1)
        np.add.at(change, texts.offsets[copies + 1], -1)
        stays = np.cumsum(change)[:-1] == 0
        gone = np.r_[0, np.cumsum(~stays)]
        after = np.r_[True, stays][:-1]  # the byte before stays, or belongs to another text
        after[texts.offsets[texts.offsets < len(after)]] = True
        spans = np.r_[0, np.cumsum(~stays & after)]
        removed = gone[texts.offsets[1:]] - gone[texts.offsets[:-1]]
        ends = texts.offsets - gone[texts.offsets]
        kept = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(texts.data[stays])])
        columns = {n: batch.column(n) for n in batch.schema.names if n not in ("_mark", "_repeats", "_copy")}
        return pa.record_batch(columns | {"_kept": kept.cast(pa.binary()), "_n_removed": removed, "_n_spans": spans[texts.offsets[1:]] - spans[texts.offsets[:-1]]})

    yield from by_slice(work)(batches)


@keeps_own_columns
def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` (doc_id, text, others) with _kept, _n_removed and _n_spans.

    _kept has the UTF-8 bytes of the text without those that lie in a string of `length` bytes that
    also occurs in a document with a smaller doc_id. Strings are judged on the texts as they came and
    don't reach across texts. A null text counts as an empty one. A row without doc_id neither loses
    bytes nor takes them from others; rows with the same doc_id don't take from each other.
    """
    text = F.col("text").cast("string")
    rows = docs.withColumns({"text": text, "_mark": F.abs(F.hash(text).cast("bigint"))})
    by_id = lambda found: rows.join(found, F.col("doc_id") == F.col("_id"), "left")  # the texts are dealt by doc_id once for all three joins

    same = rows.groupBy(F.xxhash64("text").alias("_text"), "_mark", F.length("text").alias("_length")).agg(F.collect_set("doc_id").alias("_ids"))
    same = same.where("size(_ids) > 1").select("_mark", F.array_min("_ids").alias("_first"), F.explode("_ids").alias("_id")).where("_id > _first")
    copies = same.groupBy("_id").agg(F.collect_set("_mark").alias("_copied"))
    copied = F.coalesce(F.array_contains("_copied", F.col("_mark")), F.lit(False))

    originals = by_id(copies).where(~copied)
    dictionary = originals.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_dictionary(length), "trigger bigint, doc_id bigint")
    several = dictionary.repartition("trigger").sortWithinPartitions("trigger", "doc_id").mapInArrow(_in_several, dictionary.schema)
    lists = several.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("trigger").alias("_triggers"))
    listed = by_id(lists).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "_mark", "_triggers")
    found = listed.mapInArrow(_stretches(length), "trigger bigint, doc_id bigint, place bigint, stretch binary")
    found = found.repartition("trigger").sortWithinPartitions("trigger", "doc_id").mapInArrow(_earlier(length), "doc_id bigint, place bigint, until bigint")
    found = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("place", "until")).alias("_repeats"))

    out = [*(f for f in rows.schema.fields if f.name != "_mark"), T.StructField("_kept", T.BinaryType()), T.StructField("_n_removed", T.LongType()), T.StructField("_n_spans", T.LongType())]
    judged = by_id(found).drop("_id").join(copies, F.col("doc_id") == F.col("_id"), "left")
    judged = judged.withColumn("_copy", copied & (F.octet_length("text") >= length)).drop("_id", "_copied")
    return judged.mapInArrow(_without, T.StructType(out))
