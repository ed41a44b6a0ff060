"""Documents whose word shingles overlap: an exact Jaccard join on parity sketches.

The shingles of a document are dealt by their hash into the words of a sketch, and each
word is the XOR of its shingles. A shingle that only one of two documents holds changes
one word, so the number of words that differ is at most the size of the symmetric
difference. Documents of a and b shingles with a Jaccard similarity of p differ in at most
(a + b)(1 - p) / (1 + p) shingles. If each publishes one word more than that, in an order
that depends only on a word's content, the two have a published word in common:
of the two last-published words take the higher-ranked; the document that ends there
shares one of its words with the other, which ranks as high and so was published by both.

Sketches have the same length within a band of sizes. A document is in the band of its
size, and in the next one if a larger partner may lie there. Common words give candidate
pairs, and every pair is verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idharvest.llm.own_columns import keeps_own_columns
from idharvest.llm.textarrays import Texts, by_slice, mix, shingles
from idharvest.plans.components import connected_roots
from idharvest.session import shared_dir

WORDS = 5
PERCENT = 80
BITS = 1024  # of the sketch that a candidate pair is compared by first
BLOCK = 1000  # nodes of a word that are compared in one task
ALL_PAIRS = 8  # documents with a common sketch word that are all paired at once


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a batch."""
    words, before = Texts(batch.column("text")).word_hashes()
    for k in range(len(before) - 1):
        yield np.unique(shingles(words[before[k] : before[k + 1]], size))


def set_id(members: np.ndarray) -> int:
    """A number that stands for a set of shingles; 0 for the empty set."""
    return int((mix(members).sum() + np.uint64(len(members))).astype(np.int64)) if len(members) else 0


def sketch_words(members: np.ndarray, percent: int) -> np.ndarray:
    """The published words of a set's parity sketches, as hashes of band, place and content."""
    size = len(members)
    largest = size * 100 // percent
    differing = lambda partner: (size + partner) * (100 - percent) // (100 + percent)
    out = []
    band = size.bit_length()
    for band in range(band, largest.bit_length() + 1):
        top = (1 << band) - 1
        publish = differing(min(largest, top)) + 1
        length = 2 * top * (100 - percent) // (100 + percent) + 1
        length += length // 4
        place = ((members >> np.uint64(32)) * np.uint64(length)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        content = np.bitwise_xor.reduceat(mix(members), first)
        held, place = np.diff(np.r_[first, size]), place[first]
        if len(place) < publish:
            empty = np.setdiff1d(np.arange(length, dtype=np.uint64), place)
            content, held, place = np.r_[content, np.zeros(len(empty), np.uint64)], np.r_[held, np.zeros(len(empty), int)], np.r_[place, empty]
        word = mix(content + mix(place * np.uint64(64) + np.uint64(band)))
        if len(word) > publish:
            rank = (np.minimum(held, 255).astype(np.uint64) << np.uint64(56)) | (word >> np.uint64(8))
            word = word[np.argpartition(rank, len(rank) - publish)[-publish:]]
        out.append(word)
    return np.concatenate(out)


def parity_bits(members: np.ndarray) -> np.ndarray:
    """A sketch of BITS bits in which each shingle turns one over, as 64-bit numbers."""
    turned = np.bincount((mix(members) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(turned.astype(np.uint8)).view(np.int64)


def _signatures(size: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [(set_id(s), len(s)) for s in shingle_sets(batch, size)]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "node": pa.array([x[0] for x in sets], pa.int64()), "n_shingles": pa.array([x[1] for x in sets], pa.int64())})

    return by_slice(work)


def _published(size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            words, nodes = [], []
            for members in shingle_sets(batch, size):
                node = set_id(members)
                if node and node not in seen:
                    seen.add(node)
                    words.append(sketch_words(members, percent))
                    nodes.append(np.full(len(words[-1]), node, np.int64))
            return pa.record_batch({"word": np.concatenate(words).view(np.int64), "node": np.concatenate(nodes)}) if words else None

        yield from by_slice(work)(batches)

    return run


def _sets(size: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch, size))
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        bits = np.concatenate([parity_bits(s) for s in sets])
        return pa.record_batch(
            {
                "node": pa.array([set_id(s) for s in sets], pa.int64()),
                "bits": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (BITS // 64), bits),
                "members": pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
            }
        )

    return by_slice(work)


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by word and node: (a, b) for all pairs under a word that few hold, (word, b) for the nodes of the other words."""
    words, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = None  # a word that many hold, while its rows come in
    null = lambda x: pa.nulls(len(x), pa.int64())
    for batch in batches:
        words = np.r_[words, batch.column("word").to_numpy()]
        nodes = np.r_[nodes, batch.column("node").to_numpy()]
        new = np.r_[True, (words[1:] != words[:-1]) | (nodes[1:] != nodes[:-1])][: len(words)]
        words, nodes = words[new], nodes[new]
        if not len(words):
            continue
        first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        count = np.diff(np.r_[first, len(words)])
        if words[0] == wide:
            count[0] += ALL_PAIRS
        done = len(words)
        if count[-1] > ALL_PAIRS:
            wide = words[-1]
        else:
            done = first[-1]
        held = np.repeat(count, np.diff(np.r_[first, len(words)]))[:done]
        many = held > ALL_PAIRS
        yield pa.record_batch({"word": words[:done][many], "a": null(nodes[:done][many]), "b": nodes[:done][many]})
        yield from _pairs(words[:done][~many], nodes[:done][~many])
        words, nodes = words[done:], nodes[done:]
    yield from _pairs(words, nodes)


def _pairs(words: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for apart in range(1, min(ALL_PAIRS, len(words))):
        at = np.flatnonzero(words[apart:] == words[:-apart])
        yield pa.record_batch({"word": pa.nulls(len(at), pa.int64()), "a": nodes[at], "b": nodes[at + apart]})


def _pivots(wide: DataFrame) -> DataFrame:
    """Pair the nodes of a word with one of them. Words use one of four orders, so that most choose the same few nodes."""
    order = F.struct(F.xxhash64("b", F.pmod("word", F.lit(4))), F.col("b").alias("a"))
    pivot = wide.groupBy("word").agg(F.min(order)["a"].alias("a"))
    return wide.join(pivot, "word").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _across(wide: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that have a word in common, aren't connected yet and whose sketches allow a link.

    The nodes of a word are compared in blocks of about BLOCK, each block with itself and every other,
    and only the pairs found leave a task. Nodes with several words in common are a pair under the first of them alone.
    """
    known = wide.join(roots.select(F.col("node").alias("b"), "root"), "b", "left").select("word", "b", F.coalesce("root", "b").alias("root"))
    split = known.groupBy("word").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("b").alias("held")).where("low < high")
    blocks = split.select("word", F.ceil(F.col("held") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int")
    rows = known.join(blocks, "word").select("word", "b", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = rows.select("word", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.col("b").alias("node"), "root", "own")
    words = wide.groupBy(F.col("b").alias("node")).agg(F.collect_set("word").alias("words"))
    rows = rows.join(sets.select("node", F.size("members").alias("n"), "bits").join(words, "node"), "node")
    rows = rows.withColumn("words", F.filter("words", lambda word: word < F.col("word")))

    def compare(group: pa.Table) -> pa.Table:
        node, root, size, own = (group[c].to_numpy() for c in ("node", "root", "n", "own"))
        bits = group["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        earlier = group["words"].combine_chunks()
        _, which = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
        has = np.zeros((len(node), which.max(initial=0) + 1), bool)
        has[np.repeat(np.arange(len(node)), earlier.value_lengths().to_numpy()), which] = True
        has = np.packbits(has, axis=1)
        low, high = np.flatnonzero(own == group["low"][0].as_py()), np.flatnonzero(own == group["high"][0].as_py())
        a, b = [], []
        for some in np.array_split(low, -(-len(low) // 64)) if len(low) else []:
            differing = np.bitwise_count(bits[some, None] ^ bits[None, high]).sum(2, dtype=np.int64)
            allowed = (size[some, None] + size[None, high]) * (100 - percent)
            i, j = np.nonzero((differing * (100 + percent) <= allowed) & (root[some, None] != root[None, high]))
            i, j = some[i], high[j]
            first = np.concatenate([np.zeros(0, bool), *(~(has[i[k : k + 4096]] & has[j[k : k + 4096]]).any(1) for k in range(0, len(i), 4096))])
            first &= (own[i] != own[j]) | (node[i] < node[j])
            a.append(node[i[first]])
            b.append(node[j[first]])
        a, b = np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return rows.groupBy("word", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets of shingles are similar enough. Sketches that differ in too many bits rule most others out."""

    def joined(pairs: DataFrame, column: str) -> DataFrame:
        one = pairs.join(sets.select(F.col("node").alias("a"), F.col(column).alias("one"), F.size("members").alias("n")), "a")
        return one.join(sets.select(F.col("node").alias("b"), F.col(column).alias("two"), F.size("members").alias("m")), "b")

    turned = F.zip_with("one", "two", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(turned, F.lit(0), lambda total, x: total + x)
    near = joined(pairs, "bits").where(differing * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)).select("a", "b").distinct()
    common = F.size(F.array_intersect("one", "two"))
    return joined(near, "members").where(common * (100 + percent) >= (F.col("n") + F.col("m")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text and any other columns).

    Two documents are linked if their sets of distinct `size`-word shingles (A to Z in lower case)
    have a Jaccard similarity of at least `percent` / 100; component_id is the smallest doc_id that
    links lead to. A text of fewer words is one shingle. A null text, or one without words, has no
    shingle and keeps its own doc_id. Repeated rows are linked with each other. A row without doc_id
    takes part in links, and its component_id is null only if no linked row has an id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = docs.mapInArrow(_signatures(size), "doc_id bigint, node bigint, n_shingles bigint").checkpoint()
    words = docs.select("text").mapInArrow(_published(size, percent), "word bigint, node bigint")
    found = words.repartition("word").sortWithinPartitions("word", "node").mapInArrow(_candidates, "word bigint, a bigint, b bigint").distinct().checkpoint()
    wide = found.where("word is not null").select("word", "b")
    pairs = found.where("word is null").select("a", "b").union(_pivots(wide)).distinct().checkpoint()

    owner = rows.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    held = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(wide.select("b")).distinct()
    owner = owner.join(held, "node", "left_semi").select("doc_id").distinct()
    sets = docs.join(owner, F.equal_null(docs.doc_id, owner.doc_id), "left_semi").select("text").mapInArrow(_sets(size), "node bigint, bits array<bigint>, members array<bigint>").checkpoint()

    links = _verified(pairs, sets, percent).checkpoint()
    more = _verified(_across(wide, connected_roots(links), sets, percent), sets, percent)
    roots = connected_roots(links.union(more))
    rows = rows.join(roots, "node", "left").select("doc_id", "n_shingles", F.when(F.col("node") != 0, F.coalesce("root", "node")).alias("group"))
    first = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "group", "left").select("doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("component_id"))


@keeps_own_columns
def one_of_each(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` (doc_id, text, others) without near duplicates: of each group the smallest doc_id stays.

    Rows that repeat both id and text are one document. A row without doc_id is judged by a number made
    from its text.
    """
    text = F.xxhash64("text")
    rows = docs.withColumns({"_text": text, "_id": F.coalesce(F.col("doc_id").cast("bigint"), text)})
    groups = near_duplicates(rows.select(F.col("_id").alias("doc_id"), "text"), size, percent)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct()
    return rows.join(gone, "_id", "left_anti").dropDuplicates(["_id", "_text"]).select(*docs.columns)
