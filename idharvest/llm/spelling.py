"""Spelling variants: words that one letter more, less or other turns into a much more frequent word.

A trie of the words and one of the reversed words give every word beginning and every word ending a
number. A word without its letter i is the pair of numbers (beginning before i, ending after i), and a
whole word is such a pair at each of its cuts. So words with a pair in common are exactly those that a
skipped, inserted or replaced letter tells apart. At most one whole word and one word for each letter of
the alphabet have a pair in common, however frequent the words are. Beginnings and endings that only one
word has can't be in common, and their pairs are never made.

Words are numbered in their order, in as many tasks as they fill. The first word of each task is numbered
in advance, because only its beginnings can also occur in the tasks before.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idharvest.llm.textarrays import slices
from idharvest.session import shared_dir

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
TIMES = 10  # how much more frequent the right spelling is
HELD = 200_000  # different words that a task counts before it hands them on
TASK = 1 << 40  # numbers for each task


def _counted(shortest: int):
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    held.update(run.findall((text or b"").lower().decode("utf-8", "replace")))
                if len(held) > HELD:
                    yield pa.record_batch({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.record_batch({"word": pa.array(held, pa.string()), "n": pa.array(held.values(), pa.int64())})

    return count


def word_counts(docs: DataFrame, shortest: int = SHORTEST, column: str = "text") -> DataFrame:
    """(word, n) for the runs of Latin letters of at least `shortest` letters in whole texts, A to Z in lower case. Null texts have none."""
    texts = docs.select(F.col(column).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(_counted(shortest), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def common_letters(one: str, two: str) -> int:
    """Length of the longest common beginning."""
    n = min(len(one), len(two))
    if one[:n] == two[:n]:
        return n
    low, high = 0, n  # one[:low] is common, one[:high] isn't
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if one[low:middle] == two[low:middle] else (low, middle)
    return low


class Numbering:
    """Numbers of trie nodes for words that come in ascending order; a node is a beginning of one or more words.

    `first` is a word that is numbered already and not greater than any that comes, `last` one that isn't less.
    """

    def __init__(self, start: int, first: tuple[str, list[int]] = ("", [0]), last: tuple[str, list[int]] = ("", [0])):
        self.free = start
        self.word, self.nodes = first
        self.last = last

    def add(self, word: str) -> tuple[list[int], int]:
        """Numbers of the word's beginnings, from the empty one to the whole word, and how many letters the word before has in common."""
        common = common_letters(self.word, word)
        known = self.nodes[: common + 1]
        known += self.last[1][len(known) : common_letters(self.last[0], word) + 1]
        fresh = range(self.free, self.free + len(word) + 1 - len(known))
        self.free = fresh.stop
        self.word, self.nodes = word, [*known, *fresh]
        return self.nodes, common


def _numbered(words: DataFrame, text: str, nodes: str) -> DataFrame:
    """Add `nodes`, the numbers of the beginnings in column `text` that other words share, and `place`, which tells the order.

    The words must be distinct.
    """
    ordered = words.repartitionByRange(text).sortWithinPartitions(text).checkpoint()

    def first_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from itertools.islice((pa.record_batch({"word": b.column(0).slice(0, 1)}) for b in batches if b.num_rows), 1)

    starts = sorted(row.word for row in ordered.select(text).mapInArrow(first_word, "word string").collect())
    numbering = Numbering(1)
    spine = [(word, numbering.add(word)[0]) for word in starts] + [("", [0])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting, found, place = None, None, [], 0

        def written(rows: pa.RecordBatch) -> pa.RecordBatch:
            shared = [own[: max(before, after) + 1] for (own, before), (_, after) in zip(found, found[1:])]
            columns = dict(zip(rows.schema.names, rows.columns))
            return pa.record_batch(columns | {nodes: pa.array(shared, pa.list_(pa.int64())), "place": pa.array(range(place, place + rows.num_rows), pa.int64())})

        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(text).to_pylist()
            if trie is None:
                task = bisect_right(starts, texts[0])
                place = task * TASK
                trie = Numbering(max(place, numbering.free), spine[task - 1], spine[task])
            found += map(trie.add, texts)
            rows = pa.concat_batches([waiting, batch]) if waiting else batch
            yield written(rows.slice(0, rows.num_rows - 1))
            place += rows.num_rows - 1
            waiting, found = rows.slice(rows.num_rows - 1), found[-1:]
        if waiting:
            found.append(trie.add(trie.last[0]))
            yield written(waiting)

    schema = [f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema]
    return ordered.mapInArrow(run, ", ".join([*schema, f"{nodes} array<bigint>", "place bigint"]))


def _pairs(words: DataFrame) -> DataFrame:
    """(beginning, ending, held): what the words with a pair of trie nodes in common are, for pairs that several have.

    `whole` words are cut there, the others skip a letter. Of equal letters in a row, which all give the same word when
    they are skipped, only the last one `counts`.
    """
    size, one = F.length("reversed"), F.lit(1)
    low, high = size - F.size("endings"), F.size("beginnings") - 1
    letter = lambda i: F.substring("reversed", size - i, one)

    def member(i, after, whole, counts):
        who = F.struct(F.col("number"), F.col("n"), whole.alias("whole"), counts.alias("counts"))
        return F.struct(F.get("beginnings", i).alias("beginning"), F.get("endings", size - after).alias("ending"), who.alias("who"))

    places = lambda start, stop: F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))
    skipped = F.transform(places(F.greatest(low, F.lit(0)), F.least(high, size - 1)), lambda i: member(i, i + 1, F.lit(False), (i == size - 1) | (letter(i) != letter(i + 1))))
    cut = F.transform(places(F.greatest(low + 1, F.lit(0)), F.least(high, size)), lambda i: member(i, i, F.lit(True), F.lit(False)))
    rows = words.select(F.explode(F.concat(skipped, cut)).alias("at")).select("at.*")
    return rows.groupBy("beginning", "ending").agg(F.collect_list("who").alias("held")).where(F.size("held") > 1)


def _nearest(pairs: DataFrame) -> DataFrame:
    """(number, n_near, best) for every word that has near ones; `best` is the most frequent of them, of equal ones the first."""

    def near(one, two):
        return (one["number"] != two["number"]) & ((~one["whole"] & ~two["whole"]) | (one["whole"] & two["counts"]) | (two["whole"] & one["counts"]))

    def summed(one):
        others = F.filter("held", lambda two: near(one, two))
        best = F.array_min(F.transform(others, lambda two: F.struct((-two["n"]).alias("less"), two["number"].alias("number"))))
        return F.struct(one["number"].alias("number"), F.size(others).alias("near"), best.alias("best"))

    found = pairs.select(F.explode(F.transform("held", summed)).alias("found")).select("found.*").where("near > 0")
    return found.groupBy("number").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _ends(links: DataFrame) -> DataFrame:
    """(number, root): where the links (number, form) lead in the end. Each round doubles the steps taken."""
    roots = links.select("number", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("number", "root")
        if moved.where("moved").isEmpty():
            return roots


def variants(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of `counts` (word, n).

    Two words are near if one inserted, deleted or replaced letter tells them apart; n_near counts a word's near ones.
    `form` is the most frequent near word (of equally frequent ones the first in code-point order) if it occurs at least
    `times` as often as the word, else null. `root` is where forms lead in the end, the word itself without a form.
    Rows with the same word count together; rows without a word are passed over.
    """
    if times <= 1:
        raise ValueError("times must be greater than 1, or forms could lead in a circle")
    shared_dir(counts.sparkSession)
    words = counts.where("word is not null").groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).checkpoint()
    forward = _numbered(words, "word", "beginnings").select("n", "beginnings", F.col("place").alias("number"), F.reverse("word").alias("reversed"))
    words = _numbered(forward, "reversed", "endings").drop("place").checkpoint()
    near = _nearest(_pairs(words)).join(words.select("number", "n"), "number").checkpoint()

    links = near.where(-F.col("best.less") >= times * F.col("n")).select("number", F.col("best.number").alias("form"), (-F.col("best.less")).alias("form_n"))
    named = lambda column: words.select(F.col("number").alias(column), F.reverse("reversed").alias(f"{column}_word"))
    links = links.join(_ends(links), "number").join(named("form"), "form").join(named("root"), "root").select("number", "form_word", "root_word", "form_n")
    rows = words.select("number", "n", F.reverse("reversed").alias("word")).join(near.select("number", "n_near"), "number", "left").join(links, "number", "left")
    return rows.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
