"""License scan: which documents name a license or carry its text, and where?

Every run of three words of a document is joined to the places where license texts have it. A place in
the document less the place in the license is a diagonal: a copied text votes for one diagonal, or for
a few close to each other if words were added or left out. Neighbouring diagonals make a span, and the
words that it has in common with the license decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idharvest.llm.license_notices import NOTICES, PHRASES
from idharvest.llm.textarrays import LOWER, Texts, by_slice, shingles
from idharvest.session import BROADCAST_MAX_ROWS, broadcast_if_small

WORDS = 3  # in a run; the shortest phrase has no more
SIMILAR = 0.8  # share of common words from which a license text counts
WHOLE = 10  # texts of fewer words count only if they are complete
VOTES = 4  # runs of a longer text that a diagonal needs
SHIFT = 20  # words added or left out between neighbouring diagonals

# Letters and digits, A to Z in lower case, and all bytes beyond ASCII make words; the rest separates them.
_IN_WORDS = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER.tolist()], np.uint8)


def word_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; hash, text and place of every run of WORDS words."""
    texts = Texts(column)
    texts.data = _IN_WORDS[texts.data]
    words, before = texts.word_hashes(lower=False)
    counts = np.diff(before)
    if len(words) < WORDS:
        return counts, *(np.zeros(0, np.int64) for _ in range(3))
    text = np.repeat(np.arange(len(counts)), counts)[: len(words) - WORDS + 1]
    place = np.arange(len(text))
    inside = place + WORDS <= before[text + 1]
    return counts, shingles(words, WORDS).view(np.int64)[inside], text[inside], (place - before[text])[inside]


def _document_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document a row with its number of words, and one for each of its runs."""
    parts = by_slice(lambda part: part)(batches)
    for part in parts:
        counts, runs, text, place = word_runs(part.column("text"))
        doc_id, digest = part.column("doc_id"), part.column("digest")
        none = pa.nulls(part.num_rows, pa.int64())
        yield pa.record_batch({"doc_id": doc_id, "digest": digest, "n_words": counts, "run": none, "place": none})
        for at in range(0, len(runs), 1 << 16):
            some = slice(at, at + (1 << 16))
            of = pa.array(text[some])
            yield pa.record_batch({"doc_id": doc_id.take(of), "digest": digest.take(of), "n_words": pa.nulls(len(of), pa.int64()), "run": runs[some], "place": place[some]})


def _license_runs(spark, licenses: list[tuple[str, str]], named: int) -> DataFrame:
    """(run, license, label, named, size, at): the places of all runs in the texts. The first `named` texts are the caller's phrases."""
    counts, runs, text, place = word_runs(pa.array([text for text, _ in licenses], pa.string()))
    if (counts < WORDS).any():
        raise ValueError(f"a license text needs at least {WORDS} words")
    rows = [(run, at, licenses[at][1], at < named, int(counts[at]), where) for run, at, where in zip(runs.tolist(), text.tolist(), place.tolist())]
    table = spark.createDataFrame(rows, "run bigint, license int, label string, named boolean, size int, at int")
    return broadcast_if_small(table, BROADCAST_MAX_ROWS, bound=len(rows))


def licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, n_words, n_phrases, first_word, last_word, phrase_labels, labels, score) for every row of `docs` (doc_id, text, others).

    `phrases` and `notices` are (text, label). n_phrases counts the places where all words of a phrase stand
    together, first_word and last_word are the first and the last of them (null if there is none). A notice
    counts where a span has SIMILAR of its words, or all of them if it is short. Labels are distinct, sorted and joined by commas.
    `score` is the largest share of common words of any span, 0 without one. Null texts are empty. Rows that repeat
    both id and text are scanned once and returned as often as they come.
    """
    key = ["doc_id", "digest"]
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("digest", F.xxhash64("text"))
    runs = docs.mapInArrow(_document_runs, "doc_id bigint, digest bigint, n_words bigint, run bigint, place bigint")
    voted = runs.join(_license_runs(docs.sparkSession, [*phrases, *notices], len(phrases)), "run", "left").where("run is null or license is not null")
    voted = voted.withColumn("diagonal", F.col("place") - F.col("at")).repartition(*key)

    same = [*key, "license", "label", "named", "size"]
    diagonals = voted.groupBy(*same, "diagonal").agg(F.collect_set("at").alias("at"), F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"))
    diagonals = diagonals.where(F.col("license").isNull() | (F.size("at") >= F.least(F.lit(VOTES), F.col("size") - (WORDS - 1))))
    order = Window.partitionBy(*key, "license").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("size") < WHOLE, F.lit(0)).otherwise(F.lit(SHIFT))
    spans = diagonals.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("span", F.sum("apart").over(order))

    common = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("at")), lambda at: F.sequence(at, at + (WORDS - 1)))))
    spans = spans.groupBy(*same, "span").agg(
        F.size(common).alias("common"),
        F.min(F.col("diagonal") + F.array_min("at")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("at") + WORDS).alias("end"),
        F.max("n_words").alias("n_words"),
        F.max("copies").alias("copies"),
    )
    share = F.col("common") / F.greatest("size", F.col("end") - F.col("first"))
    found = F.when(F.col("size") < WHOLE, share == 1).otherwise(share >= SIMILAR)
    spans = spans.withColumn("share", F.when(F.col("license").isNotNull(), share)).withColumn("found", F.col("license").isNotNull() & found)

    phrase = F.col("found") & F.col("named")
    listed = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    rows = spans.groupBy(*key).agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(phrase, 1)).alias("n_phrases"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).alias("last_word"),
        listed(phrase).alias("phrase_labels"),
        listed(F.col("found")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.max("copies").cast("int").alias("copies"),
    )
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("digest", "copies", "copy")
