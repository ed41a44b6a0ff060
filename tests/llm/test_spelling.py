"""Spelling variants against a comparison of all deletions."""

import random
from collections import defaultdict

import pytest

from idharvest.llm import spelling


def _expected(counts, times):
    near, skipped = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            rest = word[:i] + word[i + 1 :]
            skipped[i, rest].add(word)
            if rest in counts:
                near[word].add(rest)
                near[rest].add(word)
    for group in skipped.values():
        for word in group:
            near[word] |= group - {word}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= times * n:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_variants_agree_with_all_deletions(spark, parts):
    draw = random.Random(parts)
    counts = {"": 3, "a": 40, "aaaa": 1, "aaaaa": 12, "aaaaaa": 150, "ÿé": 4, "𝒳ab": 2, "𝒳b": 30, "x" * 3000: 5, "x" * 3001: 50, "x" * 2999 + "y": 500}
    for _ in range(700):
        counts["".join(draw.choices("abé", k=draw.randint(1, 9)))] = draw.choice([1, 2, 10, 20, 100, 1000, 5000])
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frame = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n bigint")
        rows = [tuple(r) for r in spelling.variants(frame).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == len(counts)
    assert set(rows) == _expected(counts, spelling.TIMES)


def test_words_of_texts(spark):
    texts = ["Ähnlich Überraschung überraschung, ÜBERRASCHUNG", None, "", "abcdefg_abcdefg7ABCDEFG abcdef", "wörter" * 200_000, "ŝabcdefgh"]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in spelling.word_counts(frame).collect()}
    assert found == {"Ähnlich": 1, "Überraschung": 2, "überraschung": 1, "abcdefg": 3, "wörter" * 200_000: 1, "abcdefgh": 1}


def test_no_words_and_circles(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert spelling.variants(empty).collect() == []
    with pytest.raises(ValueError):
        spelling.variants(empty, times=1)
