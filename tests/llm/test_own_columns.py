"""Columns of the caller with names that the operators use, and the pairs that a group of near copies costs."""

import random

import pytest
from pyspark.sql import functions as F

from idharvest.llm import line_dedup, line_frequency, ngram_join, repeated_text, source_mix

NAMES = ["_id", "_text", "_size", "_left", "_gone", "_chars", "_name", "_copy", "_mark", "_n_lines", "_kept", "__kept", "own0"]


@pytest.mark.parametrize("operator", [line_dedup.deduplicated, repeated_text.without_repeats, line_frequency.judged, ngram_join.one_of_each, source_mix.drawn, source_mix.mixed])
def test_any_column_name_keeps_its_values(spark, operator):
    rows = [(i, f"text number {i} " + "with some more words " * i, "s", *(f"{name} {i}" for name in NAMES)) for i in range(6)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", "source string", *(f"{name} string" for name in NAMES)]))
    out = operator(docs)
    assert len(set(out.columns)) == len(out.columns)
    found = out.select("doc_id", *NAMES).distinct().collect()
    assert found
    for row in found:
        assert list(row)[1:] == [f"{name} {row.doc_id}" for name in NAMES]


def _copies_of_copies(n):
    """Texts made up for the test: each is an earlier one with a few words changed, so that only relatives are similar."""
    draw = random.Random(n)
    texts = [[f"w{draw.randrange(10**6)}" for _ in range(150)]]
    while len(texts) < n:
        words = list(draw.choice(texts))
        for _ in range(2):
            words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
        texts.append(words)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


def test_pairs_grow_in_proportion_to_a_group(spark, monkeypatch):
    compared, across = [], ngram_join._across

    def counted(*args):
        pairs = across(*args).checkpoint()
        compared[-1] += pairs.count()
        return pairs

    monkeypatch.setattr(ngram_join, "_across", counted)
    for n in (150, 600):
        compared.append(0)
        docs = spark.createDataFrame(_copies_of_copies(n), "doc_id bigint, text string")
        groups = ngram_join.near_duplicates(docs).groupBy("component_id").agg(F.count("doc_id").alias("n"))
        assert groups.agg(F.max("n")).first()[0] > 0.9 * n
    assert compared[1] <= 6 * max(compared[0], 150)
