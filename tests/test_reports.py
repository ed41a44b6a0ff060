"""Counts, rankings, examples, review samples and the report writers."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from idharvest.operators import rank as R
from idharvest.plans import statistics as S

MATCH_SCHEMA = (
    "source_path string, publication string, record_no bigint, segment_no int, column_no int, token string, "
    "token_length int, context string, pattern_name string, rule_id int"
)


def _matches(spark, rows):
    out = []
    for i, (rule, rule_id, token) in enumerate(rows):
        path = f"/p/{i % 7}.txt"
        out.append((path, f"{i % 7}.txt", None if i % 3 else i, 1 + i % 5, 1 + i, token, len(token), f"ctx {token}", rule, rule_id))
    return spark.createDataFrame(out, MATCH_SCHEMA)


def test_rankings_ties_and_limits(spark):
    rows = [("r", 0, t) for t in ["b", "a", "c", "c", "b", "d", "d", "d"]] + [("s", 1, "z")]
    m = _matches(spark, rows)
    top = [(r.pattern_name, r.rank, r.token, r["count"]) for r in R.rank_tokens(R.token_counts(m), "top", 3).orderBy("pattern_name", "rank").collect()]
    assert top == [("r", 1, "d", 3), ("r", 2, "b", 2), ("r", 3, "c", 2), ("s", 1, "z", 1)]
    bottom = [(r.rank, r.token) for r in R.rank_tokens(R.token_counts(m), "bottom").where("pattern_name = 'r'").orderBy("rank").collect()]
    assert bottom == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    counts = S.token_counts(m).groupBy("pattern_name").agg(F.sum("count").alias("n"))
    assert {r.pattern_name: r.n for r in counts.collect()} == {"r": 8, "s": 1}


def test_examples_across_rules_and_same_rule(spark):
    rows = [("r", 0, "x")] * 25 + [("q", 1, "x")] * 3
    m = _matches(spark, rows)
    drilled = R.drilled_tokens(R.rankings(R.token_counts(m)))
    ex = R.token_examples(drilled, m).where("pattern_name = 'r' and direction = 'top'")
    got = ex.orderBy("example_no").collect()
    assert [r.example_no for r in got] == list(range(1, 21))
    pool = sorted(
        ((r.source_path, r.publication, -1 if r.record_no is None else r.record_no, r.segment_no, r.column_no, r.pattern_name) for r in m.collect()),
    )
    want = pool[:20]
    assert [(r.source_path, r.publication, -1 if r.record_no is None else r.record_no, r.segment_no, r.column_no, r.match_rule) for r in got] == want
    same = R.token_examples(drilled, m, same_rule=True).where("pattern_name = 'q'")
    assert same.count() == 6 and same.where("match_rule != 'q'").count() == 0


def test_review_sample_sizes(spark):
    rows = [("big", 0, f"t{i % 50}") for i in range(12000)] + [("small", 1, "u")] * 40
    m = _matches(spark, rows)
    s1 = R.review_sample(m, seed=3)
    sizes = {r.pattern_name: r["count"] for r in s1.groupBy("pattern_name").count().collect()}
    assert sizes["small"] == 40
    assert 2250 <= sizes["big"] <= 2750
    again = sorted(tuple(r) for r in R.review_sample(m, seed=3).select("source_path", "segment_no", "column_no").collect())
    assert again == sorted(tuple(r) for r in s1.select("source_path", "segment_no", "column_no").collect())
    other = sorted(tuple(r) for r in R.review_sample(m, seed=4).select("source_path", "segment_no", "column_no").collect())
    assert other != again
    assert s1.join(m, ["source_path", "segment_no", "column_no", "pattern_name"], "left_anti").count() == 0


def test_exact_sample_matches_brute_force(spark):
    rows = [("big", 0, "t")] * 3000 + [("small", 1, "u")] * 10
    m = _matches(spark, rows)
    got = R.review_sample_exact(m, target=2500)
    local = m.collect()

    def h(r):
        rec = "" if r.record_no is None else str(r.record_no)
        return hashlib.md5(f"{r.source_path}|{rec}|{r.segment_no}|{r.column_no}|{r.pattern_name}".encode()).hexdigest()

    for rule, n in [("big", 2500), ("small", 10)]:
        want = sorted(h(r) for r in local if r.pattern_name == rule)[:n]
        assert sorted(r.h for r in got.where(F.col("pattern_name") == rule).collect()) == want
