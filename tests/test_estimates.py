"""Estimates keep to their error bounds on skewed data with many distinct tokens."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from idharvest.plans.statistics import approx_token_publications, approx_top_tokens


def test_top_tokens_of_a_skewed_rule(spark):
    skewed = spark.range(400_000).select(F.lit("skewed").alias("pattern_name"), F.floor(200_000 / (1 + F.pmod(F.xxhash64("id"), F.lit(60_000)))).cast("string").alias("a"), "id")
    skewed = skewed.select("pattern_name", F.when(F.col("id") % 2 == 0, F.col("a")).otherwise(F.concat(F.lit("rare"), F.col("id"))).alias("token"))
    tie = spark.createDataFrame([("few", t) for t in ["b", "a", "c", "c"]], "pattern_name string, token string")
    rows = approx_top_tokens(skewed.union(tie), 20).collect()
    assert [(r.rank, r.token, r.count_est) for r in sorted(rows) if r.pattern_name == "few"] == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]

    true = Counter({r.token: r["count"] for r in skewed.groupBy("token").count().collect()})
    n, least = sum(true.values()), sorted(true.values(), reverse=True)[19]
    found = {r.token: r.count_est for r in rows if r.pattern_name == "skewed"}
    assert len(found) == 20 and len(true) > 100_000
    assert all(abs(true[t] - c) <= 0.001 * n for t, c in found.items())
    assert all(t in found for t, c in true.items() if c > least + 0.002 * n)
    assert all(true[t] >= least - 0.002 * n for t in found)


def test_documents_of_frequent_and_rare_tokens(spark):
    rows = spark.range(60_000).select(
        F.lit("rule").alias("pattern_name"),
        F.when(F.col("id") < 50_000, "often").otherwise(F.concat(F.lit("t"), F.floor(F.col("id") / 4))).alias("token"),
        F.floor(F.col("id") / 2).cast("string").alias("source_path"),
        F.lit(None).cast("bigint").alias("record_no"),
    )
    found = {r.token: (r.occurrences, r.publications_est) for r in approx_token_publications(rows).collect()}
    occurrences, estimate = found.pop("often")
    assert occurrences == 50_000 and abs(estimate - 25_000) <= 1_250
    assert set(found.values()) == {(4, 2)}
