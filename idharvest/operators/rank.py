"""Counts, rankings, drill-down, examples and review samples over match rows.

All rankings are window functions partitioned by rule. A row_number filter
lets Spark insert a partial per-task limit before the shuffle
(`spark.sql.optimizer.windowGroupLimitThreshold` must be at least the limit),
so a rule with millions of distinct tokens ships only its local leaders.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idharvest.functions.text import token_key

TOP_LIMIT = 10_000
DRILL_LIMIT = 20
EXAMPLE_LIMIT = 20
SAMPLE_TARGET = 2_500


def ensure_group_limit(df: DataFrame, limit: int) -> None:
    """Let the optimizer push a per-task limit of `limit` rows below ranking windows."""
    spark = df.sparkSession
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(key, "1000")) < limit:
        spark.conf.set(key, str(limit))


def token_counts(matches: DataFrame, by: tuple[str, ...] = ("pattern_name",)) -> DataFrame:
    """Occurrences per rule and exact token."""
    return matches.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("count"))


def rank_tokens(counts: DataFrame, direction: str, limit: int = TOP_LIMIT) -> DataFrame:
    """Rank tokens of each rule by count ('top' descending, 'bottom' ascending), ties by token.

    Returns pattern_name, rank, token, count for ranks up to `limit`.
    """
    order_count = F.col("count").desc() if direction == "top" else F.col("count").asc()
    w = Window.partitionBy("pattern_name").orderBy(order_count, F.col("token").asc())
    ensure_group_limit(counts, limit)
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("pattern_name", F.col("rank").cast("int").alias("rank"), "token", "count")
    )


def rankings(counts: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Top and bottom rankings together, with a direction column."""
    top = rank_tokens(counts, "top", limit).withColumn("direction", F.lit("top"))
    bottom = rank_tokens(counts, "bottom", limit).withColumn("direction", F.lit("bottom"))
    return top.unionByName(bottom).select("pattern_name", "direction", "rank", "token", "count")


def drilled_tokens(ranked: DataFrame, k: int = DRILL_LIMIT) -> DataFrame:
    """The first `k` tokens of each ranking, with their folder key."""
    return ranked.where(F.col("rank") <= k).withColumn("key", token_key(F.col("token")))


def token_examples(drilled: DataFrame, matches: DataFrame, n: int = EXAMPLE_LIMIT, same_rule: bool = False) -> DataFrame:
    """Up to `n` occurrences of each drilled token, in a stable order.

    Occurrences are looked up by token across all rules, so text that two rules
    found is listed under both (match_rule tells them apart), unless
    `same_rule`. The drilled table has at most `k` rows per ranking and rule,
    a bound that makes it safe to broadcast.
    """
    occ = matches.select(
        F.col("pattern_name").alias("match_rule"),
        "token",
        "context",
        "segment_no",
        "column_no",
        "publication",
        "source_path",
        "record_no",
    )
    d = F.broadcast(drilled.select("pattern_name", "direction", "token"))
    keys = ["token", "match_rule"] if same_rule else ["token"]
    if same_rule:
        d = d.withColumn("match_rule", F.col("pattern_name"))
    joined = occ.join(d, keys)
    order = [
        F.col("source_path").asc(),
        F.col("publication").asc(),
        F.col("record_no").asc_nulls_first(),
        F.col("segment_no").asc(),
        F.col("column_no").asc(),
    ]
    if not same_rule:
        order.append(F.col("match_rule").asc())
    w = Window.partitionBy("pattern_name", "direction", "token").orderBy(*order)
    ensure_group_limit(matches, n)
    return joined.withColumn("example_no", F.row_number().over(w).cast("int")).where(F.col("example_no") <= n)


def rule_counts(matches: DataFrame) -> DataFrame:
    """Matches per rule (rule_id, pattern_name)."""
    return matches.groupBy("rule_id", "pattern_name").agg(F.count(F.lit(1)).alias("n"))


def _uniform(seed: int, cols: list[Column]) -> Column:
    """A reproducible uniform number in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def _poisson(u: Column, lam: Column, max_k: int = 40) -> Column:
    """Inverse-CDF draw from Poisson(lam) for lam <= 1; terms beyond `max_k` have negligible mass."""
    # k = number of j in 0..max_k-1 with CDF(j) < u.
    cdf = F.aggregate(
        F.sequence(F.lit(0), F.lit(max_k - 1)),
        F.struct(F.exp(-lam).alias("p"), F.exp(-lam).alias("c"), F.lit(0).alias("k")),
        lambda acc, j: F.struct(
            (acc["p"] * lam / (j + 1)).alias("p"),
            (acc["c"] + acc["p"] * lam / (j + 1)).alias("c"),
            (acc["k"] + F.when(acc["c"] < u, F.lit(1)).otherwise(F.lit(0))).alias("k"),
        ),
        lambda acc: acc["k"],
    )
    return cdf


def review_sample(matches: DataFrame, target: int = SAMPLE_TARGET, seed: int = 42) -> DataFrame:
    """About `target` matches per rule, drawn with replacement.

    A rule with at most `target` matches keeps each once. Otherwise every match
    is repeated k times, k drawn from Poisson(target / n) by a hash of the
    match position and the seed, so reruns with one seed agree. The per-rule
    counts are one row per rule and are broadcast.
    """
    counts = F.broadcast(rule_counts(matches).select("rule_id", "n"))
    pos = [
        F.col("source_path"),
        F.coalesce(F.col("record_no"), F.lit(-1)),
        F.col("segment_no"),
        F.col("column_no"),
        F.col("rule_id"),
    ]
    m = matches.join(counts, "rule_id")
    lam = F.lit(float(target)) / F.col("n")
    k = F.when(F.col("n") <= target, F.lit(1)).otherwise(_poisson(_uniform(seed, pos), lam))
    m = m.withColumn("_k", k).where(F.col("_k") > 0)
    return m.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_k")))).drop("_k", "_copy", "n")


def match_hash(df: DataFrame) -> Column:
    """Lower-case hex MD5 of 'source_path|record_no|segment_no|column_no|pattern_name' (record_no empty when null)."""
    return F.md5(
        F.concat_ws(
            "|",
            F.col("source_path"),
            F.coalesce(F.col("record_no").cast("string"), F.lit("")),
            F.col("segment_no").cast("string"),
            F.col("column_no").cast("string"),
            F.col("pattern_name"),
        )
    )


def review_sample_exact(matches: DataFrame, target: int = SAMPLE_TARGET) -> DataFrame:
    """Exactly min(n, target) distinct matches per rule: those with the smallest position hash."""
    ensure_group_limit(matches, target)
    w = Window.partitionBy("pattern_name").orderBy(F.col("h").asc())
    return (
        matches.withColumn("h", match_hash(matches))
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= target)
        .drop("_r")
    )
