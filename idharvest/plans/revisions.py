"""Match changes between an article's newest version and the version before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idharvest.operators.rules import Rule
from idharvest.plans.corpus import article_version_matches
from idharvest.sources.corpus import ARTICLE_SUFFIXES, ends_with_any


def last_two_versions(article_files: DataFrame) -> DataFrame:
    """(source_path, modified, age) for the newest (age 1) and previous (age 2) version of revised paths.

    Works on the small (path, modified) table only.
    """
    versions = (
        article_files.where(ends_with_any(F.col("path"), ARTICLE_SUFFIXES))
        .select(F.col("path").alias("source_path"), "modified")
        .distinct()
    )
    w = Window.partitionBy("source_path").orderBy(F.col("modified").desc())
    n = Window.partitionBy("source_path")
    return (
        versions.withColumn("age", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(n))
        .where((F.col("_n") >= 2) & (F.col("age") <= 2))
        .drop("_n")
    )


def revision_match_changes(article_files: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per revised path, rule and token: matches in the previous and newest version where they differ.

    Each version is matched on its own, its keyword gate decided by its own
    text. Only match rows meet the version table in the join; a version with
    null text has no matches and counts as zero.
    """
    pick = last_two_versions(article_files)
    m = article_version_matches(article_files, rules).join(pick, ["source_path", "modified"])
    m = m.distinct()
    counts = m.groupBy("source_path", "pattern_name", "token").agg(
        F.count(F.when(F.col("age") == 2, F.lit(1))).alias("old"),
        F.count(F.when(F.col("age") == 1, F.lit(1))).alias("new"),
    )
    return counts.where(F.col("old") != F.col("new")).select(
        F.col("source_path").alias("path"),
        "pattern_name",
        "token",
        F.col("old").cast("bigint").alias("old"),
        F.col("new").cast("bigint").alias("new"),
        (F.col("new") - F.col("old")).cast("bigint").alias("delta"),
    )
