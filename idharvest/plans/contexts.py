"""Occurrences of a token grouped by the words around them, to tell true identifiers from strings that look alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idharvest.session import BROADCAST_MAX_ROWS, broadcast_if_small, shared_dir

NEAR = 5  # words on each side
COMMON_SHARE = 0.02  # of all segments; a word in more of them says nothing about a token
PLACE = ["source_path", "record_no", "segment_no", "column_no"]


def words(text: Column) -> Column:
    """Runs of letters, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def common_words(segments: DataFrame, share: float = COMMON_SHARE) -> DataFrame:
    """(word) for the words that more than `share` of all segments hold."""
    counts = segments.select(F.explode(F.concat(F.array(F.lit("")), F.array_distinct(words(F.col("segment"))))).alias("word")).groupBy("word").count()
    shared_dir(segments.sparkSession)
    counts = counts.checkpoint()
    total = counts.where("word = ''").select(F.col("count").alias("total"))  # every segment has the empty word once
    return counts.where("word <> ''").join(F.broadcast(total), F.col("count") > share * F.col("total")).select("word")


def context_clusters(matches: DataFrame, segments: DataFrame, share: float = COMMON_SHARE) -> DataFrame:
    """(token, place, cluster, cluster_size) for each place where a token occurs.

    `cluster` is the neighbouring word that most occurrences of the token share, of equally frequent ones the first in
    code-point order; null if no other occurrence shares a word. `cluster_size` counts the token's occurrences in the
    cluster, 1 without one. Neighbours are the NEAR words before and after the token, without those
    that more than `share` of all segments hold.
    """
    shared_dir(matches.sparkSession)
    before = words(F.substring("context", F.lit(1), F.col("column_no") - 1))
    after = words(F.substring("context", F.col("column_no") + F.col("token_length"), F.length("context")))
    near = F.array_distinct(F.concat(F.slice(before, F.greatest(F.size(before) - NEAR + 1, F.lit(1)), NEAR), F.slice(after, 1, NEAR)))
    places = matches.dropDuplicates([*PLACE, "token"]).select("token", *PLACE, near.alias("near")).checkpoint()

    common = common_words(segments, share).checkpoint()
    around = places.select("token", *PLACE, F.explode("near").alias("word")).join(broadcast_if_small(common, BROADCAST_MAX_ROWS), "word", "left_anti")
    support = around.groupBy("token", "word").count().where("count > 1")
    best = F.min(F.struct(-F.col("count"), F.col("word").alias("word")))["word"]
    document = [F.coalesce("record_no", F.lit(-1)).alias("record"), *(name for name in PLACE if name != "record_no")]
    chosen = around.join(support, ["token", "word"]).groupBy("token", *document).agg(best.alias("cluster")).checkpoint()
    sizes = chosen.groupBy("token", "cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    chosen = chosen.join(sizes, ["token", "cluster"])
    key = ["token", "record", "source_path", "segment_no", "column_no"]
    rows = places.drop("near").withColumn("record", F.coalesce("record_no", F.lit(-1))).join(chosen, key, "left")
    return rows.select("token", *PLACE, "cluster", F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"))
