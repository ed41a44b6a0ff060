"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix as often as the source's target asks for.
With the documents in a fixed order, the running sum of these expectations, moved by one random
offset for each source, crosses whole numbers; a document is taken once for every one it crosses.
So a source gives its share to within one document, and no document is left to chance alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idharvest.llm.own_columns import keeps_own_columns

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
SEED = 11
PARTS = 64  # an ordered size class of a source is numbered in so many tasks
WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """`sizes` (source, source_size, others), one row for each source, with its target.

    Sources by code point, null last, take the weights in turn and part `share` times all sizes by
    them. No target is above `most` times its source's size; what is cut goes to the others by
    weight. Filling them all at one level does that: a source is full if its limit lies below it.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    by_level = everything.orderBy("_full_at", "_turn")
    rows = sizes.withColumn("_turn", turn)
    rows = rows.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("_turn") % len(weights) + 1))
    rows = rows.withColumn("_full_at", most * F.col("source_size") / F.col("_weight"))
    total = share * F.sum("source_size").over(everything)
    full = F.coalesce(F.sum(most * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (total - full) / open_weight)  # if this source and those after it aren't full
    first_open = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_turn", "_level"))).over(everything)
    level = first_open["_level"]
    target = F.least(most * F.col("source_size"), F.coalesce(level * F.col("_weight"), most * F.col("source_size")))
    return rows.select(*sizes.columns, target.alias("target"))


@keeps_own_columns
def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = SEED) -> DataFrame:
    """Every row of `docs` (doc_id, text, source, others), with _size, _source_size, _target and _copies.

    _size is the number of words (0 for a null text) and _copies how often the mix takes the row, at most
    `most` rounded up. Documents are ordered by size class, so that the words taken come near the target
    too. Repeated rows are separate documents. The same rows and seed give the same mix.
    """
    text = F.col("text").cast("string")
    rows = docs.withColumns({"_size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint"), "_tie": F.xxhash64("doc_id", text)})
    name = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))  # null is a source too
    rows = rows.withColumns({"_name": name, "_class": F.floor(F.log2(F.col("_size") + 1) * 4), "_part": F.pmod("_tie", F.lit(PARTS))})

    bucket = ["_name", "_class", "_part"]
    counts = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_held"), F.sum("_size").alias("_words"), F.first("source").alias("source"))
    sizes = counts.groupBy("_name").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    offset = F.pmod(F.xxhash64("_name", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    targets = source_targets(sizes, weights, share, most).select("_name", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), offset.alias("_offset"))
    before = F.sum("_held").over(Window.partitionBy("_name").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1))
    places = counts.select(*bucket, F.coalesce(before, F.lit(0)).alias("_before")).join(targets, "_name")

    rank = F.row_number().over(Window.partitionBy(*bucket).orderBy("_size", "_tie"))
    rows = rows.withColumn("_rank", rank).join(places, bucket)
    each = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0)
    crossed = lambda place: F.floor(place * each + F.col("_offset"))
    place = F.col("_before") + F.col("_rank")
    copies = (crossed(place) - crossed(place - 1)).cast("bigint")
    return rows.select(*docs.columns, "_size", "_source_size", "_target", copies.alias("_copies"))


@keeps_own_columns
def drawn(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of `docs`, with its own columns, as often as it is taken."""
    rows = mixed(docs, **settings).where("_copies > 0")
    return rows.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")
