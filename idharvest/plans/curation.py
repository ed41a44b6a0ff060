"""What the lists of valid identifiers tell curators: likely typing errors, and words that would do as keywords of a rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idharvest.plans.identifiers import RULE, listed_spellings, spelling

KEYWORDS_A_RULE = 20


def _shortened(text: Column) -> Column:
    """The text itself (place 0) and the text without each of its characters, with the place and the character left out."""
    size = F.length(text)
    entry = "array<struct<short:string,place:int,letter:string>>"
    without = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.struct(F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, size)), i, text.substr(i, F.lit(1))),
    ).cast(entry)
    return F.concat(F.array(F.struct(text, F.lit(0), F.lit(""))).cast(entry), F.when(size > 0, without).otherwise(F.array().cast(entry)))


def misspelt_tokens(matches: DataFrame, known: DataFrame) -> DataFrame:
    """(pattern_name, token, accession, mentions, corrections): tokens that are one typing error away from a valid identifier.

    An error adds, leaves out or replaces a character, or swaps two neighbours. Two spellings that differ by one error
    are equal after at most one character of each is left out, so an equality join on the shortened spellings finds
    all pairs, and the places and characters left out tell errors from chance. Only tokens of rules with a list count.
    """
    # A spelling gives a row for each of its characters, which Spark's size estimates leave out: a broadcast of a list
    # of a few MB would take far more of the driver's memory, so the joins with the list are sort-merge joins.
    listed = listed_spellings(known).hint("merge")
    counts = matches.groupBy(*RULE, "token").agg(F.count(F.lit(1)).alias("mentions")).withColumn("spelling", spelling(F.col("token")))
    counts = counts.join(listed, [*RULE, "spelling"], "left_anti")
    cited = counts.select(*RULE, "spelling").distinct().select(*RULE, "spelling", F.inline(_shortened(F.col("spelling"))))
    valid = listed.select(*RULE, "accession", F.inline(_shortened(F.col("spelling")))).withColumnsRenamed({"place": "valid_place", "letter": "valid_letter"})
    one_left_out = (F.col("place") == 0) | (F.col("valid_place") == 0)
    replaced = F.col("place") == F.col("valid_place")
    swapped = (F.abs(F.col("place") - F.col("valid_place")) == 1) & (F.col("letter") == F.col("valid_letter"))
    pairs = cited.join(valid, [*RULE, "short"]).where(one_left_out | replaced | swapped).select(*RULE, "spelling", "accession").distinct()
    rows = counts.join(pairs, [*RULE, "spelling"])
    corrections = F.count(F.lit(1)).over(Window.partitionBy(*RULE, "token"))
    return rows.select("pattern_name", "token", "accession", "mentions", corrections.alias("corrections"))


def keyword_candidates(matches: DataFrame, segments: DataFrame, known: DataFrame, per_rule: int = KEYWORDS_A_RULE) -> DataFrame:
    """The words whose presence in a file best separates a rule's matches of valid identifiers from its other matches.

    `matches` are those without a keyword gate. separation is the share of the true matches in files with the word less
    that of the false ones; words that don't favour the true ones are left out. Shares are compared as whole numbers.
    """
    lists = known.select(*RULE).distinct()
    listed = listed_spellings(known).select(*RULE, "spelling").distinct().withColumn("listed", F.lit(True))
    judged = matches.select(*RULE, "source_path", spelling(F.col("token")).alias("spelling")).join(lists, RULE, "left_semi")
    judged = judged.groupBy(*RULE, "source_path", "spelling").agg(F.count(F.lit(1)).alias("n")).join(listed, [*RULE, "spelling"], "left")
    right = F.sum(F.when(F.col("listed"), F.col("n")).otherwise(0))
    files = judged.groupBy(*RULE, "source_path").agg(right.alias("right"), (F.sum("n") - right).alias("wrong"))
    totals = files.groupBy(*RULE).agg(F.sum("right").alias("all_right"), F.sum("wrong").alias("all_wrong")).where("all_right > 0 and all_wrong > 0")
    found = F.array_distinct(F.transform(F.regexp_extract_all("segment", F.lit(r"(\p{L}+)"), 1), F.lower))
    words = segments.select("source_path", F.explode(found).alias("word")).distinct()
    kept = words.join(files, "source_path").groupBy(*RULE, "word").agg(F.sum("right").alias("true_kept"), F.sum("wrong").alias("false_kept"))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    rows = kept.join(totals, RULE).withColumn("lead", whole("true_kept") * whole("all_wrong") - whole("false_kept") * whole("all_right")).where("lead > 0")
    rows = rows.withColumn("word_rank", F.row_number().over(Window.partitionBy(*RULE).orderBy(F.desc("lead"), "word"))).where(F.col("word_rank") <= per_rule)
    separation = F.col("true_kept") / F.col("all_right") - F.col("false_kept") / F.col("all_wrong")
    return rows.select(*RULE, "word_rank", "word", "true_kept", "false_kept", separation.alias("separation"))
