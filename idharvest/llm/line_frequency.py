"""Quality rules for documents: measures of each text, and lines that recur across a host's documents.

A line that many documents of one host hold is part of the site, not of the text. Lines are
compared by a hash of their trimmed lower-case form. Those above the limit are removed, and a
document that loses most of its text with them is rejected.

The limit follows from how often a host's lines occur. Nearly all are in one document, and their
counts hardly spread further in a larger host, so a line on a small share of a large host stands out
as well. In a small host with little but template, the template is the spread; there a share of
the documents is the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idharvest.llm.own_columns import keeps_own_columns

SPACE = " \t\n\x0b\x0c\r"
WORD = "[^\\x20\\x09-\\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_DOCUMENTS = 10  # a line in no more documents of a host is never removed
MIN_SHARE = 0.001  # nor one in no more than this share of them: large hosts repeat phrases and whole texts by chance
MAX_SHARE = 0.05  # one in more than this share of them always is
MAX_SPREAD = 10  # and so is one so many standard deviations above the mean, in logarithms of the counts
MIN_LEFT = 0.5  # of the characters in distinct lines


def _repeats(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice; `windows` is sorted, as (hash, place)."""
    same = lambda k, other: F.coalesce(F.get(windows, k)["hash"] == F.get(windows, other)["hash"], F.lit(False))
    places = F.filter(windows, lambda w, k: same(k, k - 1) | same(k, k + 1))
    start = F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(0).cast("bigint").alias("end"))
    places = F.array_sort(F.transform(places, lambda w: w["place"]))
    add = lambda seen, at: F.struct((seen["covered"] + at + WINDOW - F.greatest(at, seen["end"])).alias("covered"), (at + WINDOW).alias("end"))
    return F.aggregate(places, start, add, lambda seen: seen["covered"])


def text_measures(docs: DataFrame) -> DataFrame:
    """`docs` with _n_words, _word_chars, _n_symbols, _n_dup_lines and _n_repeat_words of its whole texts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0))
    first = F.when(F.size("_words") > WINDOW, F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("_hashes", F.transform(first, lambda k: F.xxhash64(F.slice("_words", k, WINDOW))))
    placed = F.transform("_hashes", lambda h, k: F.struct(h.alias("hash"), k.cast("bigint").alias("place")))
    rows = rows.withColumn("_windows", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(placed)))
    return rows.select(
        *docs.columns,
        F.size("_words").cast("bigint").alias("_n_words"),
        F.length(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")).cast("bigint").alias("_word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("_n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("_n_dup_lines"),
        F.when(F.col("_windows").isNull(), 0).otherwise(_repeats(F.col("_windows"))).cast("bigint").alias("_n_repeat_words"),
    )


def _normal(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(SPACE)))


def _limits(counts: DataFrame, hosts: DataFrame, max_share: float) -> DataFrame:
    """(_host, _limit): the number of documents above which a line recurs, from the counts of the lines below `max_share`."""
    alike = counts.groupBy("_host", "_held").agg(F.count(F.lit(1)).alias("_n"))  # few rows for each host
    share = max_share * F.col("_documents")
    log = F.when(F.col("_held") <= F.greatest(share, F.lit(1)), F.log("_held"))
    n = F.when(log.isNotNull(), F.col("_n"))
    sums = alike.join(hosts, "_host").groupBy("_host", "_documents").agg(F.sum(n).alias("_n"), F.sum(n * log).alias("_sum"), F.sum(n * log * log).alias("_squares"))
    mean = F.col("_sum") / F.col("_n")
    spread = F.sqrt(F.greatest(F.col("_squares") / F.col("_n") - mean * mean, F.lit(0.0)))
    return sums.select("_host", F.greatest(MIN_SHARE * F.col("_documents"), F.least(share, F.exp(mean + MAX_SPREAD * spread))).alias("_limit"))


def frequent_lines(docs: DataFrame, host: str, min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE) -> tuple[DataFrame, DataFrame]:
    """The distinct lines of each row as (_key, _host, _line, _chars), and (_host, _line) of those above a host's limits.

    _key stands for a document's id and text. Rows are counted, so a repeated row counts again. Null is a host too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    distinct = F.array_distinct(F.transform(F.split(text, "\n"), _normal))
    host_name = F.coalesce(F.col(host).cast("string"), F.lit(""))
    hosts = docs.groupBy(host_name.alias("_host")).agg(F.count(F.lit(1)).alias("_documents"))
    lines = docs.select(F.xxhash64("doc_id", text).alias("_key"), host_name.alias("_host"), F.explode(distinct).alias("_text")).where("_text <> ''")
    lines = lines.select("_key", "_host", F.xxhash64("_text").alias("_line"), F.length("_text").alias("_chars"))
    counts = lines.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_held"))
    often = counts.where(F.col("_held") > min_documents).join(_limits(counts, hosts, max_share), "_host")
    return lines, often.where(F.col("_held") > F.col("_limit")).select("_host", "_line")


def without_frequent_lines(docs: DataFrame, host: str = "source", min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """`docs` (doc_id, text, the host column, others) without the lines that recur across a host, with _left.

    _left is the share of a document's characters, in distinct lines, that stays; 1 for a text without
    any. A null text stays null. Repeated rows get the same result.
    """
    lines, frequent = frequent_lines(docs, host, min_documents, max_share)
    lost = lines.join(frequent, ["_host", "_line"]).groupBy("_key", "_line").agg(F.first("_chars").alias("_chars"))
    lost = lost.groupBy("_key").agg(F.sum("_chars").alias("_lost"), F.collect_set("_line").alias("_gone"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    distinct = F.array_distinct(F.transform(F.split(text, "\n"), _normal))
    chars = F.length(F.array_join(distinct, ""))
    rows = docs.withColumns({"_key": F.xxhash64("doc_id", text), "_chars": chars}).join(lost, "_key", "left")
    stays = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_gone", F.xxhash64(_normal(line))))
    left = F.when(F.col("_chars") > 0, 1 - F.coalesce("_lost", F.lit(0)) / F.col("_chars")).otherwise(1.0)
    kept_text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    return rows.select(*(kept_text.alias("text") if c == "text" else c for c in docs.columns), left.alias("_left"))


@keeps_own_columns
def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """`docs` without recurring lines, with the measures of the texts as they came, _base_failed and _kept.

    A text fails the base rules with fewer than MIN_WORDS words, or if repeated windows of WINDOW words
    cover more than MAX_REPEAT_PERCENT of it. It is kept if it passes them and MIN_LEFT of it is left.
    """
    rows = without_frequent_lines(text_measures(docs), host)
    failed = (F.col("_n_words") < MIN_WORDS) | (100 * F.col("_n_repeat_words") > MAX_REPEAT_PERCENT * F.col("_n_words"))
    return rows.withColumns({"_base_failed": failed, "_kept": ~failed & (F.col("_left") >= MIN_LEFT)})
