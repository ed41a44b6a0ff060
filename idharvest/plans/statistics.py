"""Statistics over corpus matches: frequencies, profiles, co-mentions and time trends.

Every function takes match rows as produced by `plans.corpus.corpus_matches`
and returns an aggregate. Distinct counts are exact unless the name says
approximate; approximate ones use Spark's mergeable sketches so that partial
aggregation keeps working whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idharvest.functions.text import token_key


def doc_key() -> Column:
    """A document: an article path (record_no null) or an archive path with a record number."""
    return F.struct(F.col("source_path"), F.col("record_no"))


def token_counts(matches: DataFrame) -> DataFrame:
    """Occurrences per rule and exact token."""
    return matches.groupBy("pattern_name", "token").agg(F.count(F.lit(1)).alias("count"))


def rule_counts(rules_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, publications and files per rule, with zero rows for rules that found nothing.

    `rules_df` has catalog, pattern_name and rule_id, one row per rule.
    """
    per_rule = matches.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct(F.col("source_path"), F.col("publication")).alias("publications"),
        F.count_distinct(F.col("source_path")).alias("files"),
    )
    return rules_df.join(F.broadcast(per_rule), "rule_id", "left").select(
        "catalog",
        "pattern_name",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("publications", F.lit(0)).cast("bigint").alias("publications"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
    )


def token_publication_counts(matches: DataFrame) -> DataFrame:
    """Occurrences, distinct documents and distinct files per rule and token."""
    return matches.groupBy("pattern_name", "token").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.col("source_path"), F.coalesce(F.col("record_no"), F.lit(-1))).alias("publications"),
        F.count_distinct(F.col("source_path")).alias("files"),
    )


def approx_token_publications(matches: DataFrame, precision: int = 13) -> DataFrame:
    """Exact occurrences and a HyperLogLog estimate of distinct documents per rule and token.

    A sketch has up to 2 ** `precision` registers (a relative standard error of about 1.2% by default) and
    stays small, and all but exact, for the many tokens that few documents have.
    """
    doc = F.concat_ws("|", F.col("source_path"), F.coalesce(F.col("record_no").cast("string"), F.lit("")))
    return matches.groupBy("pattern_name", "token").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg(doc, precision)).alias("publications_est"),
    )


def approx_top_tokens(matches: DataFrame, k: int, tracked: int = 10_000) -> DataFrame:
    """(pattern_name, rank, token, count_est) of the `k` most frequent tokens of each rule, in one pass.

    A rule's sketch tracks at most `tracked` tokens, whatever the number of distinct ones. With the default, a
    count is off by less than 0.1% of the rule's matches, and by nothing if the sketch holds all tokens.
    """
    top = matches.groupBy("pattern_name").agg(F.call_function("approx_top_k", F.col("token"), F.lit(k), F.lit(tracked)).alias("_top"))
    found = top.select("pattern_name", F.inline("_top")).withColumnsRenamed({"item": "token", "count": "count_est"})
    rank = F.row_number().over(Window.partitionBy("pattern_name").orderBy(F.desc("count_est"), "token"))
    return found.select("pattern_name", rank.alias("rank"), "token", "count_est")


def matches_per_publication(matches: DataFrame) -> DataFrame:
    """Per document and rule: matches, distinct tokens and the first segment with a match."""
    return matches.groupBy("source_path", "record_no", "publication", "pattern_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("token").alias("distinct_tokens"),
        F.min("segment_no").cast("int").alias("first_segment"),
    )


def match_count_quantiles(per_doc: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 and exact max of matches per matching document, per rule.

    The rank error of the estimate is at most 1/`accuracy` of the population.
    """
    q = F.percentile_approx("matches", [0.5, 0.9, 0.99], accuracy)
    return per_doc.groupBy("pattern_name").agg(
        F.count(F.lit(1)).alias("documents"),
        q.alias("_q"),
        F.max("matches").alias("max"),
    ).select(
        "pattern_name",
        "documents",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint").alias("max"),
    )


def journal_rule_counts(article_matches: DataFrame, current_articles: DataFrame, articles_root: str) -> DataFrame:
    """Matches and citing articles per journal folder and rule, with the share of the journal's articles.

    The journal is the first path element below `articles_root`.
    `current_articles` lists the journal's articles (source_path).
    """
    prefix = articles_root.rstrip("/") + "/"

    def journal(path: Column) -> Column:
        rest = F.substring(path, len(prefix) + 1, 1 << 30)
        return F.when(path.startswith(prefix), F.substring_index(rest, "/", 1))

    per = (
        article_matches.withColumn("journal", journal(F.col("source_path")))
        .where(F.col("journal").isNotNull())
        .groupBy("journal", "pattern_name")
        .agg(F.count(F.lit(1)).alias("matches"), F.count_distinct("source_path").alias("articles"))
    )
    sizes = (
        current_articles.withColumn("journal", journal(F.col("source_path")))
        .groupBy("journal")
        .agg(F.count(F.lit(1)).alias("_paths"))
    )
    return per.join(sizes, "journal", "left").select(
        "journal",
        "pattern_name",
        "matches",
        "articles",
        (F.col("articles") / F.col("_paths")).cast("double").alias("share"),
    )


def segment_key() -> list[str]:
    return ["source_path", "_rec", "segment_no"]


def _with_rec(df: DataFrame) -> DataFrame:
    return df.withColumn("_rec", F.coalesce(F.col("record_no"), F.lit(-1)))


def variant_rsid_comentions(matches: DataFrame, rsid_rule: str, excluded_rules: list[str], variant_rules: list[str]) -> DataFrame:
    """Distinct (variant token, rsID token) pairs sharing a segment, with segment and document counts.

    The pairs are the feature itself: each segment contributes its distinct
    variants joined to its distinct rsIDs by an equi-join on the segment.
    """
    m = _with_rec(matches)
    variants = (
        m.where(F.col("pattern_name").isin(variant_rules) & ~F.col("pattern_name").isin(excluded_rules + [rsid_rule]))
        .select(*segment_key(), F.col("token").alias("variant"))
        .distinct()
    )
    rsids = m.where(F.col("pattern_name") == rsid_rule).select(*segment_key(), F.col("token").alias("rsid")).distinct()
    pairs = variants.join(rsids, segment_key())
    return pairs.groupBy("variant", "rsid").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_distinct("source_path", "_rec").alias("publications"),
    )


def overlapping_rule_hits(matches: DataFrame) -> DataFrame:
    """Pairs of different rules that matched at the same place, listed once with rule_a < rule_b."""
    m = _with_rec(matches).select(*segment_key(), "column_no", "record_no", "pattern_name", "token")
    a = m.select(*segment_key(), "column_no", "record_no", F.col("pattern_name").alias("rule_a"), F.col("token").alias("token_a"))
    b = m.select(*segment_key(), "column_no", F.col("pattern_name").alias("rule_b"), F.col("token").alias("token_b"))
    return (
        a.join(b, [*segment_key(), "column_no"])
        .where(F.col("rule_a") < F.col("rule_b"))
        .select("source_path", "record_no", "segment_no", "column_no", "rule_a", "rule_b", "token_a", "token_b")
    )


def token_first_seen(article_matches: DataFrame) -> DataFrame:
    """First modification time and path of each rule's token among current articles, and the article count."""
    first = F.min(F.struct(F.col("modified"), F.col("source_path")))
    return article_matches.groupBy("pattern_name", "token").agg(
        first.alias("_first"), F.count_distinct("source_path").alias("articles")
    ).select(
        "pattern_name",
        "token",
        F.col("_first.modified").alias("first_seen"),
        F.col("_first.source_path").alias("first_path"),
        "articles",
    )


def abstract_rule_trend_by_year(abstract_matches: DataFrame) -> DataFrame:
    """Matches, abstracts and distinct tokens per rule and publication year."""
    return abstract_matches.groupBy("pattern_name", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("source_path", "record_no").alias("abstracts"),
        F.count_distinct("token").alias("tokens"),
    )


def token_folder_keys(counts: DataFrame) -> DataFrame:
    """Every distinct token with its folder key and the number of distinct tokens sharing that key."""
    toks = counts.select("token").distinct().withColumn("key", token_key(F.col("token")))
    sharing = toks.groupBy("key").agg(F.count(F.lit(1)).alias("sharing"))
    return toks.join(sharing, "key").select("token", "key", "sharing")


def refseq_counts(matches: DataFrame) -> DataFrame:
    """Occurrences and distinct (source_path, publication) pairs per catalog, rule and token."""
    return matches.groupBy("catalog", "pattern_name", "token").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct("source_path", "publication").alias("publications"),
    )
