"""Jobs that apply the operators to whole tables. Each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idharvest.llm import (
    decontamination,
    license_scan,
    line_dedup,
    line_frequency,
    ngram_join,
    page_text,
    quality_classifier,
    repeated_text,
    source_mix,
    token_counts,
    whitening,
)
from idharvest.session import table


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are too short, repeat themselves, or consist of their source's recurring lines?"""
    rows = line_frequency.judged(table(spark, root, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "left")
    return rows.select("doc_id", *(F.col(f"_{n}").alias(n) for n in names))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, and where?"""
    return decontamination.benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are nearly the same?"""
    return ngram_join.near_duplicates(table(spark, root, "documents"))


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that it shares with others?"""
    rows = line_dedup.deduplicated(table(spark, root, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return rows.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), kept.alias("kept_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words does a mix by source weights take of each document?"""
    rows = source_mix.mixed(table(spark, root, "documents").select("doc_id", "source", "text"))
    taken = F.col("_copies") * F.col("_size")
    return rows.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), taken.alias("taken"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is the main text of each page?"""
    return page_text.extracted(table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have?"""
    rows = repeated_text.without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return rows.select("doc_id", size.alias("n_bytes"), F.col("_n_removed").alias("n_removed"), F.col("_n_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good is each document's text, by what the labels call good?"""
    docs = table(spark, root, "documents")
    return quality_classifier.score(docs, quality_classifier.train(docs, table(spark, root, "labels"), metadata=("n_chars",)))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens has each document? `tokenizer` is a definition's path, by default byte_bpe_50k.json in TOKENIZER_DIR."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Where does each embedding lie along the leading components, in standard deviations?"""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    rows = whitening.transform(vectors, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(F.array(*map(F.lit, model.explained)).cast("array<double>"), "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which documents name a license or carry its text?"""
    rows = license_scan.licenses(table(spark, root, "documents"))
    return rows.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})
