"""Streaming jobs over file listings and citation records, each returning its final result after the stream is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idharvest.operators.rules import load_rules
from idharvest.session import fresh_dir, table
from idharvest.streaming import abstracts as ABS
from idharvest.streaming import incremental as INC


def _drain(spark: SparkSession, root: str, run: str | None) -> str:
    """Take in what arrived since the last call with the folder `run` (by default a new one); return its state."""
    rules = load_rules(table(spark, root, "rule_catalog"), ["accessions"])
    run = run or fresh_dir(spark, "incremental")
    stream = INC.listing_stream(spark, INC.table_pattern(root, "article_files"))
    INC.run_incremental_extraction(stream, rules, f"{run}/state", f"{run}/checkpoint")
    return f"{run}/state"


def incremental_corpus_extraction(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Accession matches of each article path's newest version, kept up to date from the file stream."""
    state = _drain(spark, root, run)
    return INC.current_matches(spark, state).select(
        "source_path", "publication", "segment_no", "column_no", "token", "token_length", "context",
        "pattern_name", "keyword_in_segment", "excluded",
    )


def streaming_token_counts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Running accession token counts over the file stream, corrected when files are revised."""
    return INC.running_token_counts(spark, _drain(spark, root, run))


def streaming_daily_matches(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Accession matches per day of file modification over the file stream."""
    return INC.daily_matches(spark, _drain(spark, root, run)).select(
        "day", "pattern_name", F.col("matches").cast("bigint"), F.col("files").cast("bigint")
    )


def streaming_abstract_matches(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Live-rule matches of all abstracts in force, kept up to date from the stream of citation records."""
    rules = load_rules(table(spark, root, "rule_catalog"), ["accessions", "variants"])
    archives = table(spark, root, "abstract_archives")
    run = run or fresh_dir(spark, "abstracts")
    records = spark.readStream.schema(table(spark, root, "citation_records").schema).option("maxFilesPerTrigger", 1_000)
    ABS.follow_abstracts(records.parquet(INC.table_pattern(root, "citation_records")), archives, rules, f"{run}/state", f"{run}/checkpoint")
    columns = ["source_path", "publication", "record_no", "segment_no", "column_no", "token", "token_length", "context", "pattern_name", "keyword_in_segment"]
    return ABS.current_abstract_matches(spark, f"{run}/state", archives, rules).select(*columns)
