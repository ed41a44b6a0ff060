"""Incremental extraction over a stream of article file versions.

The stream delivers rows of the file listing (path, file_name, modified,
length, text) in arrival order. Each micro-batch is handled by
`foreachBatch`:

* the versions it carries are appended to a version log (path, modified);
* every readable version is matched on its own text (gate included) and its
  matches are appended to a match log, tagged with (path, modified).

Each batch writes into a folder of its own attempt, so a batch replayed after
a restart adds an identical copy that readers drop; an attempt cut short
never commits its files (they stay in Spark's `_temporary` folder, which
readers skip). The stream's checkpoint records which input was consumed, so a
restart resumes after the last committed batch.

Readers resolve the logs: a path's matches are those of its newest version
seen so far, whatever the arrival order, so a late row carrying an older
version never replaces a newer one, and a newer version replaces (retracts)
all matches of the older one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idharvest.operators.rules import Rule
from idharvest.plans.corpus import article_version_matches
from idharvest.sources.corpus import ARTICLE_SUFFIXES, ends_with_any

LISTING_SCHEMA = "path string, file_name string, modified timestamp, length bigint, text string"


def listing_stream(spark: SparkSession, path: str, files_per_batch: int = 1_000) -> DataFrame:
    """A stream of listing rows from the Parquet files in the folder `path`.

    Files are taken in arrival order, at most `files_per_batch` per micro-batch. Results don't depend on that order.
    """
    return spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def table_pattern(root: str, name: str) -> str:
    """A pattern for the table `name` below `root` alone, be it a file or a folder; streams take a single file only by a pattern."""
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def _batch_writer(rules: list[Rule], state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        rows = batch.where(ends_with_any(F.col("path"), ARTICLE_SUFFIXES))
        rows.select("path", "modified").distinct().write.parquet(f"{state_dir}/versions/{attempt}")
        matches = article_version_matches(rows, rules)
        matches.select(
            "source_path",
            "publication",
            "modified",
            "segment_no",
            "column_no",
            "token",
            "token_length",
            F.col("segment").alias("context"),
            "pattern_name",
            "keyword_in_segment",
            "excluded",
        ).write.parquet(f"{state_dir}/matches/{attempt}")

    return handle


def run_incremental_extraction(stream: DataFrame, rules: list[Rule], state_dir: str, checkpoint_dir: str) -> None:
    """Consume everything available on `stream` into the logs under `state_dir`, then stop.

    Calling it again later (after more input arrived, or after a crash)
    resumes from the checkpoint without losing or repeating input.
    """
    (
        stream.writeStream.foreachBatch(_batch_writer(rules, state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


MATCH_LOG_SCHEMA = (
    "source_path string, publication string, modified timestamp, segment_no int, column_no int, token string, "
    "token_length int, context string, pattern_name string, keyword_in_segment boolean, excluded boolean"
)


def version_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct (path, modified) versions seen so far."""
    return _read_log(spark, f"{state_dir}/versions", "path string, modified timestamp").select("path", "modified").distinct()


def match_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Matches of every version seen so far, once per version and position."""
    cols = [f.split(" ")[0] for f in MATCH_LOG_SCHEMA.split(", ")]
    return _read_log(spark, f"{state_dir}/matches", MATCH_LOG_SCHEMA).select(*cols).distinct()


def current_matches(spark: SparkSession, state_dir: str) -> DataFrame:
    """Matches of each path's newest version seen so far."""
    newest = version_log(spark, state_dir).groupBy("path").agg(F.max("modified").alias("modified"))
    newest = newest.withColumnRenamed("path", "source_path")
    return match_log(spark, state_dir).join(newest, ["source_path", "modified"], "left_semi")


def running_token_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Token counts over each path's newest version; tokens whose count fell to zero have no row."""
    return current_matches(spark, state_dir).groupBy("pattern_name", "token").agg(F.count(F.lit(1)).alias("count"))


def daily_matches(spark: SparkSession, state_dir: str) -> DataFrame:
    """Matches and matching versions per UTC day of modification and rule, every version counted."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("modified")) / F.lit(86_400_000_000)).cast("int"))
    m = match_log(spark, state_dir).withColumn("day", utc_day)
    return m.groupBy("day", "pattern_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("source_path", "modified").alias("files"),
    )
