"""A match export that can be stopped, restarted and repeated on a growing corpus without losing or doubling rows.

The ledger lists every exported file with its version. A run exports the files of the corpus that the
ledger lacks, in a few parts. A part has a folder for matches, one for contexts and its share of the
ledger; they are written to a staging folder and appear together by one rename, so a stop leaves complete
parts only, and the next run goes on with the files that none of them has.

A part with a file that has changed since is made anew: all of its files are exported again, and
readers pass over a part as soon as a later one lists any of its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idharvest.session import BROADCAST_MAX_ROWS, broadcast_if_small
from idharvest.sources.corpus import ARTICLE_SUFFIXES, Corpus, ends_with_any
from idharvest.sources.sinks import CONTEXT_EXPORT, MATCH_EXPORT, export_columns, write_json_lines

PART_BYTES = 256 << 20  # of corpus files in a part
MOST_PARTS = 64  # of one run, as each takes a few jobs of its own

LEDGER = "path string, modified timestamp"
SCHEMAS = {
    "matches": "matchedPattern string, matchedPatternLength int, lineNumber int, columnNumber int, publicationName string, patternName string",
    "contexts": "context string, publicationName string",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, staged: str, final: str) -> None:
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        return
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise OSError(f"could not publish {staged} to {final}")


def corpus_files(corpus: Corpus) -> DataFrame:
    """(path, modified, length) of the newest version of every file that the extraction searches."""
    articles = corpus.article_files.where(ends_with_any(F.col("path"), ARTICLE_SUFFIXES)).select("path", "modified", "length")
    archives = corpus.abstract_archives.where(F.col("path").endswith("gz")).select("path", "modified", "length")
    return articles.unionByName(archives).groupBy("path").agg(F.max("modified").alias("modified"), F.max_by("length", "modified").alias("length"))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, folder = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def _part_numbers(spark: SparkSession, out_dir: str) -> list[int]:
    return sorted(int(name.removeprefix("part=")) for name in child_names(spark, out_dir) if name.startswith("part="))


def _ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """(part, path, modified) of all parts, replaced ones included."""
    if not _part_numbers(spark, out_dir):
        return spark.createDataFrame([], f"part int, {LEDGER}")
    files = spark.read.schema(LEDGER).parquet(f"{out_dir}/part=*/files").select("*", "_metadata.file_path")
    return files.select(F.regexp_extract("file_path", r"/part=(\d+)/files/", 1).cast("int").alias("part"), "path", "modified")


def _replaced(ledger: DataFrame) -> DataFrame:
    """(part) for the parts that have a file which a later part has too."""
    newest = ledger.groupBy("path").agg(F.max("part").alias("newest"), F.min("part").alias("oldest")).where("newest > oldest")
    return ledger.join(newest, "path").where("part < newest").select("part").distinct()


def pending_files(spark: SparkSession, corpus: Corpus, out_dir: str) -> DataFrame:
    """(path, modified, length) of the files that `out_dir` lacks, or has in a part with a file that changed since."""
    files, ledger = corpus_files(corpus), _ledger(spark, out_dir)
    valid = ledger.join(_replaced(ledger), "part", "left_anti")
    changed = valid.join(files.select("path", F.col("modified").alias("now")), "path").where("modified <> now").select("part").distinct()
    return files.join(valid.join(changed, "part", "left_anti"), "path", "left_anti")


def pending_corpus(corpus: Corpus, pending: DataFrame) -> Corpus:
    """The part of the corpus that the pending files make up."""
    paths = broadcast_if_small(pending.select("path"), BROADCAST_MAX_ROWS)
    archives = corpus.abstract_archives.join(paths, "path", "left_semi")
    ids = broadcast_if_small(archives.select("archive_id"), BROADCAST_MAX_ROWS)
    return Corpus(corpus.article_files.join(paths, "path", "left_semi"), archives, corpus.citation_records.join(ids, "archive_id", "left_semi"))


def resumable_export(spark: SparkSession, corpus: Corpus, extract, out_dir: str, part_bytes: int = PART_BYTES, max_parts: int | None = None) -> bool:
    """Export what `extract` finds in the files that `out_dir` lacks; return True when it has all files.

    `extract` turns a corpus into matches with their source_path. `max_parts` stops the run after that many
    parts, as an operator would stop it; calling again goes on.
    """
    pending = pending_files(spark, corpus, out_dir).checkpoint()
    size = pending.agg(F.count("path"), F.sum("length")).first()
    if not size[0]:
        return True
    parts = max(1, min(MOST_PARTS, -(-(size[1] or 0) // part_bytes)))
    share = lambda path: F.pmod(F.xxhash64(path), F.lit(parts))
    first = max(_part_numbers(spark, out_dir), default=-1) + 1
    matches = extract(pending_corpus(corpus, pending)).persist()
    try:
        for k in range(parts):
            if k == max_parts:
                return False
            stage = f"{out_dir}/_staging/{uuid.uuid4().hex[:12]}"
            own = matches.where(share("source_path") == k)
            write_json_lines(export_columns(own, MATCH_EXPORT), f"{stage}/matches")
            write_json_lines(export_columns(own, CONTEXT_EXPORT), f"{stage}/contexts")
            pending.where(share("path") == k).select("path", "modified").write.parquet(f"{stage}/files")
            publish(spark, stage, f"{out_dir}/part={first + k}")
    finally:
        matches.unpersist()
    return True


def read_export(spark: SparkSession, out_dir: str, which: str = "matches") -> DataFrame:
    """Rows of the match or the context export, from all parts that no later one replaces."""
    replaced = {row.part for row in _replaced(_ledger(spark, out_dir)).collect()}
    folders = [f"{out_dir}/part={part}/{which}" for part in _part_numbers(spark, out_dir) if part not in replaced]
    return spark.read.schema(SCHEMAS[which]).json(folders) if folders else spark.createDataFrame([], SCHEMAS[which])
