"""A corpus from a folder of publications: plain articles and compressed archives of citation records.

Spark's own readers pass over files whose names begin with '_' or '.', so folders are listed and files are
opened in tasks here, through the file system that the folder's address names.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idharvest.session import shared_dir, spread, workers_import
from idharvest.sources.corpus import ARTICLE_SUFFIXES, LISTED_SUFFIXES, Corpus, ends_with_any

RECORD = re.compile(rb"(?s)<(PubmedArticle|PubmedBookArticle|DeleteCitation)\b.*?</\1\s*>")
START = re.compile(rb"<(?:PubmedArticle|PubmedBookArticle|DeleteCitation)\b")
PIECE = 1 << 20  # bytes of an archive that are unpacked at once
RECORDS = 256  # records that leave a task at once

LISTED = "path string, folder boolean, modified timestamp, length bigint"
FILE = "path string, modified timestamp, length bigint"


def _listed(root: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(base + folder))
                yield pa.record_batch(
                    {
                        "path": pa.array([info.path[len(base) :] for info in found], pa.string()),
                        "folder": pa.array([info.type == fs.FileType.Directory for info in found], pa.bool_()),
                        "modified": pa.array([info.mtime for info in found], pa.timestamp("us", "UTC")),
                        "length": pa.array([info.size for info in found], pa.int64()),
                    }
                )

    return run


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modified, length) of every file below `folder`, at any depth and of any name. Paths begin with '/' at the folder.

    The folders of one level are listed in as many tasks as there are cores, and then those of the next level.
    """
    shared_dir(spark)
    workers_import(spark)
    root = _address(folder)
    level, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not level.isEmpty():
        levels.append(spread(level).mapInArrow(_listed(root), LISTED).checkpoint())
        level = levels[-1].where("folder").select("path")
    files = levels[0]
    for more in levels[1:]:
        files = files.unionByName(more)
    return files.where("not folder").select("path", "modified", "length")


def _address(folder: str) -> str:
    folder = folder.rstrip("/")
    return folder.replace("file:", "", 1) if re.match("file:/(?!/)", folder) else folder


def _texts(root: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for k, path in enumerate(batch.column("path").to_pylist()):
                with store.open_input_stream(base + path, compression=None) as file:
                    text = file.read().decode("utf-8", "replace")
                row = batch.slice(k, 1)
                yield pa.record_batch({**dict(zip(row.schema.names, row.columns)), "text": pa.array([text], pa.string())})

    return run


def cut_records(pieces: Iterable[bytes]) -> Iterator[str]:
    """The citations and deletions in an archive that comes in pieces. One that breaks off at the end is kept as far as it goes."""
    held, searched = b"", 0
    for piece in pieces:
        held += piece
        if held.find(b">", searched) < 0:
            continue
        end = 0
        for record in RECORD.finditer(held):
            yield record[0].decode("utf-8", "replace")
            end = record.end()
        held = held[end:]
        searched = len(held)
    broken = START.search(held)
    if broken:
        yield held[broken.start() :].decode("utf-8", "replace")


def _records(root: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for archive_id, path in zip(batch.column("archive_id").to_pylist(), batch.column("path").to_pylist()):
                with store.open_input_stream(base + path, compression="gzip") as file:
                    first = 1
                    for xml in itertools.batched(cut_records(iter(lambda: file.read(PIECE), b"")), RECORDS):
                        yield pa.record_batch({"archive_id": [archive_id] * len(xml), "record_no": range(first, first + len(xml)), "xml": xml})
                        first += len(xml)

    return run


def read_folder(spark: SparkSession, folder: str) -> Corpus:
    """The corpus tables of all .txt, .xml and .gz files in `folder` and the folders below it.

    .txt and .xml files are articles, .gz files are archives of citation records, whatever else is in their names.
    Endings are case-sensitive. Paths begin with '/' at the folder. Bytes that are no UTF-8 become U+FFFD. An archive
    is unpacked in pieces, so it never has to fit in memory; record_no counts its records. For repeated use, write the
    three tables as Parquet once and load them from there.
    """
    root = _address(folder)
    files = list_files(spark, folder).where(ends_with_any(F.col("path"), LISTED_SUFFIXES)).withColumn("file_name", F.substring_index("path", "/", -1))
    articles = files.where(ends_with_any(F.col("path"), ARTICLE_SUFFIXES))
    archives = files.where(F.col("path").endswith(".gz")).withColumn("archive_id", F.xxhash64("path"))
    evenly = lambda rows: rows.repartition(rows.sparkSession.sparkContext.defaultParallelism * 4, "path")
    texts = evenly(articles).mapInArrow(_texts(root), f"{FILE}, file_name string, text string")
    records = evenly(archives.select("archive_id", "path")).mapInArrow(_records(root), "archive_id bigint, record_no bigint, xml string")
    return Corpus(
        texts.select("path", "file_name", "modified", "length", "text"),
        archives.select("archive_id", "path", "file_name", "modified", "length"),
        records,
    )
