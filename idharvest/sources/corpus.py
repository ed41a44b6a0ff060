"""Corpus readers: file listing, article versions, abstract documents.

The corpus arrives as three tables: `article_files` (one row per listed file
version, text included), `abstract_archives` (one row per compressed archive)
and `citation_records` (one row per top-level element of an archive). The
readers here turn them into documents: (source_path, publication, text) for
articles and (archive, record, PMID, text) for abstracts.

Large text never travels through a shuffle just to pick the current version of
a file: extraction runs on every readable version where it lies, and the small
(path, modified) table of current versions filters the much smaller match rows
afterwards (see `current_version_matches`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idharvest.functions import xml as X
from idharvest.session import BROADCAST_MAX_ROWS, broadcast_if_small, table

LISTED_SUFFIXES = (".gz", ".txt", ".xml")
ARTICLE_SUFFIXES = (".txt", ".xml")


@dataclass(frozen=True)
class Corpus:
    """The three corpus tables."""

    article_files: DataFrame
    abstract_archives: DataFrame
    citation_records: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Corpus":
        return cls(
            table(spark, root, "article_files"),
            table(spark, root, "abstract_archives"),
            table(spark, root, "citation_records"),
        )


def ends_with_any(col: Column, suffixes: tuple[str, ...]) -> Column:
    cond = None
    for s in suffixes:
        term = col.endswith(s)
        cond = term if cond is None else (cond | term)
    return cond


def scan_corpus(corpus: Corpus) -> DataFrame:
    """Listed corpus files whose names end in .gz, .txt or .xml (case-sensitive).

    kind is 'archive' for paths ending in 'gz', else 'article'; source names the table.
    """
    arts = corpus.article_files.select("path", F.lit("article_files").alias("source"))
    arcs = corpus.abstract_archives.select("path", F.lit("abstract_archives").alias("source"))
    listed = arts.unionByName(arcs).where(ends_with_any(F.col("path"), LISTED_SUFFIXES)).distinct()
    kind = F.when(F.col("path").endswith("gz"), F.lit("archive")).otherwise(F.lit("article"))
    return listed.select("path", kind.alias("kind"), "source")


# ---------------------------------------------------------------- articles


def article_versions(article_files: DataFrame) -> DataFrame:
    """Readable article file versions: names ending in .txt or .xml with non-null text."""
    return article_files.where(ends_with_any(F.col("path"), ARTICLE_SUFFIXES) & F.col("text").isNotNull())


def current_article_keys(article_files: DataFrame) -> DataFrame:
    """(path, modified) of the newest version of every article path, readable or not."""
    return (
        article_files.where(ends_with_any(F.col("path"), ARTICLE_SUFFIXES))
        .groupBy("path")
        .agg(F.max("modified").alias("modified"))
    )


def read_articles(article_files: DataFrame) -> DataFrame:
    """Current version of each article path as a document (source_path, publication, text).

    A path whose newest version has null text gives no row; identical repeated
    rows count once.
    """
    keys = current_article_keys(article_files)
    docs = article_versions(article_files).join(keys, ["path", "modified"], "left_semi")
    # `modified` stays in, so that repeats are removed where the join has put the rows.
    docs = docs.select("path", "modified", "file_name", "text").distinct()
    return docs.select(F.col("path").alias("source_path"), F.col("file_name").alias("publication"), "text")


def readable_article_paths(article_files: DataFrame) -> DataFrame:
    """(source_path) of the articles that `read_articles` gives, found without moving any text."""
    newest = F.max(F.struct("modified", F.col("text").isNotNull().alias("readable")))
    return (
        article_files.where(ends_with_any(F.col("path"), ARTICLE_SUFFIXES) & F.col("modified").isNotNull())
        .groupBy("path")
        .agg(newest.alias("_newest"))
        .where("_newest.readable")
        .select(F.col("path").alias("source_path"))
    )


def with_context_digest(matches: DataFrame) -> DataFrame:
    """Add the digest by which `without_repeats` compares contexts."""
    return matches.withColumn("_digest", F.xxhash64("segment"))


def without_repeats(matches: DataFrame) -> DataFrame:
    """Each match once; contexts are compared by their digest, so that jobs that don't use them never shuffle them."""
    return matches.dropDuplicates([c for c in matches.columns if c != "segment"]).drop("_digest")


def current_version_matches(matches: DataFrame, article_files: DataFrame) -> DataFrame:
    """Keep rows taken from the newest version of each path, once.

    `matches` carries source_path and modified of the version it came from.
    Identical repeated file rows give identical rows, removed by a hash
    aggregation that reuses the join's partitioning by (source_path,
    modified). The join shuffles only match rows and the small key table.
    """
    keys = current_article_keys(article_files).withColumnRenamed("path", "source_path")
    return without_repeats(with_context_digest(matches).join(keys, ["source_path", "modified"], "left_semi"))


# ---------------------------------------------------------------- abstracts


def parsed_citations(citation_records: DataFrame) -> DataFrame:
    """Citation records with their own PMID and the raw content of their abstract parts.

    Columns: archive_id, record_no, pmid (null without own PMID), parts and
    year. DeleteCitation elements and records without a MedlineCitation are
    left out. Every field is read from the raw record in one regex pass.
    """
    xml = F.col("xml")
    return (
        citation_records.where(X.is_citation(xml) & ~X.is_delete(xml))
        .select("archive_id", "record_no", "xml", X.own_pmid_element(xml).alias("_head"))
        .select(
            "archive_id",
            "record_no",
            X.own_pmid(F.col("_head")).alias("pmid"),
            X.abstract_parts(xml).alias("parts"),
            X.publication_year(xml).alias("year"),
        )
    )


def abstract_docs(citation_records: DataFrame, parts: str = "last") -> DataFrame:
    """One abstract document per citation record with its own PMID and non-empty text.

    parts='last' keeps the last part that starts with plain text, cut at its
    first '<' or '&', entities left escaped; parts='all' keeps every part with
    markup removed and entities decoded, joined with LF. Repeated records are
    not removed here (see the callers).
    Columns: archive_id, record_no, publication, text, year.
    """
    if parts not in ("last", "all"):
        raise ValueError("parts must be 'last' or 'all'")
    text = X.last_plain_part(F.col("parts")) if parts == "last" else X.all_parts_text(F.col("parts"))
    return (
        parsed_citations(citation_records)
        .where(F.col("pmid").isNotNull())
        .select("archive_id", "record_no", F.col("pmid").alias("publication"), text.alias("text"), "year")
        .where(F.col("text") != "")
    )


def archive_paths(abstract_archives: DataFrame, suffix: str | None = None) -> DataFrame:
    """(archive_id, source_path) of archives, optionally only those whose path ends with `suffix`.

    The listing has one row per archive; it is broadcast when it is small
    enough and joined by shuffle otherwise.
    """
    arcs = abstract_archives.select("archive_id", F.col("path").alias("source_path"))
    if suffix is not None:
        arcs = arcs.where(F.col("source_path").endswith(suffix))
    return broadcast_if_small(arcs, BROADCAST_MAX_ROWS, bound=_listing_rows(abstract_archives))


def _listing_rows(abstract_archives: DataFrame) -> int:
    return abstract_archives.count()


def read_abstracts(corpus: Corpus, parts: str = "last") -> DataFrame:
    """Abstract documents with their archive path: source_path, publication, record_no, text."""
    docs = abstract_docs(corpus.citation_records, parts).distinct()
    return docs.join(archive_paths(corpus.abstract_archives), "archive_id").select(
        "source_path", "publication", "record_no", "text"
    )


def citations_without_pmid(corpus: Corpus) -> DataFrame:
    """Citation records whose MedlineCitation has no PMID child, with the count of other PMIDs."""
    xml = F.col("xml")
    recs = (
        corpus.citation_records.where(X.is_citation(xml) & ~X.is_delete(xml))
        .where(X.own_pmid_element(xml).isNull())
        .select("archive_id", "record_no", F.size(X.pmid_elements(xml)).cast("int").alias("cited_pmids"))
        .distinct()
    )
    arcs = corpus.abstract_archives.select("archive_id", "path")
    return recs.join(arcs, "archive_id", "left").select("archive_id", "record_no", "path", "cited_pmids")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what `scan_corpus` returns.
SCAN_CORPUS_SQL = """
SELECT DISTINCT path,
       CASE WHEN ends_with(path, 'gz') THEN 'archive' ELSE 'article' END AS kind,
       source
FROM (
    SELECT path, 'article_files' AS source FROM article_files
    UNION ALL
    SELECT path, 'abstract_archives' AS source FROM abstract_archives
) AS listed
WHERE ends_with(path, '.gz') OR ends_with(path, '.txt') OR ends_with(path, '.xml')
"""

# Reference SQL stating what `read_articles` returns.
READ_ARTICLES_SQL = """
WITH newest AS (
    SELECT path, max(modified) AS modified
    FROM article_files
    WHERE ends_with(path, '.txt') OR ends_with(path, '.xml')
    GROUP BY path
)
SELECT DISTINCT a.path AS source_path, a.file_name AS publication, a.text
FROM article_files AS a
JOIN newest AS n ON a.path = n.path AND a.modified = n.modified
WHERE a.text IS NOT NULL
"""
