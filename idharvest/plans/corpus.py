"""The mixed corpus: segments and matches of article files and abstract archives.

Articles take the body between section markers, with line ends turned into
spaces, cut into sentences. Abstracts are cut into lines. Archives are routed
by a path ending in 'gz'; article files by a name ending in '.txt' or '.xml'.

The keyword gate is decided per corpus file by default: an article file is one
row, so its gate is computed inside the row; an archive holds many abstracts,
so its gate comes from a partially aggregated presence table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idharvest.functions import text as T
from idharvest.operators.extract import (
    explode_segments,
    find_matches,
    gate_by_scope,
    keyword_rule_ids,
)
from idharvest.operators.rules import Rule
from idharvest.session import shared_dir, spread
from idharvest.sources.corpus import (
    Corpus,
    abstract_docs,
    archive_paths,
    article_versions,
    current_version_matches,
    read_abstracts,
    read_articles,
    with_context_digest,
    without_repeats,
)

MATCH_COLUMNS = [
    "source_path",
    "publication",
    "record_no",
    "segment_no",
    "column_no",
    "token",
    "token_length",
    "context",
    "pattern_name",
    "keyword_in_segment",
    "excluded",
]

SEGMENT_COLUMNS = ["source_path", "publication", "record_no", "segment_no", "segment"]


# ---------------------------------------------------------------- segments


def article_bodies(article_files: DataFrame) -> DataFrame:
    """Body of each current article, line ends turned into spaces."""
    return read_articles(article_files).select(
        "source_path", "publication", T.unwrap_lines(T.body(F.col("text"))).alias("body")
    )


def article_sentences(article_files: DataFrame) -> DataFrame:
    """Numbered sentences of the current articles' bodies."""
    docs = article_bodies(article_files).select(
        "source_path", "publication", T.sentences(F.col("body")).alias("segments")
    )
    return explode_segments(docs)


def article_physical_lines(article_files: DataFrame) -> DataFrame:
    """Numbered physical lines of the current articles' whole text."""
    docs = read_articles(article_files).select(
        "source_path", "publication", T.physical_lines(F.col("text")).alias("segments")
    )
    return explode_segments(docs)


def abstract_lines(corpus: Corpus, parts: str = "last") -> DataFrame:
    """Numbered lines of the abstract documents."""
    docs = read_abstracts(corpus, parts).select(
        "source_path", "publication", "record_no", T.abstract_lines(F.col("text")).alias("segments")
    )
    return explode_segments(docs)


def corpus_segments(corpus: Corpus, parts: str = "last") -> DataFrame:
    """Searched segments of the mixed corpus: article sentences and lines of 'gz' archives."""
    arts = article_sentences(corpus.article_files).select(
        "source_path", "publication", F.lit(None).cast("bigint").alias("record_no"), "segment_no", "segment"
    )
    abst = abstract_lines(corpus, parts).where(F.col("source_path").endswith("gz"))
    return arts.unionByName(abst.select(*SEGMENT_COLUMNS))


# ---------------------------------------------------------------- documents for extraction


def article_docs(article_files: DataFrame, mode: str = "sentences") -> DataFrame:
    """Every readable article version with its segments array.

    mode='sentences' searches body sentences; mode='lines' searches the
    physical lines of the whole file. Columns: source_path, publication,
    modified, segments.
    """
    text = F.col("text")
    if mode == "sentences":
        segs = T.sentences(T.unwrap_lines(T.body(text)))
    elif mode == "lines":
        segs = T.physical_lines(text)
    else:
        raise ValueError("mode must be 'sentences' or 'lines'")
    return spread(article_versions(article_files)).select(
        F.col("path").alias("source_path"), F.col("file_name").alias("publication"), "modified", segs.alias("segments")
    )


def article_version_matches(
    article_files: DataFrame,
    rules: list[Rule],
    *,
    mode: str = "sentences",
    keep_excluded: bool = False,
    gated: bool = True,
) -> DataFrame:
    """Matches of every readable article version, each version gated on its own text.

    Columns: source_path, publication, modified, segment_no, segment and the match fields.
    """
    docs = article_docs(article_files, mode)
    if gated:
        docs = docs.withColumn("_kw", keyword_rule_ids(F.col("segments"), rules))
    segs = explode_segments(docs)
    return find_matches(segs, rules, gate_col="_kw" if gated else None, keep_excluded=keep_excluded).drop("_kw")


def article_matches(
    article_files: DataFrame,
    rules: list[Rule],
    *,
    mode: str = "sentences",
    keep_excluded: bool = False,
    gated: bool = True,
) -> DataFrame:
    """Matches of the current version of every article file."""
    m = article_version_matches(article_files, rules, mode=mode, keep_excluded=keep_excluded, gated=gated)
    return current_version_matches(m, article_files)


def abstract_segments(citation_records: DataFrame, rules: list[Rule], parts: str = "last") -> DataFrame:
    """Abstract documents with the array of their lines and, in `_kw`, the rules whose keyword they hold."""
    docs = abstract_docs(citation_records, parts).select(
        "archive_id", "record_no", "publication", "year", T.abstract_lines(F.col("text")).alias("segments")
    )
    return docs.withColumn("_kw", keyword_rule_ids(F.col("segments"), rules))


def marked_abstract_matches(docs: DataFrame, rules: list[Rule], keep_excluded: bool = False) -> DataFrame:
    """Ungated matches of `abstract_segments` and, from the same pass, a row without token for each keyword rule present in an abstract."""
    return find_matches(explode_segments(docs, markers_col="_kw"), rules, keep_excluded=keep_excluded, marker_col="_marker")


def abstract_matches(
    corpus: Corpus,
    rules: list[Rule],
    *,
    gate: str = "file",
    parts: str = "last",
    keep_excluded: bool = False,
) -> DataFrame:
    """Matches of the abstracts of archives whose path ends in 'gz'.

    gate='file' opens a keyword rule for the whole archive when any abstract
    of it holds the keyword; gate='publication' decides per abstract;
    gate='none' applies no keyword gate.
    """
    if gate not in ("file", "publication", "none"):
        raise ValueError("gate must be 'file', 'publication' or 'none'")
    docs = abstract_segments(spread(corpus.citation_records), rules, parts)
    if gate != "file" or all(r.keyword is None for r in rules):
        segs = explode_segments(docs)
        m = find_matches(segs, rules, gate_col="_kw" if gate == "publication" else None, keep_excluded=keep_excluded)
        m = m.drop("_kw")
    else:
        # The small result is checkpointed to the shared folder so that the
        # archive-wide presence table and the matches it gates are both read
        # from it instead of parsing every record twice.
        shared_dir(corpus.citation_records.sparkSession)
        raw = marked_abstract_matches(docs, rules, keep_excluded).checkpoint(eager=True)
        presence = raw.where(F.col("token").isNull()).select("archive_id", "rule_id").distinct()
        m = raw.where(F.col("token").isNotNull()).drop("_marker")
        n_kw = sum(1 for r in rules if r.keyword is not None)
        bound = corpus.abstract_archives.count() * n_kw
        m = gate_by_scope(m, presence, ["archive_id"], rules, presence_bound=bound)
    # A record loaded twice gives identical rows; keep one.
    m = without_repeats(with_context_digest(m))
    return m.join(archive_paths(corpus.abstract_archives, suffix="gz"), "archive_id")


def corpus_matches(
    corpus: Corpus,
    rules: list[Rule],
    *,
    gate: str = "file",
    parts: str = "last",
    keep_excluded: bool = False,
) -> DataFrame:
    """Every match of `rules` in the mixed corpus, gated and with exclusions applied.

    Columns: MATCH_COLUMNS plus rule_id, catalog, modified (articles) and year (abstracts).
    Article rows have a null record_no. For articles the gate scope is the
    file under both 'file' and 'publication'.
    """
    art = article_matches(corpus.article_files, rules, keep_excluded=keep_excluded, gated=gate != "none")
    art = art.select(
        "source_path",
        "publication",
        F.lit(None).cast("bigint").alias("record_no"),
        "segment_no",
        "column_no",
        "token",
        "token_length",
        F.col("segment").alias("context"),
        "pattern_name",
        "keyword_in_segment",
        "excluded",
        "rule_id",
        "catalog",
        "modified",
        F.lit(None).cast("int").alias("year"),
    )
    abst = abstract_matches(corpus, rules, gate=gate, parts=parts, keep_excluded=keep_excluded).select(
        "source_path",
        "publication",
        F.col("record_no").cast("bigint").alias("record_no"),
        "segment_no",
        "column_no",
        "token",
        "token_length",
        F.col("segment").alias("context"),
        "pattern_name",
        "keyword_in_segment",
        "excluded",
        "rule_id",
        "catalog",
        F.lit(None).cast(art.schema["modified"].dataType).alias("modified"),
        "year",
    )
    return art.unionByName(abst)


def extraction_rows(matches: DataFrame) -> DataFrame:
    """The public match columns, in order."""
    return matches.select(*MATCH_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what `article_bodies` returns.
ARTICLE_BODIES_SQL = """
WITH newest AS (
    SELECT path, max(modified) AS modified
    FROM article_files
    WHERE ends_with(path, '.txt') OR ends_with(path, '.xml')
    GROUP BY path
), docs AS (
    SELECT DISTINCT a.path, a.file_name, a.text
    FROM article_files AS a
    JOIN newest AS n ON a.path = n.path AND a.modified = n.modified
    WHERE a.text IS NOT NULL
)
SELECT path AS source_path,
       file_name AS publication,
       regexp_replace(coalesce(regexp_split_to_array(text, '====\\s(?:Body|Refs)')[2], ''), '\\r\\n|\\r|\\n', ' ', 'g') AS body
FROM docs
"""

# Reference SQL stating what `article_physical_lines` returns.
ARTICLE_PHYSICAL_LINES_SQL = """
WITH newest AS (
    SELECT path, max(modified) AS modified
    FROM article_files
    WHERE ends_with(path, '.txt') OR ends_with(path, '.xml')
    GROUP BY path
), docs AS (
    SELECT DISTINCT a.path, a.file_name, a.text
    FROM article_files AS a
    JOIN newest AS n ON a.path = n.path AND a.modified = n.modified
    WHERE a.text IS NOT NULL
), lines AS (
    SELECT path, file_name,
           unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS segment,
           unnest(generate_series(1, len(regexp_split_to_array(text, '\\r\\n|\\r|\\n')))) AS segment_no
    FROM docs
)
SELECT path AS source_path, file_name AS publication, CAST(segment_no AS INTEGER) AS segment_no, segment
FROM lines
WHERE segment <> ''
"""
