"""Runnable jobs: each reads the corpus tables from a folder and returns a DataFrame.

Every function takes a SparkSession and the folder holding the Parquet tables
(`article_files`, `abstract_archives`, `citation_records`, `rule_catalog`,
`documents`). Jobs that also write files (exports, reports, quarantine tables,
merged state) write below the session's shared folder (`spark.checkpoint.dir`)
in a fresh sub-folder per run and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idharvest.functions import text as T
from idharvest.operators import rank as R
from idharvest.operators.extract import explode_segments, find_matches, keyword_rule_ids
from idharvest.operators.rules import Rule, load_rules, rejected_rules, rules_frame, validation_report
from idharvest.plans import components as C
from idharvest.plans import contexts as X
from idharvest.plans import corpus as P
from idharvest.plans import curation as CUR
from idharvest.plans import identifiers as I
from idharvest.plans import maintenance as M
from idharvest.plans import releases as REL
from idharvest.plans import reporting as REP
from idharvest.plans import statistics as S
from idharvest.plans import variants as V
from idharvest.plans import withdrawals as W
from idharvest.session import fresh_dir, shared_dir, table
from idharvest.sources import corpus as SRC
from idharvest.sources.files import read_folder

LIVE = ["accessions", "variants"]
BUILT_IN = ["accessions", "variants", "variants_hgvs", "variants_other", "refseq"]
# Folder of the article files in the listing's paths; the journal folder is the
# first path element below it.
ARTICLES_ROOT = "/corpus/articles"
# Run start stamped on the report tree root.
REPORT_RUN_START = datetime(2026, 4, 5, 18, 8, tzinfo=timezone.utc)

MATCH_COLUMNS = P.MATCH_COLUMNS


def _corpus(spark: SparkSession, root: str) -> SRC.Corpus:
    return SRC.Corpus.load(spark, root)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "rule_catalog")


def _rules(spark, root, catalogs, positions=None, names=None) -> list[Rule]:
    return load_rules(_catalog(spark, root), catalogs, positions=positions, names=names)


def _matches(spark, root, catalogs, names=None, **kw) -> DataFrame:
    return P.corpus_matches(_corpus(spark, root), _rules(spark, root, catalogs, names=names), **kw)


def _matches_once(spark, root, catalogs, **kw) -> DataFrame:
    """Matches written once to the shared checkpoint folder, for jobs that read them more than once.

    Without it every branch of such a job (a self-join, a ranking and its
    examples, nodes and edges of a graph) would repeat the extraction.
    """
    shared_dir(spark)
    return _matches(spark, root, catalogs, **kw).checkpoint(eager=True)


def _token_counts_once(spark, root) -> DataFrame:
    """Token counts of the live rules, written once for jobs that read them more than once."""
    shared_dir(spark)
    return S.token_counts(_matches(spark, root, LIVE)).checkpoint(eager=True)


def _rules_df(spark, rules: list[Rule]) -> DataFrame:
    return rules_frame(spark, rules)


# ---------------------------------------------------------------- sources and segments


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Corpus files the extraction jobs read, with their kind and source table."""
    return SRC.scan_corpus(_corpus(spark, root))


def read_articles(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each article file as a document."""
    return SRC.read_articles(table(spark, root, "article_files"))


def read_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Abstract documents: last plain abstract part, cut at markup."""
    return SRC.read_abstracts(_corpus(spark, root), "last")


def read_abstracts_all_parts(spark: SparkSession, root: str) -> DataFrame:
    """Abstract documents keeping every part, markup removed, entities decoded."""
    return SRC.read_abstracts(_corpus(spark, root), "all")


def citations_without_pmid(spark: SparkSession, root: str) -> DataFrame:
    """Citation records without their own PMID, also written to a quarantine table."""
    rows = SRC.citations_without_pmid(_corpus(spark, root))
    out = fresh_dir(spark, "quarantine-citations")
    rows.write.parquet(out)
    return spark.read.parquet(out)


def article_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Body of each current article with line ends turned into spaces."""
    return P.article_bodies(table(spark, root, "article_files"))


def article_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Numbered sentences of the current articles' bodies."""
    return P.article_sentences(table(spark, root, "article_files"))


def abstract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of the abstract documents."""
    return P.abstract_lines(_corpus(spark, root)).select(*P.SEGMENT_COLUMNS)


def article_physical_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered physical lines of the current articles' whole text."""
    return P.article_physical_lines(table(spark, root, "article_files"))


def corpus_segments(spark: SparkSession, root: str) -> DataFrame:
    """Searched segments of the mixed corpus."""
    return P.corpus_segments(_corpus(spark, root))


# ---------------------------------------------------------------- rule catalog and input checks


def validate_rule_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Status of every catalog rule; rejected rules are written unchanged to a quarantine table."""
    cat = _catalog(spark, root)
    out = fresh_dir(spark, "quarantine-rules")
    rejected_rules(cat).write.parquet(out)
    return validation_report(cat)


def validate_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Status of every listed path; paths that are not 'ok' are written to a quarantine table."""
    checked = M.validate_corpus_files(_corpus(spark, root))
    out = fresh_dir(spark, "quarantine-files")
    checked.where(F.col("status") != "ok").write.parquet(out)
    return checked


def corpus_profile(spark: SparkSession, root: str) -> DataFrame:
    """Files, versions, bytes and records per source table and file extension."""
    return M.corpus_profile(_corpus(spark, root))


# ---------------------------------------------------------------- extraction


def corpus_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Every match of the live catalogs in the corpus."""
    return _matches(spark, root, LIVE).select(*MATCH_COLUMNS)


def folder_extraction(spark: SparkSession, folder: str, catalog: DataFrame) -> DataFrame:
    """Every match of the live catalogs in a folder of publications, with no tables prepared."""
    matches = P.corpus_matches(read_folder(spark, folder), load_rules(catalog, LIVE))
    return matches.select(*(c for c in MATCH_COLUMNS if c != "record_no"))


def cell_line_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Cell-line accessions in article sentences with sentence number and column."""
    rules = _rules(spark, root, ["accessions"], names=["cellosaurus"])
    m = P.article_matches(table(spark, root, "article_files"), rules)
    return m.select("source_path", "publication", "segment_no", "column_no", "token", "token_length")


def top_cell_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cell-line tokens of article sentences ranked by occurrences."""
    m = cell_line_mentions(spark, root).withColumn("pattern_name", F.lit("cellosaurus"))
    return R.rank_tokens(R.token_counts(m), "top").select("rank", "token", "count")


def keyword_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments where a keyword of an accession rule occurs."""
    rules = [r for r in _rules(spark, root, ["accessions"]) if r.keyword is not None]
    segs = P.corpus_segments(_corpus(spark, root))
    hits = F.array_compact(F.array(*[F.when(F.col("segment").rlike(r.keyword), F.lit(r.name)) for r in rules]))
    return segs.select(
        "source_path", "publication", "record_no", "segment_no", F.explode(hits).alias("pattern_name")
    )


def keyword_presence(spark: SparkSession, root: str) -> DataFrame:
    """For each file with segments and each keyword rule, whether the keyword occurs in the file."""
    rules = [r for r in _rules(spark, root, ["accessions"]) if r.keyword is not None]
    segs = P.corpus_segments(_corpus(spark, root))
    flags = segs.groupBy("source_path").agg(
        *[F.bool_or(F.col("segment").rlike(r.keyword)).alias(f"_k{i}") for i, r in enumerate(rules)]
    )
    pairs = F.array(*[F.struct(F.lit(r.name).alias("pattern_name"), F.col(f"_k{i}").alias("present")) for i, r in enumerate(rules)])
    return flags.select("source_path", F.inline(pairs))


def publication_scope_gate(spark: SparkSession, root: str) -> DataFrame:
    """Accession matches gated per abstract instead of per archive."""
    return _matches(spark, root, ["accessions"], gate="publication").select(*MATCH_COLUMNS)


def excluded_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Gated accession matches that an exclusion removes."""
    rules = [r for r in _rules(spark, root, ["accessions"]) if r.exclude is not None]
    m = P.corpus_matches(_corpus(spark, root), rules, keep_excluded=True)
    return m.where(F.col("excluded")).select(
        "source_path", "publication", "record_no", "segment_no", "column_no", "token", "pattern_name"
    )


def snippet_matches(spark: SparkSession, root: str) -> DataFrame:
    """Accession matches with a 50-character snippet around the token start."""
    m = _matches(spark, root, ["accessions"])
    return m.select(
        "source_path", "publication", "record_no", "segment_no", "column_no", "token", "pattern_name",
        T.snippet(F.col("context"), F.col("column_no")).alias("snippet"),
    )


def rule_matches(spark: SparkSession, root: str, rule: str = "rhea") -> DataFrame:
    """Evidence rows of one rule."""
    m = _matches(spark, root, LIVE, names=[rule])
    return m.select("source_path", "record_no", "token", "context", "segment_no", "column_no", "publication")


def token_concordance(spark: SparkSession, root: str, of_rule: str = "enzyme-without-keyword") -> DataFrame:
    """Every occurrence, any rule, of the most frequent token of `of_rule`."""
    m = _matches_once(spark, root, LIVE)
    leader = (
        R.rank_tokens(R.token_counts(m.where(F.col("pattern_name") == of_rule)), "top", 1)
        .select("token")
    )
    return m.join(F.broadcast(leader), "token").select(
        "source_path", "record_no", "segment_no", "column_no", "pattern_name", "token", "context", "publication"
    )


def overlapping_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Places where two different live rules matched at the same position."""
    return S.overlapping_rule_hits(_matches_once(spark, root, LIVE))


def line_mode_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Accession matches over the physical lines of whole article files."""
    rules = _rules(spark, root, ["accessions"])
    m = P.article_matches(table(spark, root, "article_files"), rules, mode="lines")
    return m.select(
        "source_path", "publication", "segment_no", "column_no", "token", "token_length",
        F.col("segment").alias("context"), "pattern_name", "keyword_in_segment",
    )


def full_abstract_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Live-rule matches in abstracts read in full."""
    corpus = _corpus(spark, root)
    m = P.abstract_matches(corpus, _rules(spark, root, LIVE), parts="all")
    return m.select(
        "source_path", "publication", "record_no", "segment_no", "column_no", "token", "token_length",
        F.col("segment").alias("context"), "pattern_name", "keyword_in_segment",
    )


def hgvs_variant_mentions(spark: SparkSession, root: str) -> DataFrame:
    """HGVS variant descriptions in article sentences and fully read abstracts."""
    m = _matches(spark, root, ["variants_hgvs"], parts="all")
    return m.select(
        "source_path", "publication", "record_no", "segment_no", "column_no", "token", "token_length", "context", "pattern_name"
    )


def variant_notation_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Free-text substitutions and copy-number words."""
    rules = _rules(spark, root, ["variants_other"], positions=(1, 5))
    m = P.corpus_matches(_corpus(spark, root), rules)
    return m.select("source_path", "publication", "record_no", "segment_no", "column_no", "token", "token_length", "pattern_name")


def refseq_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Reference-sequence, LRG and GenBank identifiers counted per catalog, rule and token."""
    cat = _catalog(spark, root)
    rules = load_rules(cat, ["refseq"]) + load_rules(cat, ["variants_other"], positions=(6, 12))
    return S.refseq_counts(P.corpus_matches(_corpus(spark, root), rules))


def text_table_matches(spark: SparkSession, root: str, positions: tuple[int, int] | None = None) -> DataFrame:
    """User-catalog matches in the lines of the shared documents table, gated per document."""
    rules = _rules(spark, root, ["user"], positions=positions)
    docs = table(spark, root, "documents").where(F.col("text").isNotNull())
    docs = docs.select(
        "doc_id", "source", T.physical_lines(F.col("text")).alias("segments")
    ).withColumn("_kw", keyword_rule_ids(F.col("segments"), rules))
    return find_matches(explode_segments(docs), rules, gate_col="_kw")


def text_table_extraction(spark: SparkSession, root: str) -> DataFrame:
    """User rules applied line by line to the documents table."""
    return text_table_matches(spark, root).select(
        "doc_id", "segment_no", "column_no", "token", "token_length", "pattern_name"
    )


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents and matches per source for the e-mail and IPv4 user rules, zero where none."""
    m = text_table_matches(spark, root, positions=(1, 2))
    counts = m.groupBy("source", "pattern_name").agg(
        F.count_distinct("doc_id").alias("documents"), F.count(F.lit(1)).alias("matches")
    )
    names = [r.name for r in _rules(spark, root, ["user"], positions=(1, 2))]
    sources = table(spark, root, "documents").select("source").distinct()
    grid = sources.select("source", F.explode(F.array(*[F.lit(n) for n in names])).alias("pattern_name"))
    return grid.join(counts, [grid["source"].eqNullSafe(counts["source"]), grid["pattern_name"] == counts["pattern_name"]], "left").select(
        grid["source"],
        grid["pattern_name"],
        F.coalesce(counts["documents"], F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce(counts["matches"], F.lit(0)).cast("bigint").alias("matches"),
    )


# ---------------------------------------------------------------- gate analyses


def enzyme_gate_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per file, enzyme matches with and without the keyword gate and whether the keyword occurs."""
    m = _matches(spark, root, ["accessions"], names=["enzyme", "enzyme-without-keyword"])
    per = m.groupBy("source_path").agg(
        F.count(F.when(F.col("pattern_name") == "enzyme-without-keyword", F.lit(1))).alias("ungated"),
        F.count(F.when(F.col("pattern_name") == "enzyme", F.lit(1))).alias("gated"),
    ).where(F.col("ungated") > 0)
    present = keyword_presence(spark, root).where(F.col("pattern_name") == "enzyme").select(
        "source_path", F.col("present").alias("keyword_present")
    )
    return per.join(present, "source_path", "left").select(
        "source_path", "ungated", "gated", F.coalesce("keyword_present", F.lit(False)).alias("keyword_present")
    )


def archive_gate_spillover(spark: SparkSession, root: str) -> DataFrame:
    """Per archive and keyword rule, matches that pass the gate only through another abstract."""
    corpus = _corpus(spark, root)
    rules = [r for r in _rules(spark, root, ["accessions"]) if r.keyword is not None]
    file_m = P.abstract_matches(corpus, rules, gate="file")
    rec_m = P.abstract_matches(corpus, rules, gate="publication")
    f = file_m.groupBy("source_path", "pattern_name").agg(
        F.count(F.lit(1)).alias("file_scope"), F.count_distinct("record_no").alias("abstracts")
    )
    r = rec_m.groupBy("source_path", "pattern_name").agg(F.count(F.lit(1)).alias("record_scope"))
    return f.join(r, ["source_path", "pattern_name"], "left").select(
        "source_path",
        "pattern_name",
        "file_scope",
        F.coalesce("record_scope", F.lit(0)).cast("bigint").alias("record_scope"),
        (F.col("file_scope") - F.coalesce("record_scope", F.lit(0))).cast("bigint").alias("spillover"),
        "abstracts",
    )


# ---------------------------------------------------------------- statistics


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per live rule and exact token."""
    return S.token_counts(_matches(spark, root, LIVE))


def rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matches, publications and files per live rule, zero for rules without hits."""
    rules = _rules(spark, root, LIVE)
    m = P.corpus_matches(_corpus(spark, root), rules)
    return S.rule_counts(_rules_df(spark, rules), m)


def top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent tokens of each live rule, up to 10,000."""
    return R.rank_tokens(S.token_counts(_matches(spark, root, LIVE)), "top")


def bottom_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Rarest tokens of each live rule, up to 10,000."""
    return R.rank_tokens(S.token_counts(_matches(spark, root, LIVE)), "bottom")


def drilled_tokens(spark: SparkSession, root: str) -> DataFrame:
    """First 20 tokens of each live rule's top and bottom ranking, with folder keys."""
    ranked = R.rankings(_token_counts_once(spark, root))
    return R.drilled_tokens(ranked).select("pattern_name", "direction", "rank", "token", "count", "key")


def _accession_examples(spark, root, same_rule: bool) -> DataFrame:
    m = _matches_once(spark, root, ["accessions"])
    drilled = R.drilled_tokens(R.rankings(S.token_counts(m)))
    return R.token_examples(drilled, m, same_rule=same_rule)


def token_examples(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 occurrences of each drilled accession token, looked up across all rules."""
    return _accession_examples(spark, root, False).select(
        "pattern_name", "direction", "token", "example_no", "match_rule", "context", "segment_no", "column_no",
        "publication", "source_path",
    )


def token_examples_same_rule(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 occurrences of each drilled accession token from the ranking's own rule."""
    return _accession_examples(spark, root, True).select(
        "pattern_name", "direction", "token", "example_no", "context", "segment_no", "column_no", "publication", "source_path"
    )


def review_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """About 2,500 accession matches per rule drawn with replacement, also written as CSV per rule."""
    s = R.review_sample(_matches_once(spark, root, ["accessions"]), seed=seed).select(
        "pattern_name", "token", "context", "segment_no", "column_no", "publication", "source_path"
    )
    out = fresh_dir(spark, "review-sample")
    from idharvest.sources.sinks import write_partitioned_csv

    write_partitioned_csv(s, out, ["pattern_name"], ["source_path", "segment_no", "column_no"])
    return REP.read_csv(
        spark, out, "token string, context string, segment_no int, column_no int, publication string, source_path string, pattern_name string"
    ).select("pattern_name", "token", "context", "segment_no", "column_no", "publication", "source_path")


def review_sample_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exactly min(n, 2,500) accession matches per rule, the smallest position hashes."""
    return R.review_sample_exact(_matches(spark, root, ["accessions"])).select(
        "pattern_name", "token", "context", "segment_no", "column_no", "publication", "source_path", "record_no", "h"
    )


def unmatched_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules of the built-in catalogs with no surviving match."""
    rules = _rules(spark, root, BUILT_IN)
    m = P.corpus_matches(_corpus(spark, root), rules)
    hit = m.select("rule_id").distinct()
    return _rules_df(spark, rules).join(F.broadcast(hit), "rule_id", "left_anti").select(
        "catalog", "position", "pattern_name"
    )


def token_publication_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences, documents and files per live rule and token."""
    return S.token_publication_counts(_matches(spark, root, LIVE))


def approx_token_publications(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and estimated documents per live rule and token."""
    return S.approx_token_publications(_matches(spark, root, LIVE))


def matches_per_publication(spark: SparkSession, root: str) -> DataFrame:
    """Matches, distinct tokens and first matching segment per document and live rule."""
    return S.matches_per_publication(_matches(spark, root, LIVE))


def match_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of matches per matching document, per live rule."""
    return S.match_count_quantiles(S.matches_per_publication(_matches(spark, root, LIVE)))


def approx_top_tokens(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The 100 most frequent tokens of each live rule, from one pass with bounded memory."""
    return S.approx_top_tokens(_matches(spark, root, LIVE), k)


def journal_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matches and citing articles per journal folder and live rule."""
    af = table(spark, root, "article_files")
    m = P.article_matches(af, _rules(spark, root, LIVE))
    return S.journal_rule_counts(m, SRC.readable_article_paths(af), ARTICLES_ROOT)


def variant_rsid_comentions(spark: SparkSession, root: str) -> DataFrame:
    """Variant notations and dbSNP identifiers sharing a segment."""
    rules = _rules(spark, root, ["variants"])
    shared_dir(spark)
    m = P.corpus_matches(_corpus(spark, root), rules).checkpoint(eager=True)
    return S.variant_rsid_comentions(m, "dbSNP-rsid", ["cosmic-id"], [r.name for r in rules])


def comention_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of variant tokens linked by shared segments."""
    return C.comention_components(_matches_once(spark, root, ["variants"]))


def token_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When and where each accession token first appeared among current article files."""
    af = table(spark, root, "article_files")
    m = P.article_matches(af, _rules(spark, root, ["accessions"]))
    return S.token_first_seen(m)


def abstract_rule_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Abstract matches, abstracts and tokens per live rule and publication year."""
    m = P.abstract_matches(_corpus(spark, root), _rules(spark, root, LIVE))
    return S.abstract_rule_trend_by_year(m)


def token_folder_keys(spark: SparkSession, root: str) -> DataFrame:
    """Folder key of every counted token and how many tokens share it."""
    return S.token_folder_keys(_token_counts_once(spark, root))


# ---------------------------------------------------------------- exports and reports


def _export(spark, root, catalogs) -> tuple[str, str]:
    out = fresh_dir(spark, "export")
    return REP.export_matches(_matches(spark, root, catalogs), out)


def accession_export(spark: SparkSession, root: str) -> DataFrame:
    """Export accession matches and contexts as JSON lines; return the match export read back."""
    m_path, _ = _export(spark, root, ["accessions"])
    return REP.read_match_export(spark, m_path)


def variant_export(spark: SparkSession, root: str) -> DataFrame:
    """Export live variant matches and contexts as JSON lines; return the match export read back."""
    m_path, _ = _export(spark, root, ["variants"])
    return REP.read_match_export(spark, m_path)


def context_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the context of every accession match as JSON lines; return it read back."""
    from idharvest.sources.sinks import CONTEXT_EXPORT, export_columns, write_json_lines

    out = fresh_dir(spark, "contexts")
    write_json_lines(export_columns(_matches(spark, root, ["accessions"]), CONTEXT_EXPORT), out)
    return REP.read_context_export(spark, out)


def _report(spark, root, catalogs, started=None):
    rules = _rules(spark, root, catalogs)
    m = P.corpus_matches(_corpus(spark, root), rules)
    paths = REP.report_paths(fresh_dir(spark, "report"), started)
    unmatched = REP.write_report(m, _rules_df(spark, rules), paths)
    return paths, unmatched


def accession_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the accession report; return its rankings read back."""
    paths, _ = _report(spark, root, ["accessions"])
    return REP.spark_read_rankings(spark, paths.rankings)


def variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the live variant report; return its rankings read back."""
    paths, _ = _report(spark, root, ["variants"])
    return REP.spark_read_rankings(spark, paths.rankings)


def report_tree(spark: SparkSession, root: str) -> DataFrame:
    """Write the accession report under a run-stamped root; list every leaf folder written."""
    paths, _ = _report(spark, root, ["accessions"], started=REPORT_RUN_START)
    return REP.report_leaf_folders(spark, paths)


def single_file_csv(spark: SparkSession, root: str, rule: str = "cellosaurus") -> DataFrame:
    """Write one rule's top ranking as exactly one CSV file; return the file read back."""
    top = R.rank_tokens(S.token_counts(_matches(spark, root, LIVE, names=[rule])), "top")
    out = fresh_dir(spark, "top-csv")
    if not REP.write_top_csv(top, out):
        return spark.createDataFrame([], "matchedPattern string, count bigint")
    return REP.read_top_csv(spark, out)


# ---------------------------------------------------------------- upkeep


def current_article_files(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge the listing into the current-files table in folder `state` (by default a new one) and return it."""
    state = state or fresh_dir(spark, "current-files")
    return M.merge_file_versions(spark, state, table(spark, root, "article_files"))


def current_citations(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge new deliveries into the citation table in folder `state` (by default a new one); return the PMIDs in force."""
    state = state or fresh_dir(spark, "current-citations")
    return M.merge_citations(spark, state, _corpus(spark, root))


def late_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """File versions listed after a newer-modified row, with their lateness."""
    return M.late_file_versions(table(spark, root, "article_files"))


def duplicate_citation_records(spark: SparkSession, root: str) -> DataFrame:
    """Citation records loaded more than once."""
    return M.duplicate_citation_records(_corpus(spark, root))


def revised_article_match_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accession tokens a revision added or removed, against the version before it."""
    from idharvest.plans.revisions import revision_match_changes

    af = table(spark, root, "article_files")
    return revision_match_changes(af, _rules(spark, root, ["accessions"]))


def resumable_corpus_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the accession export so that it can be stopped at any time; return the match export read back.

    Called again with the same folder `out`, it exports the files that the folder lacks: those that a stopped run
    left, and those that have arrived or changed since.
    """
    from idharvest.plans.resumable import read_export, resumable_export

    shared_dir(spark)
    out = out or fresh_dir(spark, "resumable-export")
    rules = _rules(spark, root, ["accessions"])
    resumable_export(spark, _corpus(spark, root), lambda corpus: P.corpus_matches(corpus, rules), out)
    return read_export(spark, out)


# ---------------------------------------------------------------- identifiers and variants


def literature_crossrefs(spark: SparkSession, root: str) -> DataFrame:
    """Write which valid accessions each current publication cites; return the table read back."""
    corpus = _corpus(spark, root)
    matches = I.current_publication_matches(_matches_once(spark, root, LIVE), corpus)
    out = fresh_dir(spark, "crossrefs")
    I.crossrefs(matches, table(spark, root, "known_identifiers")).select("accession", "source_path", "record_no", "publication", "mentions").write.parquet(out)
    return spark.read.parquet(out)


def rule_precision_by_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Share of each live rule's tokens that a list of valid identifiers confirms, and the rule's rank by it."""
    rules = _catalog(spark, root).where(F.col("catalog").isin(LIVE))
    return I.rule_precision(rules, _matches(spark, root, LIVE), table(spark, root, "known_identifiers"))


def crossref_release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write which cross-references each month adds or removes, in a folder for each release; return the table read back."""
    out = fresh_dir(spark, "crossref-releases")
    changes = REL.crossref_changes(_corpus(spark, root), _rules(spark, root, LIVE), table(spark, root, "known_identifiers"))
    changes.repartition("release").write.partitionBy("release").parquet(out)
    rows = spark.read.schema("accession string, document string, change string, release date").parquet(out)
    return rows.select("release", "accession", "document", "change")


def misspelt_accessions(spark: SparkSession, root: str) -> DataFrame:
    """Cited tokens that no list confirms but that are one typing error away from a valid identifier."""
    return CUR.misspelt_tokens(_matches(spark, root, LIVE), table(spark, root, "known_identifiers"))


def keyword_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Words whose presence in a file separates a rule's valid identifiers from its false matches."""
    return CUR.keyword_candidates(_matches(spark, root, LIVE, gate="none"), P.corpus_segments(_corpus(spark, root)), table(spark, root, "known_identifiers"))


def retracted_citation_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches in abstracts whose PMID a later delivery deleted."""
    rows = W.retracted_matches(_matches(spark, root, LIVE), _corpus(spark, root))
    return rows.select("source_path", "record_no", "segment_no", "column_no", "pattern_name", "publication", "token", "deletion_archive_id", "withdrawn_at")


def catalog_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What the live variant catalog keeps, alters, loses and gains against the older ones."""
    rules = _rules(spark, root, ["variants_hgvs", "variants_other", "variants"])
    return V.catalog_changes(_rules_df(spark, rules), P.corpus_matches(_corpus(spark, root), rules), "variants")


def protein_variant_index(spark: SparkSession, root: str) -> DataFrame:
    """Protein substitutions in one form, with their notations, mentions and publications."""
    catalog = _catalog(spark, root)
    rules = load_rules(catalog, ["variants"], positions=(1, 5)) + load_rules(catalog, ["variants_hgvs"], positions=(5, 5)) + load_rules(catalog, ["variants_other"], positions=(2, 3))
    live = F.col("catalog") == "variants"  # its rules 1 and 2 read one-letter codes, 3 to 5 three-letter codes
    one_letter = F.col("rule_id").isin([i for i, r in enumerate(rules) if r.position <= 2])
    letters = F.when(live, F.when(one_letter, 1).otherwise(3))
    return V.protein_variants(P.corpus_matches(_corpus(spark, root), rules), letters)


def token_context_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token, grouped by the words that stand near them."""
    return X.context_clusters(_matches(spark, root, LIVE), P.corpus_segments(_corpus(spark, root)))
