"""Builders of small test inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from idharvest.operators.rules import Rule
from idharvest.sources.corpus import Corpus

# Rules restated for tests, with the same names and patterns as the built-in catalog.
RHEA = Rule("accessions", 6, "rhea", r"RHEA:\d{5}")
ORTHODB = Rule("accessions", 7, "orthodb", r"[EPV]OG[A-Z\d]+", r"(?i)orthodb", "POGO")
ENZYME = Rule("accessions", 10, "enzyme", r"\b(?:EC )?[1-6](?:\.[1-9-]\d?){2}\.n?[1-9-]\d{0,2}", r"(?i)enzyme")
ENZYME_ANY = Rule("accessions", 11, "enzyme-without-keyword", r"\b(?:EC )?[1-6](?:\.[1-9-]\d?){2}\.n?[1-9-]\d{0,2}")
HAMAP = Rule("accessions", 12, "HAMAP", r"MF_\d{5}", r"(?i)hamap")
RRID = Rule("accessions", 5, "cellosaurus-white-spaces", r"(?i)\bRRID\W\s?CVCL\W\w+")
CVCL = Rule("accessions", 4, "cellosaurus", r"(?i)\bCVCL_\w+")
RSID = Rule("variants", 8, "dbSNP-rsid", r"\brs\d+\b")
GLUED = Rule("variants", 1, "variant-literature-protein-1lc-substitution-1a", r"(?<!\.)(?:\b|\w{3,8})[A-Z]\d+[A-Z*](?:\b|$)")
ARROW = Rule(
    "variants",
    6,
    "variant-literature-protein-1lc-substitution-1",
    r"(?<!\.)\d+\s*(?:[BD-FH-SU-Z]\s*[- ]*>\s*[A-Z*]|[A-Z]\s*[- ]*>\s*(?:[BD-FH-SU-Z]|\*))(?:\b|$)",
)
HGVS_P = Rule("variants_hgvs", 5, "variant-hgvs-protein-substitution", r"\bp\.[A-Z](?:[a-z]{2})?\d+(?:[A-Z](?:[a-z]{2})?|\*)(?:\b|$)")

LISTING_SCHEMA = "path string, file_name string, modified timestamp, length bigint, text string"
ARCHIVE_SCHEMA = "archive_id bigint, path string, file_name string, modified timestamp, length bigint"
RECORD_SCHEMA = "archive_id bigint, record_no bigint, xml string"

T0 = datetime(2026, 1, 1, 12, 0, 0)


def listing(spark, files: list[tuple[str, str | None]] | list[tuple[str, str | None, datetime]]):
    """article_files rows from (path, text[, modified]) tuples."""
    rows = []
    for i, f in enumerate(files):
        path, text = f[0], f[1]
        modified = f[2] if len(f) > 2 else T0 + timedelta(days=i)
        name = path.rsplit("/", 1)[-1]
        rows.append((path, name, modified, len(text.encode()) if text is not None else 0, text))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def citation(pmid: str | None, parts: list[str] | None, cited: list[str] = (), year: int | None = 2001) -> str:
    """A made-up MEDLINE-style record with the given own PMID, abstract parts and cited PMIDs."""
    own = f'<PMID Version="1">{pmid}</PMID>' if pmid is not None else ""
    abstract = ""
    if parts is not None:
        texts = "".join(f"<AbstractText>{p}</AbstractText>" for p in parts)
        abstract = f"<Abstract>{texts}</Abstract>"
    pub = f"<PubDate><Year>{year}</Year></PubDate>" if year is not None else "<PubDate><MedlineDate>spring</MedlineDate></PubDate>"
    refs = ""
    if cited:
        refs = "<CommentsCorrectionsList>" + "".join(
            f'<CommentsCorrections RefType="CommentIn"><PMID Version="1">{c}</PMID></CommentsCorrections>' for c in cited
        ) + "</CommentsCorrectionsList>"
    return (
        "<PubmedArticle>\n  <MedlineCitation Status=\"MEDLINE\">\n    "
        f"{own}\n    <DateRevised><Year>2025</Year><Month>03</Month><Day>01</Day></DateRevised>\n"
        f"    <Article><Journal><JournalIssue>{pub}</JournalIssue></Journal>{abstract}</Article>\n"
        f"    {refs}\n  </MedlineCitation>\n</PubmedArticle>"
    )


def corpus(spark, files=(), archives=(), records=()) -> Corpus:
    """A Corpus from made-up listing rows, archives (id, path) and records (archive_id, record_no, xml)."""
    arcs = [(a, p, p.rsplit("/", 1)[-1], T0, 100) for a, p in archives]
    return Corpus(
        listing(spark, list(files)) if files else spark.createDataFrame([], LISTING_SCHEMA),
        spark.createDataFrame(arcs, ARCHIVE_SCHEMA),
        spark.createDataFrame(list(records), RECORD_SCHEMA),
    )


def triples(df, with_rule: bool = True):
    """Sorted (rule, token, segment_no, column_no) tuples of match rows."""
    cols = ["pattern_name", "token", "segment_no", "column_no"] if with_rule else ["token", "segment_no", "column_no"]
    return sorted(tuple(r) for r in df.select(*cols).collect())
