"""Abstract route: citation parsing, abstract parts, line cutting and the archive-wide keyword gate."""

from __future__ import annotations

from helpers import HAMAP, RSID, citation, corpus

from idharvest.plans.corpus import abstract_matches
from idharvest.sources.corpus import citations_without_pmid, read_abstracts

ARCHIVE = "/corpus/abstracts/baseline/a1.xml.gz"


def _records():
    return [
        (1, 0, citation("1", ["HAMAP rules"])),
        (1, 1, citation("2", ["Uses MF_00002"])),
        (1, 2, citation("3", ["First rs1", "Second rs2"])),
        (1, 3, citation("4", ["Gene <i>X</i> rs3"])),
        (1, 4, citation("5", None)),
        # Cited works carry PMIDs too; this citation has no own PMID.
        (1, 5, citation(None, ["Orphan rs9"], cited=["77", "78"])),
        (1, 6, "<DeleteCitation>\n  <PMID Version=\"1\">2</PMID>\n</DeleteCitation>"),
        # Loaded twice: counts once.
        (1, 2, citation("3", ["First rs1", "Second rs2"])),
    ]


def _corpus(spark):
    return corpus(spark, archives=[(1, ARCHIVE)], records=_records())


def _rows(df):
    return sorted((r.publication, r.pattern_name, r.token, r.segment_no, r.column_no) for r in df.collect())


def test_default_reader_and_file_gate(spark):
    got = _rows(abstract_matches(_corpus(spark), [HAMAP, RSID]))
    assert got == [("2", "HAMAP", "MF_00002", 1, 6), ("3", "dbSNP-rsid", "rs2", 1, 8)]


def test_publication_gate(spark):
    got = _rows(abstract_matches(_corpus(spark), [HAMAP, RSID], gate="publication"))
    assert got == [("3", "dbSNP-rsid", "rs2", 1, 8)]


def test_all_parts_reader(spark):
    got = _rows(abstract_matches(_corpus(spark), [RSID], parts="all"))
    assert got == [("3", "dbSNP-rsid", "rs1", 1, 7), ("3", "dbSNP-rsid", "rs2", 2, 8), ("4", "dbSNP-rsid", "rs3", 1, 8)]


def test_abstract_documents(spark):
    docs = {r.publication: r.text for r in read_abstracts(_corpus(spark)).collect()}
    assert docs == {"1": "HAMAP rules", "2": "Uses MF_00002", "3": "Second rs2", "4": "Gene "}
    full = {r.publication: r.text for r in read_abstracts(_corpus(spark), "all").collect()}
    assert full["3"] == "First rs1\nSecond rs2"
    assert full["4"] == "Gene X rs3"


def test_entities_and_empty_parts(spark):
    recs = [
        (1, 0, citation("9", ["c.76A&gt;T and &lt;b&gt;", "", "Tail &amp; more"])),
        (1, 1, citation("10", ["&lt;lead", "plain first"])),
    ]
    c = corpus(spark, archives=[(1, ARCHIVE)], records=recs)
    last = {r.publication: r.text for r in read_abstracts(c).collect()}
    # The last part starting with plain text, cut at its first '&'.
    assert last == {"9": "Tail ", "10": "plain first"}
    full = {r.publication: r.text for r in read_abstracts(c, "all").collect()}
    assert full["9"] == "c.76A>T and <b>\n\nTail & more"


def test_records_without_own_pmid(spark):
    rows = citations_without_pmid(_corpus(spark)).collect()
    assert [(r.archive_id, r.record_no, r.path, r.cited_pmids) for r in rows] == [(1, 5, ARCHIVE, 2)]


def test_plain_xml_archive_takes_no_abstract_route(spark):
    c = corpus(spark, archives=[(2, "/corpus/abstracts/bulk/b.xml")], records=[(2, 0, citation("1", ["rs5 here"]))])
    assert abstract_matches(c, [RSID]).count() == 0
