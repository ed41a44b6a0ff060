"""A folder of files gives the same matches as the tables of the same content."""

from __future__ import annotations

import gzip
import os

import helpers as H

from idharvest.plans.corpus import corpus_matches
from idharvest.sources.files import cut_records, read_folder

ARTICLE = "==== Front\nRHEA:11111\n==== Body\nCells CVCL_0A1B and RHEA:12345. Then café RHEA:23456.\n==== Refs\nRHEA:99999\n"
RECORDS = [H.citation("71", ["First RHEA:34567 and\nCVCL_9Z9Z."]), H.citation("72", None), H.citation("73", ["Last RHEA:45678."], cited=["71"])]
DELETED = "<DeleteCitation><PMID Version=\"1\">70</PMID></DeleteCitation>"


def matches(corpus):
    rows = corpus_matches(corpus, [H.RHEA, H.CVCL]).collect()
    return sorted((r.source_path, r.publication, r.pattern_name, r.token, r.segment_no, r.column_no, r.context) for r in rows)


def write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)
    return path


def test_a_folder_gives_the_matches_of_its_tables(spark, scratch_dir):
    deep = write(scratch_dir, "journal a/one+1/article.txt", ARTICLE.encode())
    other = write(scratch_dir, "b.xml", ARTICLE.replace("12345", "54321").encode())
    hidden = write(scratch_dir, "._one/_two (1)/_a+b=c.txt", ARTICLE.encode())
    write(scratch_dir, "README.md", ARTICLE.encode())
    write(scratch_dir, "upper.TXT", ARTICLE.encode())
    write(scratch_dir, "empty.txt", b"")
    whole = '<?xml version="1.0"?>\n<PubmedArticleSet>\n' + "\n".join([*RECORDS, DELETED]) + "\n</PubmedArticleSet>\n"
    archive = write(scratch_dir, "abstracts/first batch.xml.gz", gzip.compress(whole.encode()))

    found = read_folder(spark, scratch_dir)
    records = found.citation_records.orderBy("record_no").collect()
    assert [r.xml for r in records] == [*RECORDS, DELETED]
    assert {r.archive_id for r in records} == {r.archive_id for r in found.abstract_archives.collect()}

    names = [path.removeprefix(scratch_dir) for path in (deep, other, hidden, archive)]
    files = [(names[0], ARTICLE), (names[1], ARTICLE.replace("12345", "54321")), (names[2], ARTICLE)]
    tables = H.corpus(spark, files, [(1, names[3])], [(1, k, x) for k, x in enumerate(RECORDS)])
    assert matches(found) == matches(tables)
    assert {m[3] for m in matches(found)} == {"CVCL_0A1B", "RHEA:12345", "RHEA:54321", "RHEA:23456", "RHEA:34567", "CVCL_9Z9Z", "RHEA:45678"}


def test_broken_bytes_and_folders_without_archives(spark, scratch_dir):
    write(scratch_dir, "broken.txt", b"==== Body\nRHEA:12345 \xff.\n")  # deliberately no UTF-8
    found = read_folder(spark, scratch_dir)
    assert found.article_files.first().text == "==== Body\nRHEA:12345 �.\n"
    assert found.citation_records.count() == 0
    assert [m[3] for m in matches(found)] == ["RHEA:12345"]


def test_records_are_cut_wherever_the_pieces_end():
    whole = ("<Set>\n" + "\n".join([*RECORDS, DELETED]) + "\n</Set>").encode()
    for size in (1, 7, 100, 10**6):
        assert list(cut_records(whole[k : k + size] for k in range(0, len(whole), size))) == [*RECORDS, DELETED]
    assert list(cut_records([b"<Set>", RECORDS[0][:90].encode()])) == [RECORDS[0][:90]]
    assert list(cut_records([])) == []
