"""Whole-corpus extraction compared with a plain-Python reading of the same tables.

The Python side re-implements the article route (newest version, body
between markers, unwrapped lines, sentence stops) with `re`, and reads the
abstracts with an XML parser; only rules whose meaning is the same in Python's
ASCII mode and in the JVM are compared.
"""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from idharvest.operators.rules import Rule
from idharvest.plans.corpus import abstract_matches, article_matches
from idharvest.sources.corpus import Corpus

RULES = [
    Rule("accessions", 1, "swisslipid", r"(?i)SLM:\d+"),
    Rule("accessions", 6, "rhea", r"RHEA:\d{5}"),
    Rule("accessions", 12, "HAMAP", r"MF_\d{5}", r"(?i)hamap"),
    Rule("accessions", 7, "orthodb", r"[EPV]OG[A-Z\d]+", r"(?i)orthodb", "POGO"),
    Rule("variants", 9, "cosmic-id", r"\bCOSM\d+\b"),
    Rule("variants", 8, "dbSNP-rsid", r"\brs\d+\b"),
]
MARKER = re.compile(r"====\s(?:Body|Refs)", re.ASCII)
STOP = re.compile(r"(?<!\set\sal)\.(?=\s|\Z)", re.ASCII)


def _find(rule, seg):
    return [(m.group(0), m.start() + 1) for m in re.finditer(rule.pattern, seg, re.ASCII)]


def _extract(docs, gate_scope):
    """docs: (scope, key, segments) with segments as (segment_no, text)."""
    present = {}
    for scope, _, segs in docs:
        for r in RULES:
            if r.keyword and any(re.search(r.keyword, s, re.ASCII) for _, s in segs):
                present.setdefault(scope, set()).add(r.name)
    out = set()
    for scope, key, segs in docs:
        for no, s in segs:
            for r in RULES:
                if r.keyword and r.name not in present.get(scope, set()):
                    continue
                for tok, col in _find(r, s):
                    if r.exclude and re.search(r.exclude, tok, re.ASCII):
                        continue
                    out.add((key, no, col, r.name, tok))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def scale(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(scale):
    return {t: pq.read_table(os.path.join(scale, f"{t}.parquet")).to_pylist() for t in ["article_files", "abstract_archives", "citation_records"]}


def test_articles_equal_python_reading(spark, scale, tables):
    newest = {}
    for r in tables["article_files"]:
        if r["path"].endswith((".txt", ".xml")):
            if r["path"] not in newest or r["modified"] > newest[r["path"]]["modified"]:
                newest[r["path"]] = r
    docs = []
    for path, r in newest.items():
        if r["text"] is None:
            continue
        parts = MARKER.split(r["text"], maxsplit=2)
        body = parts[1] if len(parts) > 1 else ""
        body = re.sub(r"\r\n|\r|\n", " ", body)
        segs = [(i + 1, s) for i, s in enumerate(STOP.split(body)) if s != ""]
        docs.append((path, path, segs))
    want = _extract(docs, "file")
    got = {
        (r.source_path, r.segment_no, r.column_no, r.pattern_name, r.token)
        for r in article_matches(Corpus.load(spark, scale).article_files, RULES).collect()
    }
    assert want and got == want


def test_abstracts_in_full_equal_xml_parser_reading(spark, scale, tables):
    gz = {a["archive_id"] for a in tables["abstract_archives"] if a["path"].endswith("gz")}
    paths = {a["archive_id"]: a["path"] for a in tables["abstract_archives"]}
    seen, docs = set(), []
    for rec in tables["citation_records"]:
        key = (rec["archive_id"], rec["record_no"])
        if key in seen or rec["archive_id"] not in gz:
            continue
        seen.add(key)
        root = ET.fromstring(rec["xml"])
        cit = root.find("MedlineCitation")
        if cit is None or cit.find("PMID") is None:
            continue
        texts = ["".join(el.itertext()) for el in cit.iter("AbstractText")]
        text = "\n".join(texts)
        if text == "":
            continue
        segs = [(i + 1, s) for i, s in enumerate(re.split(r"\r?\n", text)) if s != ""]
        docs.append((rec["archive_id"], (paths[rec["archive_id"]], rec["record_no"]), segs))
    want = _extract(docs, "file")
    got = {
        ((r.source_path, r.record_no), r.segment_no, r.column_no, r.pattern_name, r.token)
        for r in abstract_matches(Corpus.load(spark, scale), RULES, parts="all").collect()
    }
    assert want and got == want
