"""File and citation upkeep, delivery audits and co-mention components, against brute-force versions."""

from __future__ import annotations

import os
import re

from helpers import citation, corpus
from idharvest.plans.components import comention_components


def _brute_current(records, archive_time):
    events = []
    for arc, rec, xml in sorted(set(records), key=lambda r: (archive_time[r[0]], r[0], r[1])):
        if xml.lstrip().startswith("<DeleteCitation"):
            for p in re.findall(r"<PMID[^>]*>([^<]*)</PMID>", xml):
                events.append(("delete", int(p), arc, rec))
        else:
            m = re.search(r"<MedlineCitation[^>]*>\s*<PMID[^>]*>([^<]*)</PMID>", xml)
            if m:
                events.append(("cite", int(m.group(1)), arc, rec))
    current, counts = {}, {}
    for kind, pmid, arc, rec in events:
        if kind == "cite":
            current[pmid] = (arc, rec)
            counts[pmid] = counts.get(pmid, 0) + 1
        else:
            current.pop(pmid, None)
    return {p: (a, r, counts[p]) for p, (a, r) in current.items()}


def test_components_against_union_find(spark):
    rows = [
        ("/a", None, 1, "A"), ("/a", None, 1, "B"), ("/a", None, 2, "B"), ("/a", None, 2, "C"),
        ("/b", 7, 1, "D"), ("/b", 7, 1, "E"), ("/b", 8, 1, "E"), ("/b", 8, 1, "F"), ("/c", None, 3, "G"),
        ("/c", None, 4, "F"), ("/c", None, 4, "H"), ("/d", None, 1, "Z"), ("/d", None, 1, "Z"),
    ]
    m = spark.createDataFrame(rows, "source_path string, record_no bigint, segment_no int, token string")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    segs = {}
    for p, r, s, t in rows:
        segs.setdefault((p, r, s), []).append(t)
        find(t)
    for toks in segs.values():
        for t in toks[1:]:
            ra, rb = find(toks[0]), find(t)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.token: (r.component, r.size) for r in comention_components(m).collect()}
    assert got == want
