"""Article route: body selection, unwrapping, sentence cutting, offsets, keyword gate and exclusion."""

from __future__ import annotations

import pytest
from helpers import ARROW, ENZYME, ENZYME_ANY, GLUED, HAMAP, HGVS_P, ORTHODB, RHEA, RRID, RSID, listing, triples

from idharvest.plans.corpus import article_matches, article_sentences

CASES = [
    ("body only", [RHEA], "RHEA:11111\n==== Body\nSee RHEA:22222.\n==== Refs\nRHEA:33333", [("rhea", "RHEA:22222", 1, 6)]),
    ("no marker", [RHEA], "See RHEA:22222.", []),
    ("lone references marker", [RHEA], "RHEA:11111\n==== Refs\nRHEA:33333", [("rhea", "RHEA:33333", 1, 2)]),
    (
        "protected abbreviation",
        [RHEA],
        "==== Body\nLi et al. cite RHEA:11111. Then RHEA:22222.",
        [("rhea", "RHEA:11111", 1, 17), ("rhea", "RHEA:22222", 2, 7)],
    ),
    ("other punctuation", [RHEA], "==== Body\nWhy? See Fig. 2 for RHEA:11111", [("rhea", "RHEA:11111", 2, 8)]),
    ("CRLF is one space", [RHEA], "==== Body\r\nA\r\nRHEA:123456", [("rhea", "RHEA:12345", 1, 4)]),
    ("repeats after a decoy", [RSID], "==== Body\nxrs12 rs12 rs12", [("dbSNP-rsid", "rs12", 1, 8), ("dbSNP-rsid", "rs12", 1, 13)]),
    ("keyword after the token", [HAMAP], "==== Body\nMF_00001 fits. From Hamap.", [("HAMAP", "MF_00001", 1, 2)]),
    ("keyword outside the body", [HAMAP], "HAMAP\n==== Body\nMF_00001\n==== Refs\nHAMAP", []),
    ("substring exclusion", [ORTHODB], "==== Body\nOrthoDB lists POGO12. Also EOG7X.", [("orthodb", "EOG7X", 2, 7)]),
    (
        "overlapping rules",
        [ENZYME, ENZYME_ANY],
        "==== Body\nEnzyme EC 2.7.7.48 acts.",
        [("enzyme", "EC 2.7.7.48", 1, 9), ("enzyme-without-keyword", "EC 2.7.7.48", 1, 9)],
    ),
    ("match across a wrapped line", [RRID], "==== Body\nRRID:\nCVCL 0063", [("cellosaurus-white-spaces", "RRID: CVCL 0063", 1, 2)]),
    ("glued gene, dotted prefix", [GLUED], "==== Body\nBRAFV600E and p.V600E", [(GLUED.name, "BRAFV600E", 1, 2)]),
    ("retry after a dot", [ARROW], "==== Body\np.600V>E and 76A>T", [(ARROW.name, "00V>E", 1, 5)]),
    ("stop codon boundary", [HGVS_P], "==== Body\n(p.Q811*) and p.W26*.", [(HGVS_P.name, "p.W26*", 1, 16)]),
    ("tab in the marker", [RHEA], "==== Front\nx\n====\tBody\nRHEA:12345", [("rhea", "RHEA:12345", 1, 2)]),
    ("lower-case marker is no marker", [RHEA], "==== body\nRHEA:12345", []),
    ("lone CR is a line end", [RHEA], "==== Body\rRHEA:12345\rRHEA:54321", [("rhea", "RHEA:12345", 1, 2), ("rhea", "RHEA:54321", 1, 13)]),
    # Code points, not UTF-16 units: the supplementary character counts once.
    ("supplementary characters", [RHEA], "==== Body\n\U0001d6fc RHEA:12345", [("rhea", "RHEA:12345", 1, 4)]),
]


@pytest.mark.parametrize("label,rules,text,expected", CASES, ids=[c[0] for c in CASES])
def test_article_cases(spark, label, rules, text, expected):
    files = listing(spark, [("/corpus/articles/J/a.txt", text)])
    got = triples(article_matches(files, rules))
    assert got == sorted(expected)


def test_gates_stay_apart_for_same_base_name(spark):
    files = listing(
        spark,
        [
            ("/corpus/articles/J1/supplementary.txt", "==== Body\nHamap lists MF_00001."),
            ("/corpus/articles/J2/supplementary.txt", "==== Body\nOnly MF_00002 here."),
        ],
    )
    rows = article_matches(files, [HAMAP]).select("source_path", "publication", "token").collect()
    assert [(r.source_path, r.publication, r.token) for r in rows] == [
        ("/corpus/articles/J1/supplementary.txt", "supplementary.txt", "MF_00001")
    ]


def test_newest_version_only_and_copies_once(spark):
    from datetime import datetime

    files = listing(
        spark,
        [
            ("/a/x.txt", "==== Body\nRHEA:11111 old.", datetime(2026, 1, 1)),
            ("/a/x.txt", "==== Body\nRHEA:22222 new.", datetime(2026, 2, 1)),
            ("/a/x.txt", "==== Body\nRHEA:22222 new.", datetime(2026, 2, 1)),
            # A late row carrying an older version does not replace the newer one.
            ("/a/x.txt", "==== Body\nRHEA:33333 older.", datetime(2025, 12, 1)),
            ("/a/y.txt", "==== Body\nRHEA:44444 readable.", datetime(2026, 1, 1)),
            ("/a/y.txt", None, datetime(2026, 3, 1)),
            ("/a/z.TXT", "==== Body\nRHEA:55555 not listed.", datetime(2026, 1, 1)),
        ],
    )
    got = sorted((r.source_path, r.token) for r in article_matches(files, [RHEA]).collect())
    assert got == [("/a/x.txt", "RHEA:22222")]


def test_sentence_numbers_keep_empty_pieces(spark):
    files = listing(spark, [("/a/x.txt", "==== Body\nOne. . Three.")])
    rows = article_sentences(files).orderBy("segment_no").collect()
    assert [(r.segment_no, r.segment) for r in rows] == [(1, " One"), (2, " "), (3, " Three")]


def test_offsets_point_at_tokens(spark, sf001):
    from idharvest import jobs

    m = jobs.corpus_extraction(spark, sf001)
    bad = m.where("substring(context, column_no, token_length) != token or length(token) != token_length")
    assert m.count() > 0
    assert bad.count() == 0
