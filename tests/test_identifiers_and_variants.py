"""Cross-references, rule precision, withdrawals, catalog changes, variant forms and context clusters against plain Python versions.

All matches, lists and records here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from helpers import ARCHIVE_SCHEMA, LISTING_SCHEMA, RECORD_SCHEMA, T0, citation
from pyspark.sql import functions as F

from idharvest.plans import contexts, identifiers, variants, withdrawals
from idharvest.sources.corpus import Corpus

MATCH = (
    "catalog string, pattern_name string, rule_id int, source_path string, record_no bigint, publication string, "
    "segment_no int, column_no int, token string, token_length int, context string"
)


def _matches(spark, rows):
    return spark.createDataFrame(rows, MATCH)


def _match(rule, path, record, segment, column, token, context="", catalog="accessions", rule_id=0):
    return (catalog, rule, rule_id, path, record, path[-3:], segment, column, token, len(token), context)


def _deliveries(spark, steps):
    """A corpus of one archive for each step; a step lists records: a PMID for a citation, a tuple of PMIDs for a deletion."""
    records = []
    for archive, step in enumerate(steps, 1):
        for number, item in enumerate(step, 1):
            deleted = "".join(f'<PMID Version="1">{p}</PMID>' for p in item) if isinstance(item, tuple) else None
            xml = citation(item, ["text"]) if deleted is None else f"<DeleteCitation>{deleted}</DeleteCitation>"
            records += [(archive, number, xml)] * (1 + number % 2)
    archives = [(a, f"/a/{a}.xml.gz", f"{a}.xml.gz", T0 + timedelta(days=a), 1) for a in range(1, len(steps) + 1)]
    return Corpus(spark.createDataFrame([], LISTING_SCHEMA), spark.createDataFrame(archives, ARCHIVE_SCHEMA), spark.createDataFrame(records, RECORD_SCHEMA))


def test_crossrefs_merge_spellings_and_rules_and_leave_out_superseded_records(spark):
    known = [
        ("accessions", "enzyme", "EC 1.2.3.4", "1.2.3.4"),
        ("accessions", "enzyme", "ec1.2.3.4 ", "1.2.3.4"),
        ("accessions", "any", "1.2.3.4", "1.2.3.4"),
        ("accessions", "any", "1.2.3.4", "1.2.3.4"),
        ("variants", "any", "9.9.9.9", "other catalog"),
    ]
    rows = [
        _match("enzyme", "/x/a.txt", None, 1, 5, "EC\t1.2.3.4"),
        _match("any", "/x/a.txt", None, 1, 5, "1.2.3.4"),
        _match("any", "/x/a.txt", None, 2, 5, "1.2.3.4"),
        _match("any", "/x/a.txt", None, 3, 5, "9.9.9.9"),
        _match("any", "/a/1.xml.gz", 1, 1, 1, "1.2.3.4"),
        _match("any", "/a/2.xml.gz", 1, 1, 1, "1.2.3.4"),
        _match("any", "/a/1.xml.gz", 2, 1, 1, "1.2.3.4"),
    ]
    corpus = _deliveries(spark, [["11", "12"], ["11", ("12",)]])
    current = identifiers.current_publication_matches(_matches(spark, rows), corpus)
    out = identifiers.crossrefs(current, spark.createDataFrame(known, "catalog string, pattern_name string, token string, accession string"))
    assert {(r.accession, r.source_path, r.record_no, r.mentions) for r in out.collect()} == {("1.2.3.4", "/x/a.txt", None, 2), ("1.2.3.4", "/a/2.xml.gz", 1, 1)}


def test_precision_tells_not_confirmed_from_not_judged(spark):
    rules = spark.createDataFrame([("a", n) for n in ("good", "half", "bad", "unlisted", "silent")], "catalog string, pattern_name string")
    tokens = {"good": ["A 1", "a1"], "half": ["x", "y"], "bad": ["q"], "unlisted": ["z"]}
    rows = [_match(rule, "/x/a.txt", None, 1, 1, token, catalog="a") for rule, found in tokens.items() for token in found * 2]
    known = [("a", "good", "a1", "1"), ("a", "half", "X ", "2"), ("a", "half", "x", "2"), ("a", "bad", "r", "3"), ("a", "silent", "s", "4"), ("b", "unlisted", "z", "5")]
    out = identifiers.rule_precision(rules, _matches(spark, rows), spark.createDataFrame(known, "catalog string, pattern_name string, token string, accession string"))
    assert {tuple(r)[1:] for r in out.collect()} == {("good", 2, 2, 1.0, 1), ("half", 2, 1, 0.5, 2), ("bad", 1, 0, 0.0, 3), ("unlisted", 1, 0, None, None), ("silent", 0, 0, None, None)}


def test_records_are_withdrawn_by_the_first_deletion_after_them(spark):
    steps = [["1", "2", "3"], [("9", "3"), "1"], ["2", ("1",)], [("1", "2")], ["1"]]
    out = withdrawals.withdrawn_records(_deliveries(spark, steps)).collect()
    want = set()
    events = [(a, n, item) for a, step in enumerate(steps, 1) for n, item in enumerate(step, 1)]
    for k, (archive, number, item) in enumerate(events):
        by = next((a for a, _, later in events[k + 1 :] if isinstance(later, tuple) and item in later), None)
        if isinstance(item, str) and by is not None:
            want.add((f"/a/{archive}.xml.gz", number, by, T0 + timedelta(days=by)))
    assert len(out) == len(want) == 5
    assert {(r.source_path, r.record_no, r.deletion_archive_id, r.withdrawn_at) for r in out} == want
    rows = [_match("any", "/a/1.xml.gz", 3, s, 1, "t") for s in (1, 2)] + [_match("any", "/a/5.xml.gz", 1, 1, 1, "t"), _match("any", "/x/a.txt", None, 1, 1, "t")]
    assert [(r.segment_no, r.deletion_archive_id) for r in withdrawals.retracted_matches(_matches(spark, rows), _deliveries(spark, steps)).orderBy("segment_no").collect()] == [(1, 2), (2, 2)]


@pytest.mark.parametrize("seed", [1, 2])
def test_catalog_changes_agree_with_all_pairs(spark, seed):
    draw = random.Random(seed)
    names = [("old", "a"), ("older", "b"), ("new", "c"), ("new", "d"), ("new", "never")]
    rows = {}
    for _ in range(400):
        rule, record, segment, column, size = draw.randrange(4), draw.choice([None, 1]), draw.randrange(12), draw.randrange(60), draw.randint(1, 6)
        rows[rule, record, segment, column] = _match(names[rule][1], "/p", record, segment, column, "x" * size, catalog=names[rule][0], rule_id=rule)
    rows = list(rows.values())
    want = defaultdict(Counter)
    for r in rows:
        others = [o for o in rows if o[4] == r[4] and o[6] == r[6] and (o[0] == "new") != (r[0] == "new")]
        same = any((o[7], o[9]) == (r[7], r[9]) for o in others)
        shared = any(o[7] < r[7] + r[9] and r[7] < o[7] + o[9] for o in others)
        want[r[2]]["same" if same else "altered" if shared else "alone"] += 1
    rules = spark.createDataFrame([(c, n, i) for i, (c, n) in enumerate(names)], "catalog string, pattern_name string, rule_id int")
    out = {r.pattern_name: (r.matches, r.same, r.altered, r.alone) for r in variants.catalog_changes(rules, _matches(spark, rows), "new").collect()}
    for i, (_, name) in enumerate(names):
        assert out[name] == (sum(want[i].values()), want[i]["same"], want[i]["altered"], want[i]["alone"])


def test_protein_substitutions_have_one_form(spark):
    notations = {
        ("V600E", 1): "V600E",
        ("brafv600e", 1): "V600E",
        ("TP53R175H", 1): "R175H",
        ("BRAFVal600Glu", 3): "V600E",
        ("VAL0600*", 3): "V600*",
        ("p.Val600Glu", None): "V600E",
        ("p.V600*", None): "V600*",
        ("p.Trp24Ter", None): "W24*",
        ("600 V->E", None): "V600E",
        ("600Val - > Glu", 3): "V600E",
        ("0 K>*", None): "K0*",
        ("B600E", 1): None,
        ("p.Xaa600Glu", None): None,
        ("600 V->Z", None): None,
    }
    rows = spark.createDataFrame([(t, n, w) for (t, n), w in notations.items()], "token string, letters int, want string")
    got = rows.select("token", "want", variants.protein_substitution(F.col("token"), F.col("letters")).alias("got")).collect()
    assert {r.token: r.got for r in got} == {r.token: r.want for r in got}
    found = [_match("any", "/p", record, 1, k, token) for record, tokens in ((None, ["V600E", "V600E"]), (1, ["p.V600E"]), (2, ["p.V600E", "B1C"])) for k, token in enumerate(tokens)]
    letters = F.when(~F.col("token").startswith("p."), 1)
    assert [tuple(r) for r in variants.protein_variants(_matches(spark, found), letters).collect()] == [("V600E", 2, 4, 3)]


def test_context_clusters_agree_with_a_plain_version(spark):
    draw = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("cell", "Line", "é", "gene") for b in "abcdefghij"] + ["the"] * 15
    segments, rows = [], []
    for k in range(300):
        parts = [draw.choice(vocabulary) for _ in range(draw.randint(0, 14))]
        record = draw.choice([None, 7])
        for token in draw.sample(["CVCL_1", "1.2.3", "rs5"], draw.randint(0, 2)):
            parts.insert(draw.randint(0, len(parts)), token)
        text = " ".join(parts) or "-"
        segments.append((text,))
        for token in ("CVCL_1", "1.2.3", "rs5"):
            rows += [_match("any", "/p", record, k, m.start() + 1, token, text) for m in re.finditer(re.escape(token), text)] * 2
    words = lambda text: re.findall(r"[^\W\d_]+", text.lower())
    held = Counter(w for (text,) in segments for w in set(words(text)))
    common = {w for w, n in held.items() if n > 0.05 * len(segments)}
    near = {(r[8], r[4], r[6], r[7]): {*words(r[10][: r[7] - 1])[-5:], *words(r[10][r[7] - 1 + r[9] :])[:5]} - common for r in rows}
    support = Counter((place[0], w) for place, found in near.items() for w in found)
    cluster = {}
    for place, found in near.items():
        best = min(found, key=lambda w: (-support[place[0], w], w), default=None)
        cluster[place] = best if best is not None and support[place[0], best] > 1 else None
    sizes = Counter((place[0], c) for place, c in cluster.items())
    want = {(*place, c, sizes[place[0], c] if c else 1) for place, c in cluster.items()}
    texts = spark.createDataFrame(segments, "segment string")
    assert {r.word for r in contexts.common_words(texts, 0.05).collect()} == common
    out = contexts.context_clusters(_matches(spark, rows), texts, 0.05)
    assert {(r.token, r.record_no, r.segment_no, r.column_no, r.cluster, r.cluster_size) for r in out.collect()} == want
    assert out.count() == len(want)
