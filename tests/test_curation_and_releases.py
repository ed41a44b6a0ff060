"""Releases of cross-references, typing errors and keyword candidates against plain versions of the same questions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from fractions import Fraction

from pyspark.sql import functions as F

from idharvest import jobs
from idharvest.operators.rules import load_rules
from idharvest.plans import curation, identifiers
from idharvest.plans.corpus import corpus_matches
from idharvest.sources.corpus import Corpus


def plain(token: str) -> str:
    return re.sub("[ \t-\r]", "", re.sub("[A-Z]", lambda c: c[0].lower(), token))


def test_changes_up_to_a_month_give_the_crossrefs_of_its_state(spark, sf001):
    changes = jobs.crossref_release_changes(spark, sf001).collect()
    assert changes and {r.change for r in changes} == {"added", "removed"}
    assert len({(r.release, r.accession, r.document) for r in changes}) == len(changes)
    corpus = Corpus.load(spark, sf001)
    known = spark.read.parquet(f"{sf001}/known_identifiers.parquet")
    rules = load_rules(spark.read.parquet(f"{sf001}/rule_catalog.parquet"), jobs.LIVE)
    for last, end in ((date(2026, 5, 1), datetime(2026, 6, 1, tzinfo=timezone.utc)), (date(2026, 12, 1), datetime(2027, 1, 1, tzinfo=timezone.utc))):
        archives = corpus.abstract_archives.where(F.col("modified") < end)
        state = Corpus(
            article_files=corpus.article_files.where(F.col("modified") < end),
            abstract_archives=archives,
            citation_records=corpus.citation_records.join(archives, "archive_id", "left_semi"),
        )
        matches = identifiers.current_publication_matches(corpus_matches(state, rules), state)
        rows = identifiers.crossrefs(matches, known).collect()
        expected = {(r.accession, r.source_path if r.record_no is None else r.publication) for r in rows}
        balance = Counter()
        for r in changes:
            if r.release <= last:
                balance[r.accession, r.document] += 1 if r.change == "added" else -1
        assert set(balance.values()) <= {0, 1}
        assert {pair for pair, n in balance.items() if n} == expected


def one_error(a: str, b: str) -> bool:
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))
    differ = [k for k in range(len(a)) if a[k] != b[k]]
    return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]


def test_typing_errors_against_all_pairs(spark):
    rng = random.Random(5)
    made = lambda n: ["".join(rng.choices("aAb1 é😀", k=rng.randint(1, 6))) for _ in range(n)]  # made up for the test
    matches = [(rng.choice("xy"), "r", t) for t in made(300)] + [("z", "r", "ab")] * 2
    known = [(rng.choice("xy"), "r", t, f"id{k % 40}") for k, t in enumerate(made(60))] + [("x", "r", " ", "blank")]
    got = curation.misspelt_tokens(
        spark.createDataFrame(matches, "catalog string, pattern_name string, token string"),
        spark.createDataFrame(known * 2, "catalog string, pattern_name string, token string, accession string"),
    )
    expected = []
    for (catalog, _, token), n in Counter(matches).items():
        own = [(plain(t), accession) for c, _, t, accession in known if c == catalog]
        if plain(token) not in {t for t, _ in own}:
            near = {accession for t, accession in own if one_error(plain(token), t)}
            expected += [("r", token, accession, n, len(near)) for accession in near]
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_keyword_candidates_against_counting_in_memory(spark, sf0001):
    known = {(r.catalog, r.pattern_name, plain(r.token)) for r in spark.read.parquet(f"{sf0001}/known_identifiers.parquet").collect()}
    rules = load_rules(spark.read.parquet(f"{sf0001}/rule_catalog.parquet"), jobs.LIVE)
    matches = corpus_matches(Corpus.load(spark, sf0001), rules, gate="none").select("catalog", "pattern_name", "source_path", "token").collect()
    words = defaultdict(set)
    for r in jobs.corpus_segments(spark, sf0001).collect():
        words[r.source_path].update(w.lower() for w in re.findall(r"[^\W\d_]+", r.segment))
    counts, totals = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for m in matches:
        rule = (m.catalog, m.pattern_name)
        if rule in {k[:2] for k in known}:
            false = (*rule, plain(m.token)) not in known
            totals[rule][false] += 1
            for word in words[m.source_path]:
                counts[rule, word][false] += 1
    expected = []
    for rule, (right, wrong) in totals.items():
        if right and wrong:
            leads = [(-(Fraction(t, right) - Fraction(f, wrong)), word, t, f) for (of, word), (t, f) in counts.items() if of == rule]
            best = sorted(x for x in leads if x[0] < 0)[:20]
            expected += [(*rule, k + 1, word, t, f, round(float(-lead), 9)) for k, (lead, word, t, f) in enumerate(best)]
    got = [(*r[:-1], round(r.separation, 9)) for r in jobs.keyword_candidates(spark, sf0001).collect()]
    assert expected and sorted(got) == sorted(expected)
