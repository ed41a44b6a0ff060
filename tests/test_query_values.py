"""Values of the jobs' results, worked out again in plain Python from the segments and the rule table."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from idharvest import jobs
from idharvest.operators.rules import load_rules
from idharvest.plans.corpus import corpus_segments
from idharvest.sources.corpus import Corpus
from idharvest.streaming.jobs import incremental_corpus_extraction

LETTER = r"[\p{L}\p{N}_]"
EDGE = rf"(?:(?<={LETTER})(?!{LETTER})|(?<!{LETTER})(?={LETTER}))"


def _compiled(pattern):
    """A JVM pattern for Python: classes are ASCII there, but word edges know all letters."""
    return regex.compile(pattern.replace(r"\b", EDGE), regex.ASCII)


def _found(rules, segments):
    """(catalog, rule, path, record, segment number, column, token, publication, text) for segments (path, record, publication, number, text)."""
    segments, out = list(segments), []
    for rule in rules:
        pattern, excluded = _compiled(rule.pattern), rule.exclude and _compiled(rule.exclude)
        admitted = {s[0] for s in segments if _compiled(rule.keyword).search(s[4])} if rule.keyword else None
        for path, record, publication, number, text in segments:
            if admitted is None or path in admitted:
                for match in pattern.finditer(text):
                    if not (excluded and excluded.search(match[0])):
                        out.append((rule.catalog, rule.name, path, record, number, match.start() + 1, match[0], publication, text))
    return out


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def _same(frame, want):
    got = _rows(frame)
    assert want and Counter(got) == Counter(want)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def segments(spark, root):
    rows = lambda parts: [(r.source_path, r.record_no, r.publication, r.segment_no, r.segment) for r in corpus_segments(Corpus.load(spark, root), parts).collect()]
    return {"last": rows("last"), "all": rows("all")}


@pytest.fixture(scope="module")
def rules(spark, root):
    table = spark.read.parquet(f"{root}/rule_catalog.parquet")
    return lambda *catalogs, **which: load_rules(table, list(catalogs), **which)


@pytest.fixture(scope="module")
def live(rules, segments):
    return _found(rules("accessions", "variants"), segments["last"])


def test_evidence_rows(spark, root, live, rules, segments):
    _same(jobs.corpus_extraction(spark, root).select("pattern_name", "source_path", "record_no", "segment_no", "column_no", "token", "publication", "context"), [m[1:] for m in live])
    _same(jobs.rule_matches(spark, root), [(p, r, t, text, s, c, pub) for _, n, p, r, s, c, t, pub, text in live if n == "rhea"])
    _same(jobs.cell_line_mentions(spark, root), [(p, pub, s, c, t, len(t)) for _, n, p, r, s, c, t, pub, _ in live if n == "cellosaurus" and r is None])
    counts = Counter(m[6] for m in live if m[1] == "enzyme-without-keyword")
    leader = min(counts, key=lambda t: (-counts[t], t))
    _same(jobs.token_concordance(spark, root), [(p, r, s, c, n, t, text, pub) for _, n, p, r, s, c, t, pub, text in live if t == leader])
    cells = Counter(m[6] for m in live if m[1] == "cellosaurus" and m[3] is None)
    _same(jobs.top_cell_lines(spark, root), [(k, t, cells[t]) for k, t in enumerate(sorted(cells, key=lambda t: (-cells[t], t)), 1)])


def test_matches_of_the_other_catalogs(spark, root, rules, segments):
    place = lambda m: (m[2], m[7], m[3], m[4], m[5], m[6], len(m[6]))
    _same(jobs.hgvs_variant_mentions(spark, root), [(*place(m), m[8], m[1]) for m in _found(rules("variants_hgvs"), segments["all"])])
    _same(jobs.variant_notation_mentions(spark, root), [(*place(m), m[1]) for m in _found(rules("variants_other", positions=(1, 5)), segments["last"])])
    found = _found(rules("refseq") + rules("variants_other", positions=(6, 12)), segments["last"])
    publications = defaultdict(set)
    for m in found:
        publications[m[0], m[1], m[6]].add((m[2], m[7]))
    counts = Counter((m[0], m[1], m[6]) for m in found)
    _same(jobs.refseq_mentions(spark, root), [(*key, n, len(publications[key])) for key, n in counts.items()])


def test_lines_of_whole_texts(spark, root, rules):
    lines = [(r.source_path, None, r.publication, r.segment_no, r.segment) for r in jobs.article_physical_lines(spark, root).collect()]
    got = jobs.line_mode_extraction(spark, root).select("source_path", "publication", "segment_no", "column_no", "token", "context", "pattern_name")
    _same(got, [(p, pub, s, c, t, text, n) for _, n, p, _, s, c, t, pub, text in _found(rules("accessions"), lines)])
    texts = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    lines = [(k, r["doc_id"], "", number, line) for k, r in enumerate(texts) for number, line in enumerate(regex.split(r"\r\n|\r|\n", r["text"] or ""), 1)]
    _same(jobs.text_table_extraction(spark, root), [(d, s, c, t, len(t), n) for _, n, _, d, s, c, t, _, _ in _found(rules("user"), lines)])


def test_pairs_within_segments(spark, root, live):
    by_place, by_segment = defaultdict(list), defaultdict(lambda: (set(), set()))
    for catalog, name, path, record, segment, column, token, *_ in live:
        by_place[path, record, segment, column].append((name, token))
        if catalog == "variants" and name != "cosmic-id":
            by_segment[path, record, segment][name == "dbSNP-rsid"].add(token)
    _same(jobs.overlapping_rule_hits(spark, root), [(*place, a, b, s, t) for place, hits in by_place.items() for a, s in hits for b, t in hits if a < b])
    pairs = defaultdict(list)
    for (path, record, _), (variants, rsids) in by_segment.items():
        for variant in variants:
            for rsid in rsids:
                pairs[variant, rsid].append((path, record))
    assert Counter(_rows(jobs.variant_rsid_comentions(spark, root))) == Counter((*pair, len(found), len(set(found))) for pair, found in pairs.items())


def test_statistics(spark, root, live):
    files = {(r["path"], r["modified"]): r["text"] for r in pq.read_table(os.path.join(root, "article_files.parquet")).to_pylist()}
    newest = {}
    for path, modified in files:
        newest[path] = max(modified, newest.get(path, modified))
    seen = defaultdict(set)
    for catalog, name, path, record, *_, token, _, _ in live:
        if catalog == "accessions" and record is None:
            seen[name, token].add((newest[path].replace(tzinfo=None), path))
    _same(jobs.token_first_seen(spark, root), [(*key, *min(places), len(places)) for key, places in seen.items()])

    journal = lambda path: path.removeprefix("/corpus/articles/").split("/")[0]
    readable = Counter(journal(p) for p, m in newest.items() if p.endswith((".txt", ".xml")) and files[p, m] is not None)
    cited = defaultdict(list)
    for _, name, path, record, *_ in live:
        if record is None:
            cited[journal(path), name].append(path)
    _same(jobs.journal_rule_counts(spark, root), [(j, n, len(p), len(set(p)), len(set(p)) / readable[j]) for (j, n), p in cited.items()])

    paths = {r["archive_id"]: r["path"] for r in pq.read_table(os.path.join(root, "abstract_archives.parquet")).to_pylist()}
    records = pq.read_table(os.path.join(root, "citation_records.parquet")).to_pylist()
    year_of = regex.compile(r"<Article\b.*?<Journal>.*?<JournalIssue\b.*?<PubDate>\s*<Year>(\d+)</Year>", regex.S)
    years = {(paths[r["archive_id"]], r["record_no"]): int(m[1]) if (m := year_of.search(r["xml"])) else None for r in records}
    trend = defaultdict(list)
    for _, name, path, record, *_, token, _, _ in live:
        if record is not None:
            trend[name, years[path, record]].append((path, record, token))
    _same(jobs.abstract_rule_trend_by_year(spark, root), [(*key, len(m), len({x[:2] for x in m}), len({x[2] for x in m})) for key, m in trend.items()])

    keys = {token: regex.sub(r"[^A-Za-z0-9.\-]", "_", token) for token in {m[6] for m in live}}
    sharing = Counter(keys.values())
    _same(jobs.token_folder_keys(spark, root), [(token, key, sharing[key]) for token, key in keys.items()])


def test_gate_by_archive_against_gate_by_abstract(spark, data_root):
    root = os.path.join(data_root, "sf0.1")  # smaller tables have no such matches
    gated = [r for r in load_rules(spark.read.parquet(f"{root}/rule_catalog.parquet"), ["accessions"]) if r.keyword]
    abstracts = [(r.source_path, r.record_no, r.publication, r.segment_no, r.segment) for r in jobs.abstract_lines(spark, root).collect() if r.source_path.endswith("gz")]
    by_file = defaultdict(list)
    for _, name, path, record, *_ in _found(gated, abstracts):
        by_file[path, name].append(record)
    by_record = Counter((path[0], name) for _, name, path, *_ in _found(gated, [((s[0], s[1]), *s[1:]) for s in abstracts]))
    _same(jobs.archive_gate_spillover(spark, root), [(*key, len(m), by_record[key], len(m) - by_record[key], len(set(m))) for key, m in by_file.items()])


def test_revisions_are_compared_version_by_version(spark, root, rules, tmp_path):
    versions = defaultdict(dict)
    for row in pq.read_table(os.path.join(root, "article_files.parquet")).to_pylist():
        if row["path"].endswith((".txt", ".xml")):
            versions[row["path"]][row["modified"]] = row["text"]
    counts = []
    for age in (2, 1):
        docs = []
        for path, texts in versions.items():
            if len(texts) > 1:
                parts = regex.split(r"====[ \t\n\x0b\f\r](?:Body|Refs)", texts[sorted(texts)[-age]] or "", maxsplit=2)
                body = regex.sub(r"\r\n|\r|\n", " ", parts[1] if len(parts) > 1 else "")
                docs += [(path, None, "", k, s) for k, s in enumerate(_compiled(r"(?<!\set\sal)\.(?=\s|\Z)").split(body), 1)]
        counts.append(Counter((m[2], m[1], m[6]) for m in _found(rules("accessions"), docs)))
    old, new = counts
    want = Counter((*key, old[key], new[key], new[key] - old[key]) for key in {*old, *new} if old[key] != new[key])
    assert Counter(_rows(jobs.revised_article_match_changes(spark, root))) == want


def test_the_stream_has_the_accessions_of_the_articles(spark, root, live):
    got = incremental_corpus_extraction(spark, root).select("source_path", "segment_no", "column_no", "pattern_name", "token")
    _same(got, [(p, s, c, n, t) for catalog, n, p, r, s, c, t, *_ in live if catalog == "accessions" and r is None])
