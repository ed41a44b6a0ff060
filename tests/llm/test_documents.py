"""Operators on documents against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from idharvest.llm import decontamination, line_dedup, line_frequency, ngram_join, quality_classifier, repeated_text, source_mix, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
SCHEMA = "doc_id bigint, text string, source string, word string, node string"


def texts(seed: int = 5) -> list[str | None]:
    """Random texts with copies, near copies, shared lines and odd cases."""
    rng = random.Random(seed)
    words = [a + b for a in ("Ka", "lo", "MI", "ne", "é", "漢") for b in ("ra", "tu", "-", "S", "😀")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(12) for _ in range(3)]
    out = [None, "", " \t\n", "one", "ONE", "a b c d", "a b c d e", "\n\n", "x" * 200, "  " + shared[0] + "\r\n" + shared[0].lower()]
    for _ in range(25):
        lines = [prose(rng.randint(1, 30)) for _ in range(rng.randint(1, 5))] + rng.sample(shared, rng.randint(0, 2))
        rng.shuffle(lines)
        out.append("\n".join(lines))
    for text in out[12:20]:
        edited = text.split(" ")
        edited[len(edited) // 2] = "edited"
        out += [text, " ".join(edited)]
    out.append(" ".join(["again"] * 9 + ["and"] + ["again"] * 9))
    return out


@pytest.fixture(scope="module")
def rows():
    return [(k, text, None if k % 7 == 0 else f"s{k % 3}", "w", "n") for k, text in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_measures_and_verdict(docs, rows):
    got = {r.doc_id: r for r in line_frequency.judged(docs).collect()}
    for doc_id, text, *_ in rows:
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        r = got[doc_id]
        assert (r._n_words, r._word_chars, r._n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r._n_symbols, r._n_dup_lines) == (sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r._base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_frequent_lines_are_removed_from_a_host(spark):
    rows = [(k, f"Menu  Home\nown text number {k}", "a") for k in range(30)] + [(100 + k, "menu  home ", "a") for k in range(3)] + [(200, "menu  home", "b")]
    got = {r.doc_id: r for r in line_frequency.without_frequent_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert got[3].text == "own text number 3" and got[100].text == "" and got[100]._left == 0
    assert got[200].text == "menu  home" and got[200]._left == 1


def test_lines_on_a_small_share_of_a_large_host_are_removed(spark):
    shares = {"on all": 1, "on 4 %": 25, "on 2 %": 50, "on 1 %": 100, "on 8 documents": 375}
    rows = [(k, "\n".join([f"own text number {k}", *(line for line, n in shares.items() if k % n == 0)]), "a") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    left = {line for r in line_frequency.without_frequent_lines(docs).collect() for line in r.text.split("\n")}
    assert left == {f"own text number {k}" for k in range(3000)} | {"on 8 documents"}


def test_benchmark_passages(spark):
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    items = [(k, " ".join(prose(20 + k))) for k in range(6)] + [(9, "too short"), (None, None), (0, None)]
    leak = prose(40) + items[2][1].upper().split() + prose(5)
    near = prose(7) + items[5][1].split()[:-1] + ["changed"] + prose(30)
    rows = [(1, " ".join(leak), "x"), (2, " ".join(near), "x"), (3, " ".join(prose(300)), "x"), (4, None, "x"), (None, items[0][1], "x"), (5, "too short", "x")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string"), spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(got) == {(1, 2), (2, 5), (None, 0)}
    assert (got[1, 2].first_word, got[1, 2].n_words, got[1, 2].distance, got[1, 2].similarity) == (40, 22, 0, 1.0)
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_documents_that_are_an_item_cut_short(spark):
    item = [f"w{k}" for k in range(64)]
    rows = [(1, " ".join(item[:-4])), (2, " ".join(item[5:])), (3, " ".join(item[:-20])), (4, " ".join(item[:-1]))]
    docs, benchmark = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    got = {r.doc_id: (r.item_id, r.first_word, r.n_words, r.similarity) for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert got == {1: (7, 0, 60, 56 / 60), 2: (7, 0, 59, 55 / 60), 4: (7, 0, 63, 59 / 60)}
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [3]


def components(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.translate(LOWER) for w in words_of(text)]
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(s), find(d)) for d, s in sets.items()}


def test_near_duplicates(spark, docs, rows):
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()} == components(rows)
    kept = ngram_join.one_of_each(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(d for d, (_, c) in components(rows).items() if d == c)
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_of_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    rng = random.Random(1)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for k in range(60):  # some are linked with each other only through others
        words = list(base)
        for at in rng.sample(range(120), rng.randint(0, 4)):
            words[at] = f"e{rng.randrange(9)}"
        rows.append((k, " ".join(words)))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows)


def test_shared_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    lines = {d: (text or "").split("\n") for d, text, *_ in rows}
    holders = {}
    for d, own in lines.items():
        for line in own:
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(d)
    got = {r.doc_id: r for r in line_dedup.deduplicated(docs).collect()}
    for d, own in lines.items():
        kept = [x for x in own if len(holders.get(key(x), ())) < 3 or d == max(holders[key(x)])]
        assert ((got[d].text or ""), got[d]._n_lines, got[d]._n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))


def test_line_index_is_reversible(spark):
    line = "a line that is long enough"
    rows = spark.createDataFrame([(k, line) for k in range(4)], "doc_id bigint, text string")
    index = line_dedup.added(line_dedup.references(rows.limit(0)), rows)
    assert [(r.n_documents, r.keeper) for r in line_dedup.shared_lines(index).collect()] == [(4, 3)]
    fewer = line_dedup.removed(index, rows.where("doc_id >= 2"))
    assert line_dedup.shared_lines(fewer).count() == 0
    assert {r.text for r in line_dedup.deduplicated(rows, index=fewer).collect()} == {line}
    assert sorted(line_dedup.added(fewer, rows).collect()) == sorted(index.collect())


def test_cuckoo_filter():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 5000, np.uint64)
    made = line_dedup.CuckooFilter.of(hashes[:4000])
    assert made.holds(hashes[:4000]).all() and made.holds(hashes[4000:]).mean() < 0.01
    made.remove(hashes[:2000])
    assert made.holds(hashes[2000:4000]).all() and made.holds(hashes[:2000]).mean() < 0.01


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000), ("c", 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 20, "b": 200, "c": 0, None: 1445})


def test_mix(docs, rows):
    got = source_mix.mixed(docs).collect()
    again = source_mix.mixed(docs.repartition(5)).collect()
    assert {r.doc_id: r._copies for r in got} == {r.doc_id: r._copies for r in again}
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        size = sum(len(words_of(r.text)) for r in own)
        assert own[0]._source_size == size and max(r._copies for r in own) <= 2
        assert abs(sum(r._copies for r in own) - own[0]._target / size * len(own)) < 1
    assert source_mix.drawn(docs).count() == sum(r._copies for r in got)


def test_repeated_text(docs, rows):
    seen: dict[bytes, int] = {}
    got = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = b"x" * 50
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        r = got[doc_id]
        assert (bytes(r._kept), r._n_removed, r._n_spans) == (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data) - gone.count(0), spans)


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices(["river", "stone", "walks", "under", "the", "quiet", "a"], k=rng.randint(5, 60))) + "."
    bad = lambda: " ".join(rng.choices(["WIN!!", "$$$", "click***", "the", "a"], k=rng.randint(5, 60)))
    rows = [(k, good() if k % 3 else bad(), int(k % 3 > 0)) for k in range(600)] + [(1000, None, 1), (1001, "", 0), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_classifier.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    got = [r for r in quality_classifier.score(docs, model).collect()]
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got if r.doc_id is not None)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held)
    untrained = quality_classifier.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality").limit(0))
    assert quality_classifier.accepted(docs, untrained).count() == len(rows)


def test_token_counts(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {d: (len((t or "").encode()), count(t)) for d, t, *_ in rows}
    rng = random.Random(6)
    parts = [" ", "  ", "\n", "'", "s", "re", "l", "v", "é", "1", "!", "<|endoftext|>", "　", "漢", "😀", "\0", "\x85", "<|end"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    assert counter.count(list(made)).tolist() == [count(t) for t in made]


def test_metadata_counts_in_the_quality_score_and_may_be_missing(spark):
    size = lambda k: None if k % 10 == 9 else float("nan") if k % 10 == 8 else 10.0**6 if k % 2 else 10.0
    docs = spark.createDataFrame([(k, "the same words", size(k), k % 2) for k in range(400)], "doc_id bigint, text string, size double, quality int")
    model = quality_classifier.train(docs, docs.select("doc_id", "quality"), metadata=("size",))
    got = {r.doc_id: r.score for r in quality_classifier.score(docs, model).collect()}
    large, small = ({got[k] for k in got if k % 10 < 8 and k % 2 == odd} for odd in (1, 0))
    assert max(small) < 0.5 < min(large) and max(small) < got[8] == got[9] < min(large)
