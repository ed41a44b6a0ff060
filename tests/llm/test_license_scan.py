"""License scan: phrases against a plain search, changed and repeated license texts."""

import re

import pytest

from idharvest.llm import license_scan
from idharvest.llm.license_notices import NOTICES, PHRASES

SCHEMA = "doc_id bigint, text string, label string, score int"


def _scan(spark, texts):
    frame = spark.createDataFrame([(i, t, "own", 7) for i, t in texts], SCHEMA).repartition(3)
    return [r.asDict() for r in license_scan.licenses(frame).collect()]


def _places(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), len(found), min(found, default=(None,))[0], max(found, default=(None,))[0], ",".join(sorted({label for _, label in found}))


def test_phrases_are_found_where_a_plain_search_finds_them(spark):
    texts = [
        "Released under the MIT License. Under the (mit) license!",
        "under the mit licence, under the mit",
        "Apache License, Version 2.0 and CC-BY-NC 4.0; cc by nc cc by nc",
        "CC BY\x00NC _cc by nc_ écc by nc",
        None,
        "",
        "two words",
        "filler " * 300_000 + "cc by nc",
    ]
    rows = {r["doc_id"]: r for r in _scan(spark, list(enumerate(texts)))}
    names = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels"]
    for i, text in enumerate(texts):
        assert tuple(rows[i][n] for n in names) == _places(text), text


def _notice(label):
    return next(re.sub(r"\s+", " ", text) for text, name in reversed(NOTICES) if name == label and len(text) > 100)


@pytest.mark.parametrize("label", ["mit", "isc", "bsd", "apache-2", "gpl-3"])
def test_changed_license_texts_are_found_and_parts_are_not(spark, label):
    words = _notice(label).split()
    middle = len(words) // 2
    noise = " ".join(f"word{i}" for i in range(500))
    texts = {
        1: noise + " " + " ".join(words) + " " + noise,
        2: " ".join([*words[:middle], "by", "Ada", "Example", *words[middle:]]),
        3: " ".join(words[-len(words) // 3 :]) + " " + noise,
        4: noise,
    }
    rows = {r["doc_id"]: r for r in _scan(spark, list(texts.items()))}
    assert [label in rows[i]["labels"].split(",") for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert rows[1]["score"] == 1 and rows[2]["score"] >= 0.8 and rows[4]["score"] == 0


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = _scan(spark, [(1, "cc by nc")] * 3 + [(None, "cc by nc"), (None, None), (1, "else")])
    assert sorted((r["doc_id"] or 0, r["n_phrases"]) for r in rows) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1), (1, 1)]
    assert _scan(spark, []) == []
    with pytest.raises(ValueError):
        license_scan.licenses(spark.createDataFrame([], SCHEMA), phrases=[("too short", "x")])
