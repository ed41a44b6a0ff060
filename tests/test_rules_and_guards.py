"""Rule validation on the JVM, pre-filter safety and offsets against a brute-force matcher."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from idharvest.functions.literals import literal_guard, required_parts
from idharvest.operators.extract import find_tokens
from idharvest.operators.rules import load_rules, validation_report

CATALOG_SCHEMA = "catalog string, position int, pattern_name string, pattern string, keyword string, exclude string"


def test_validation_reasons(spark):
    rows = [
        ("user", 1, "email", r"\S+@\S+", None, None),
        ("user", 2, "broken", "(ab", None, None),
        ("user", 3, "kw", r"\bKX\d+\b", "(?i)kx[", None),
        ("user", 4, "ex", r"\bKX\d+\b", None, "[z"),
        ("user", 5, "empty", "x*", None, None),
        ("user", 6, "email", r"[a-z]+@[a-z]+", None, None),
        ("user", 7, " Email ", r"[a-z]+@[a-z]+", None, None),
        ("other", 1, "email", r"\S+@\S+", None, None),
        # A repeated catalog row counts once.
        ("user", 1, "email", r"\S+@\S+", None, None),
    ]
    cat = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = {(r.catalog, r.position): (r.status, r.reason) for r in validation_report(cat).collect()}
    assert got == {
        ("user", 1): ("ok", None),
        ("user", 2): ("rejected", "bad_pattern"),
        ("user", 3): ("rejected", "bad_keyword"),
        ("user", 4): ("rejected", "bad_exclude"),
        ("user", 5): ("rejected", "empty_match"),
        ("user", 6): ("rejected", "duplicate_name"),
        ("user", 7): ("ok", None),
        ("other", 1): ("ok", None),
    }
    names = [r.name for r in load_rules(cat, ["user"])]
    assert names == ["email", " Email "]


def test_required_parts():
    assert required_parts(r"RHEA:\d{5}").literals == ("RHEA:",)
    assert required_parts(r"(?i)\bCVCL_\w+").literals == ("cvcl_",)
    assert required_parts(r"(?:deletion|duplication|expansion)").literals == ()
    assert required_parts(r"ab|cd").literals == ()
    assert required_parts(r"ab?c").literals == ()
    assert required_parts(r"(?<!\.)(?:\b|\w{3,8})[A-Z]\d+[A-Z*](?:\b|$)").runs == (r"[A-Z]\d", r"\d[A-Z*]", r"[A-Z]\d+[A-Z*]")
    assert required_parts(r"x(?i)abc").literals == ()


def _random_texts(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    alphabet = "aAbBcCdDeEgGmMnNpPrRsSvVxXzZ0123456789 ._:-*>[]()/@\t"
    pieces = ["RHEA:", "rhea:", "CVCL_", "cvcl_", "RRID", "MF_", "NX_", "rs", "COSM", "p.", "c.", "g.", "m.", "dup",
              "del", "ins", "EC ", "OG", "POGO", "LRG_", "NM_", "AB", "Val", "Glu", "->", " > ", "ext", "fs", "é"]
    out = []
    for _ in range(n):
        parts = []
        for _ in range(rnd.randint(1, 12)):
            if rnd.random() < 0.35:
                parts.append(rnd.choice(pieces))
            else:
                parts.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))))
        out.append("".join(parts))
    return out


def test_guards_never_reject_a_match(spark, sf0001):
    rules = load_rules(
        spark.read.parquet(f"{sf0001}/rule_catalog.parquet"),
        ["accessions", "variants", "variants_hgvs", "variants_other", "refseq", "user"],
    )
    texts = _random_texts(3000, 7)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    seg = F.col("s")
    checks = []
    for i, r in enumerate(rules):
        guard = literal_guard(seg, r.pattern)
        if guard is not None:
            checks.append(F.sum((seg.rlike(r.pattern) & ~guard).cast("int")).alias(f"r{i}"))
    misses = df.agg(*checks).first().asDict()
    assert checks and all(v == 0 for v in misses.values())


# Patterns on which Python's `re` (ASCII mode) and the JVM agree for ASCII text.
BRUTE_PATTERNS = [
    r"RHEA:\d{5}",
    r"\brs\d+\b",
    r"(?<!\.)(?:\b|\w{3,8})[A-Z]\d+[A-Z*](?:\b|$)",
    r"(?<!\.)\d+\s*(?:[BD-FH-SU-Z]\s*[- ]*>\s*[A-Z*]|[A-Z]\s*[- ]*>\s*(?:[BD-FH-SU-Z]|\*))(?:\b|$)",
    r"\b(?:EC )?[1-6](?:\.[1-9-]\d?){2}\.n?[1-9-]\d{0,2}",
    r"(?i)\bRRID\W\s?CVCL\W\w+",
    r"\bp\.[A-Z](?:[a-z]{2})?\d+(?:[A-Z](?:[a-z]{2})?|\*)(?:\b|$)",
    r"[EPV]OG[A-Z\d]+",
]


def _brute(pattern: str, text: str) -> list[tuple[str, int]]:
    return [(m.group(0), m.start() + 1) for m in re.finditer(pattern, text, flags=re.ASCII)]


def test_offsets_match_brute_force(spark):
    rnd = random.Random(11)
    alphabet = "ABCEGPVRHOTS0123456789 .:>-*_abcprs"
    plants = ["RHEA:12345", "rs77", "BRAFV600E", "600 V->E", "EC 2.7.7.48", "RRID: CVCL-0399", "p.Arg386Cys", "EOG6KKWHX",
              "p.600V>E", "1.2.-.-", "xrs12 rs12", "(p.Q811*)"]
    texts = []
    for _ in range(600):
        parts = [rnd.choice(plants) if rnd.random() < 0.3 else "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8)))
                 for _ in range(rnd.randint(1, 10))]
        texts.append("".join(parts))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, s string")
    for p in BRUTE_PATTERNS:
        got = {r.id: [(h.token, h.column_no) for h in r.hits] for r in df.select("id", find_tokens(F.col("s"), p).alias("hits")).collect()}
        for i, t in enumerate(texts):
            assert got[i] == _brute(p, t), (p, t)
