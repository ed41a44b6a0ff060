"""Large text stays out of shuffles and small results out of checkpoints."""

from __future__ import annotations

import re

from idharvest import jobs
from idharvest.plans import corpus as P
from idharvest.plans import curation
from idharvest.plans import statistics as S
from idharvest.sources import corpus as SRC


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled(df, column: str) -> bool:
    """Does an aggregation on either side of a shuffle have this column?"""
    lines = [line for line in _plan(df).splitlines() if re.search(r"Exchange hashpartitioning|Aggregate\(", line)]
    assert lines
    return any(re.search(rf"(?<!\w){column}#", line) for line in lines)


def test_counts_shuffle_no_contexts(spark, sf0001):
    rules = jobs._rules(spark, sf0001, ["accessions"])
    matches = P.article_matches(SRC.Corpus.load(spark, sf0001).article_files, rules)
    assert _shuffled(matches, "segment")
    assert not _shuffled(S.token_counts(matches), "segment")


def test_catalog_without_keywords_needs_no_checkpoint(spark, sf0001):
    corpus = SRC.Corpus.load(spark, sf0001)
    rules = jobs._rules(spark, sf0001, ["variants"])
    assert all(r.keyword is None for r in rules)
    assert "ExistingRDD" not in _plan(P.abstract_matches(corpus, rules))


def test_typing_errors_need_no_broadcast_of_the_list(spark):
    matches = spark.createDataFrame([("c", "r", "ab12"), ("c", "r", "ab34")], "catalog string, pattern_name string, token string")
    known = spark.createDataFrame([("c", "r", "ab13", "AB13"), ("c", "r", "ab34", "AB34")], "catalog string, pattern_name string, token string, accession string")
    rows = curation.misspelt_tokens(matches, known)
    assert [tuple(r) for r in rows.collect()] == [("r", "ab12", "AB13", 1, 1)]
    joins = [line for line in _plan(rows).splitlines() if re.search(r"Join .*(short#|LeftAnti)", line)]
    assert len(joins) >= 2 and all("SortMergeJoin" in line for line in joins)


def test_readable_paths_are_those_of_the_articles(spark, data_root):
    files = SRC.Corpus.load(spark, f"{data_root}/odd").article_files
    want = SRC.read_articles(files).select("source_path").distinct()
    got = SRC.readable_article_paths(files)
    assert want.count() > 0 and want.exceptAll(got).count() == got.exceptAll(want).count() == 0
