"""Jobs don't depend on how a table is stored, on the size of a catalog or on the length of a chain of links."""

from __future__ import annotations

import pytest

from idharvest.operators.rules import load_rules
from idharvest.plans.components import connected_roots
from idharvest.streaming import jobs as streaming


@pytest.mark.parametrize("job", [streaming.incremental_corpus_extraction, streaming.streaming_token_counts, streaming.streaming_daily_matches])
def test_streams_read_a_folder_of_part_files(spark, sf001, tmp_path, job):
    spark.read.parquet(f"{sf001}/article_files.parquet").repartition(3).write.parquet(f"{tmp_path}/article_files.parquet")
    spark.read.parquet(f"{sf001}/rule_catalog.parquet").write.parquet(f"{tmp_path}/rule_catalog.parquet")
    want, got = job(spark, sf001), job(spark, str(tmp_path))
    assert want.count() > 0 and want.exceptAll(got).count() == got.exceptAll(want).count() == 0


def test_large_catalog(spark):
    rows = [("big", k, f"rule{k}", f"X{k}", None, None) for k in range(2500)]
    catalog = spark.createDataFrame(rows, "catalog string, position int, pattern_name string, pattern string, keyword string, exclude string")
    assert len(load_rules(catalog, ["big"])) == 2500


def test_long_chain_is_one_component(spark):
    links = spark.range(2000).selectExpr("id as a", "id + 1 as b")
    assert [tuple(r) for r in connected_roots(links).groupBy("root").count().collect()] == [(0, 2001)]
