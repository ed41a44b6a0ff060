"""The stream of citation records gives what the batch jobs give, whatever the order of arrival and the stops."""

from __future__ import annotations

import random

import pytest
from helpers import CVCL, HAMAP, RSID

from idharvest.plans.corpus import corpus_matches
from idharvest.plans.identifiers import current_publication_matches
from idharvest.sources.corpus import Corpus
from idharvest.streaming import abstracts, incremental
from test_identifiers_and_variants import _deliveries

KEY = ["source_path", "record_no", "publication", "segment_no", "column_no", "token", "context", "pattern_name", "keyword_in_segment"]
RULES = [HAMAP, CVCL, RSID]


def _corpus(spark):
    """Deliveries made up for the test; the only HAMAP keyword of an archive may be in a replaced or deleted record."""
    draw = random.Random(4)
    found = _deliveries(spark, [["1", "2", "3", "4"], ["2", ("3",), "5"], ["1", "3", ("5", "2")], [("4",), "6"]])
    records = []
    for row in found.citation_records.distinct().orderBy("archive_id", "record_no").collect():
        text = draw.choice(["MF_00001 and rs12", "CVCL_AB12\nMF_00002", "hamap MF_00003", "nothing"])
        records += [(row.archive_id, row.record_no, row.xml.replace(">text<", f">{text}<"))] * 2
    return Corpus(found.article_files, found.abstract_archives, spark.createDataFrame(records, found.citation_records.schema))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_order_of_arrival_with_stops_gives_the_batch_result(spark, tmp_path, seed, monkeypatch):
    corpus = _corpus(spark)
    want = sorted(map(str, current_publication_matches(corpus_matches(corpus, RULES), corpus).select(*KEY).collect()))
    assert want
    rows = corpus.citation_records.collect()
    random.Random(seed).shuffle(rows)
    schema, folder = corpus.citation_records.schema, f"{tmp_path}/records"

    def follow():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        abstracts.follow_abstracts(stream, corpus.abstract_archives, RULES, f"{tmp_path}/state", f"{tmp_path}/checkpoint", merge_every=2)

    for k in range(4):
        spark.createDataFrame(rows[k::4], schema).coalesce(1).write.mode("append").parquet(folder)
        if k == 1:  # stopped after the state was written and before the stream noted it

            def stop(*args):
                publish(*args)
                raise RuntimeError("stopped")

            publish = abstracts.publish
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
                patch.setattr(abstracts, "publish", stop)
                follow()
        follow()
    got = abstracts.current_abstract_matches(spark, f"{tmp_path}/state", corpus.abstract_archives, RULES)
    assert sorted(map(str, got.select(*KEY).collect())) == want
    kept = abstracts.read_state(spark, f"{tmp_path}/state")
    assert kept.deliveries.count() == 6


def test_a_stream_reads_its_own_table_only(spark, tmp_path):
    for name, n in (("t", 2), ("t_old", 3)):
        spark.range(n).write.parquet(f"{tmp_path}/{name}.parquet")
    assert spark.read.parquet(incremental.table_pattern(str(tmp_path), "t")).count() == 2


def test_the_job_agrees_with_the_batch_jobs(spark, sf0001):
    from idharvest import jobs
    from idharvest.streaming.jobs import streaming_abstract_matches

    corpus = Corpus.load(spark, sf0001)
    want = current_publication_matches(jobs.corpus_extraction(spark, sf0001), corpus).where("record_no is not null")
    got = streaming_abstract_matches(spark, sf0001)
    assert sorted(map(str, got.select(*KEY).collect())) == sorted(map(str, want.select(*KEY).collect())) != []
