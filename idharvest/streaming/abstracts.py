"""Matches of all current abstracts, kept up to date while citation records arrive in any order.

Each micro-batch adds a folder to the state: the deliveries and deletions it brought, its matches before
the keyword gate, and the keywords it has for each archive. The folder appears by one rename, and a batch
that is repeated after a stop finds its folder there and adds nothing. Readers put the folders together: the
last delivery of a PMID is in force, and a keyword in any abstract of an archive admits the rule's matches
in the whole archive, whichever came first.

A delivery that a later one has replaced never comes back, so from time to time the folders are merged into
one that holds only the last delivery of each PMID, its matches, and each keyword once. Merged folders aren't
read any more.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idharvest.operators.rules import Rule
from idharvest.plans.corpus import abstract_segments, marked_abstract_matches
from idharvest.plans.maintenance import citation_deliveries
from idharvest.plans.resumable import child_names, publish
from idharvest.session import spread
from idharvest.sources.corpus import Corpus, archive_paths

MERGE_EVERY = 20  # batches

RECORD = ["archive_id", "record_no"]
MATCH = [*RECORD, "publication", "segment_no", "column_no", "token", "token_length", "context", "pattern_name", "keyword_in_segment"]
ORDER = ["delivered", *RECORD]


@dataclass(frozen=True)
class State:
    """deliveries (pmid, kind, delivered, archive_id, record_no), matches (MATCH) and keywords (archive_id, pattern_name)."""

    deliveries: DataFrame
    matches: DataFrame
    keywords: DataFrame

    def write(self, spark: SparkSession, state_dir: str, name: str) -> None:
        staged = f"{state_dir}/_staging/{uuid.uuid4().hex[:12]}"
        for table, rows in vars(self).items():
            rows.write.parquet(f"{staged}/{table}")
        publish(spark, staged, f"{state_dir}/{name}")

    def merged(self) -> State:
        """Only what can still count: the last delivery of each PMID, the matches in records in force, each keyword once."""
        last = F.max_by(F.struct("kind", *ORDER), F.struct(*ORDER)).alias("last")
        deliveries = self.deliveries.groupBy("pmid").agg(last).select("pmid", "last.*")
        in_force = deliveries.where("kind = 'cite'").select(*RECORD)
        matches = self.matches.join(in_force, RECORD, "left_semi").dropDuplicates([*RECORD, "segment_no", "column_no", "pattern_name"])
        return State(deliveries, matches, self.keywords.distinct())


def read_state(spark: SparkSession, state_dir: str) -> State | None:
    """All that has arrived so far; None before the first batch."""
    number = lambda name: int(name.partition("=")[2])
    names = child_names(spark, state_dir)
    merged = max((n for n in names if n.startswith("upto=")), key=number, default=None)
    folders = [n for n in names if n.startswith("batch=") and (merged is None or number(n) > number(merged))] + ([merged] if merged else [])
    if not folders:
        return None
    return State(*(spark.read.parquet(*(f"{state_dir}/{name}/{table}" for name in folders)) for table in ("deliveries", "matches", "keywords")))


def _add_batch(abstract_archives: DataFrame, rules: list[Rule], state_dir: str, merge_every: int):
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if f"batch={batch_id}" not in child_names(spark, state_dir):
            batch = batch.persist()
            try:
                deliveries = citation_deliveries(Corpus(batch, abstract_archives, batch)).select("pmid", "kind", *ORDER)
                found = marked_abstract_matches(abstract_segments(spread(batch), rules), rules).withColumnRenamed("segment", "context").persist()
                keywords = found.where("token is null").select("archive_id", "pattern_name").distinct()
                State(deliveries, found.where("token is not null").select(*MATCH), keywords).write(spark, state_dir, f"batch={batch_id}")
                found.unpersist()
            finally:
                batch.unpersist()
        if (batch_id + 1) % merge_every == 0 and f"upto={batch_id}" not in child_names(spark, state_dir):
            read_state(spark, state_dir).merged().write(spark, state_dir, f"upto={batch_id}")

    return add


def follow_abstracts(records: DataFrame, abstract_archives: DataFrame, rules: list[Rule], state_dir: str, checkpoint_dir: str, merge_every: int = MERGE_EVERY) -> None:
    """Take in everything available on the stream `records` (archive_id, record_no, xml), then stop. A later call goes on from there."""
    stream = records.writeStream.foreachBatch(_add_batch(abstract_archives, rules, state_dir, merge_every))
    stream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def current_abstract_matches(spark: SparkSession, state_dir: str, abstract_archives: DataFrame, rules: list[Rule]) -> DataFrame | None:
    """The matches of all abstracts in force, by source_path; None before the first batch."""
    state = read_state(spark, state_dir)
    if state is None:
        return None
    state = state.merged()
    gated = F.col("pattern_name").isin([rule.name for rule in rules if rule.keyword is not None])
    admitted = state.matches.where(gated).join(state.keywords, ["archive_id", "pattern_name"], "left_semi")
    return state.matches.where(~gated).unionByName(admitted).join(archive_paths(abstract_archives, suffix="gz"), "archive_id").drop("archive_id")
