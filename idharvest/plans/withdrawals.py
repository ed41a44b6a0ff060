"""Matches in abstracts that a later delivery withdrew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idharvest.plans.maintenance import citation_deliveries
from idharvest.sources.corpus import Corpus, archive_paths


def withdrawn_records(corpus: Corpus) -> DataFrame:
    """(source_path, record_no, deletion_archive_id, withdrawn_at) of the records whose PMID was deleted after them.

    Each record is judged by itself: the first deletion after it in delivery order withdraws it, so a PMID
    that comes back later is in force again, while its earlier records stay withdrawn.
    """
    events = citation_deliveries(corpus)
    after = Window.partitionBy("pmid").orderBy("delivered", "archive_id", "record_no").rowsBetween(1, Window.unboundedFollowing)
    deletion = F.when(F.col("kind") == "delete", F.struct("archive_id", "delivered"))
    rows = events.withColumn("deletion", F.first(deletion, ignorenulls=True).over(after)).where("kind = 'cite' and deletion is not null")
    rows = rows.select("archive_id", "record_no", F.col("deletion.archive_id").alias("deletion_archive_id"), F.col("deletion.delivered").alias("withdrawn_at"))
    return rows.join(archive_paths(corpus.abstract_archives), "archive_id").drop("archive_id")


def retracted_matches(matches: DataFrame, corpus: Corpus) -> DataFrame:
    """The matches in withdrawn records, with the archive and the time of the deletion."""
    return matches.where("record_no is not null").join(withdrawn_records(corpus), ["source_path", "record_no"])
