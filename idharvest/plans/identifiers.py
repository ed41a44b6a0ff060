"""Matches against curated lists of valid identifiers: cross-references and the precision of rules.

A list (catalog, pattern_name, token, accession) has a row for each spelling that a rule can find.
Spellings are compared without regard to the case of A to Z and to ASCII white space.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idharvest.plans.maintenance import citation_deliveries, current_citations
from idharvest.sources.corpus import Corpus, archive_paths

RULE = ["catalog", "pattern_name"]


def spelling(token: Column) -> Column:
    """The token with A to Z in lower case and without ASCII white space."""
    return F.translate(token, string.ascii_uppercase + " \t\n\x0b\x0c\r", string.ascii_lowercase)


def listed_spellings(known: DataFrame) -> DataFrame:
    """(catalog, pattern_name, spelling, accession), each once."""
    return known.select(*RULE, spelling(F.col("token")).alias("spelling"), "accession").distinct()


def records_in_force(corpus: Corpus) -> DataFrame:
    """(source_path, record_no) of the citation record that is in force for each PMID."""
    current = current_citations(citation_deliveries(corpus))
    return current.select("archive_id", "record_no").join(archive_paths(corpus.abstract_archives), "archive_id").select("source_path", "record_no")


def current_publication_matches(matches: DataFrame, corpus: Corpus) -> DataFrame:
    """The matches of articles, and of abstracts only those in records that are in force."""
    abstracts = matches.where("record_no is not null").join(records_in_force(corpus), ["source_path", "record_no"], "left_semi")
    return matches.where("record_no is null").unionByName(abstracts)


def crossrefs(matches: DataFrame, known: DataFrame) -> DataFrame:
    """(accession, source_path, record_no, publication, mentions): which listed accessions each publication cites.

    A place counts once, however many rules or spellings lead from it to the accession.
    """
    places = matches.select(*RULE, spelling(F.col("token")).alias("spelling"), "source_path", "record_no", "publication", "segment_no", "column_no")
    cited = places.join(listed_spellings(known), [*RULE, "spelling"])
    return cited.groupBy("accession", "source_path", "record_no", "publication").agg(F.count_distinct("segment_no", "column_no").alias("mentions"))


def rule_precision(rules: DataFrame, matches: DataFrame, known: DataFrame) -> DataFrame:
    """Share of each rule's distinct tokens that its list confirms, and the rule's rank by it within its catalog.

    `rules` has catalog and pattern_name. The share is null for a rule without tokens or without a list, as
    such a rule can't be judged.
    """
    tokens = matches.select(*RULE, "token").distinct().withColumn("spelling", spelling(F.col("token")))
    listed = listed_spellings(known).select(*RULE, "spelling").distinct().withColumn("listed", F.lit(1))
    found = tokens.join(listed, [*RULE, "spelling"], "left").groupBy(*RULE).agg(F.count("token").alias("tokens"), F.count("listed").alias("confirmed"))
    lists = known.select(*RULE).distinct().withColumn("judged", F.lit(True))
    rows = rules.select(*RULE).distinct().join(found, RULE, "left").join(lists, RULE, "left").na.fill(0, ["tokens", "confirmed"])
    share = F.when(F.col("judged") & (F.col("tokens") > 0), F.col("confirmed") / F.col("tokens"))
    rank = F.rank().over(Window.partitionBy("catalog").orderBy(F.desc_nulls_last("precision")))
    rows = rows.withColumn("precision", share).withColumn("precision_rank", rank)
    return rows.select(*RULE, "tokens", "confirmed", "precision", F.when(F.col("precision").isNotNull(), F.col("precision_rank")).alias("precision_rank"))
