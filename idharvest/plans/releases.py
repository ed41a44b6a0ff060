"""Monthly releases of the cross-references between literature and databases, as changes from month to month.

A version of an article, or a citation record, is in force from the month of its delivery to the month in which
a later one replaces it. So the whole history follows from one extraction: a cross-reference enters with the first
version that cites it and leaves with the first that doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idharvest.operators.rules import Rule
from idharvest.plans.corpus import abstract_matches, article_version_matches
from idharvest.plans.identifiers import RULE, listed_spellings, spelling
from idharvest.plans.maintenance import citation_deliveries
from idharvest.sources.corpus import ARTICLE_SUFFIXES, Corpus, ends_with_any

MICROS_A_DAY = 86_400_000_000


def month(time: Column) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone is."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(MICROS_A_DAY)).cast("int")), "month")


def _until_next(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """`rows` with the months in which they come in (`since`) and are replaced (`until`, null for the last), if these differ."""
    rows = rows.withColumn("since", month(F.col(order[0])))
    rows = rows.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy(*order)))
    return rows.where("until is null or since < until")


def article_terms(article_files: DataFrame) -> DataFrame:
    """(source_path, modified, since, until) of the versions that are in force at the end of a month."""
    versions = article_files.where(ends_with_any(F.col("path"), ARTICLE_SUFFIXES)).select(F.col("path").alias("source_path"), "modified").distinct()
    return _until_next(versions, "source_path", "modified")


def record_terms(corpus: Corpus) -> DataFrame:
    """(archive_id, record_no, since, until) of the citation records that are in force at the end of a month."""
    events = _until_next(citation_deliveries(corpus), "pmid", "delivered", "archive_id", "record_no")
    return events.where("kind = 'cite'").select("archive_id", "record_no", "since", "until")


def crossref_changes(corpus: Corpus, rules: list[Rule], known: DataFrame) -> DataFrame:
    """(release, accession, document, change): the cross-references that each month adds or removes.

    A document is an article's path or an abstract's PMID. As its versions follow each other without overlap, a month
    in which one ends and the next still cites the accession cancels out.
    """
    articles = article_version_matches(corpus.article_files, rules).join(article_terms(corpus.article_files), ["source_path", "modified"])
    abstracts = abstract_matches(corpus, rules).join(record_terms(corpus), ["archive_id", "record_no"])
    cited = [
        m.select(*RULE, spelling(F.col("token")).alias("spelling"), F.col(document).alias("document"), "since", "until").distinct()
        for m, document in ((articles, "source_path"), (abstracts, "publication"))
    ]
    terms = cited[0].unionByName(cited[1]).join(listed_spellings(known), [*RULE, "spelling"]).select("accession", "document", "since", "until").distinct()
    steps = F.array(F.struct(F.col("since").alias("release"), F.lit(1).alias("step")), F.struct(F.col("until").alias("release"), F.lit(-1).alias("step")))
    changes = terms.select("accession", "document", F.inline(steps)).where("release is not null").groupBy("release", "accession", "document").agg(F.sum("step").alias("step"))
    return changes.where("step <> 0").select("release", "accession", "document", F.when(F.col("step") > 0, "added").otherwise("removed").alias("change"))
