"""Variant notations: what a change of the rule catalog does to matches, and one form for protein substitutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = ["source_path", "record_no", "segment_no"]

# Standard amino acids by three-letter and one-letter code, and the stop.
RESIDUES = {
    "ALA": "A", "ARG": "R", "ASN": "N", "ASP": "D", "CYS": "C", "GLN": "Q", "GLU": "E", "GLY": "G", "HIS": "H", "ILE": "I", "LEU": "L",
    "LYS": "K", "MET": "M", "PHE": "F", "PRO": "P", "SER": "S", "THR": "T", "TRP": "W", "TYR": "Y", "VAL": "V", "TER": "*",
}


def catalog_changes(rules: DataFrame, matches: DataFrame, new_catalog: str) -> DataFrame:
    """For every rule, how many of its matches the other side finds the same, altered or not at all.

    The rules of `new_catalog` are one side and all others the other. A match is the same if one of the other side
    covers exactly its characters, altered if one only shares some, else alone. The spans of a segment are swept
    in order: the other side's spans that start before a span's end overlap it if one of them ends after its start.
    """
    start, end = F.col("column_no"), F.col("column_no") + F.col("token_length")
    is_new = F.col("catalog") == new_catalog
    spans = matches.groupBy(*SEGMENT, start.alias("start"), end.alias("end"), is_new.alias("new")).agg(F.collect_list("rule_id").alias("rule_ids"))
    ends = {side: F.max(F.when(F.col("starts") & (F.col("new") == side), F.col("end"))) for side in (True, False)}
    points = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(True).alias("starts")), F.struct((F.col("end") - 1).alias("at"), F.lit(False).alias("starts"))))
    sweep = Window.partitionBy(*SEGMENT).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = spans.select("*", points.alias("point")).select(*SEGMENT, "start", "end", "new", "rule_ids", "point.*")
    swept = swept.withColumns({"new_end": ends[True].over(sweep), "old_end": ends[False].over(sweep)}).where("not starts")
    sides = F.count(F.lit(1)).over(Window.partitionBy(*SEGMENT, "start", "end"))
    other_end = F.when(F.col("new"), F.col("old_end")).otherwise(F.col("new_end"))
    fate = F.when(F.col("sides") == 2, "same").when(other_end > F.col("start"), "altered").otherwise("alone")
    judged = swept.withColumn("sides", sides).select(F.explode("rule_ids").alias("rule_id"), fate.alias("fate"))
    counts = judged.groupBy("rule_id").agg(F.count("fate").alias("matches"), *(F.count(F.when(F.col("fate") == f, 1)).alias(f) for f in ("same", "altered", "alone")))
    return rules.join(counts, "rule_id", "left").na.fill(0).select("catalog", "pattern_name", "matches", "same", "altered", "alone")


def protein_substitution(token: Column, letters: Column) -> Column:
    """One form of a protein substitution, such as V600E, from any notation; null if a residue is none of the standard ones.

    `letters` is the length of the residue codes that the token's rule reads, null if the notation itself tells it.
    Text before the residue that stands directly before the position, such as a gene's name, is ignored.
    """
    residue = {1: "[A-Za-z]", 3: "[A-Za-z]{3}", None: "[A-Za-z]{3}|[A-Za-z]"}
    direct = lambda n: (f"(?:^p\\.|{'^' if n is None else ''})({residue[n]})(\\d+)({residue[n]}|\\*)$", 1, 2, 3)
    arrow = (r"(\d+)\s*([A-Za-z]{3}|[A-Za-z])\s*[- ]*>\s*([A-Za-z]{3}|[A-Za-z]|\*)$", 2, 1, 3)

    def read(pattern: str, *groups: int) -> Column:
        one_letter = F.create_map(*(F.lit(x) for pair in [*RESIDUES.items(), *((v, v) for v in RESIDUES.values())] for x in pair))
        old, position, new = (F.regexp_extract(token, pattern, group) for group in groups)
        return F.concat(one_letter[F.upper(old)], F.regexp_replace(position, r"^0+(?=\d)", ""), one_letter[F.upper(new)])

    return F.when(token.contains(">"), read(*arrow)).when(letters == 1, read(*direct(1))).when(letters == 3, read(*direct(3))).otherwise(read(*direct(None)))


def protein_variants(matches: DataFrame, letters: Column) -> DataFrame:
    """(variant, notations, mentions, publications) of the protein substitutions among the matches."""
    rows = matches.withColumn("variant", protein_substitution(F.col("token"), letters)).where("variant is not null")
    document = F.struct("source_path", "record_no")
    return rows.groupBy("variant").agg(F.count_distinct("token").alias("notations"), F.count(F.lit(1)).alias("mentions"), F.count_distinct(document).alias("publications"))
