"""Rule catalogs: validation on the JVM and conversion to literal regex expressions.

A catalog is a table of rules (catalog, position, pattern_name, pattern,
keyword, exclude). Every rule is checked with the JVM's own regex compiler
through `try_reflect`, so the dialect that validates a rule is the one that
runs it. Valid rules of the wanted catalogs are then read to the driver: a
catalog is configuration, a few hundred rows at most, and turning each rule
into a literal pattern lets Spark compile every regex once per task instead of
once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RULE_COLUMNS = ["catalog", "position", "pattern_name", "pattern", "keyword", "exclude"]


@dataclass(frozen=True)
class Rule:
    """One named regular expression with its optional keyword gate and exclusion."""

    catalog: str
    position: int
    name: str
    pattern: str
    keyword: str | None = None
    exclude: str | None = None


def _compiles(col: str):
    return F.expr(f"try_reflect('java.util.regex.Pattern', 'compile', {col})").isNotNull()


def _matches_empty(col: str):
    return F.expr(f"try_reflect('java.util.regex.Pattern', 'matches', {col}, '')") == F.lit("true")


def validate_rules(catalog: DataFrame) -> DataFrame:
    """One row per distinct catalog row with status 'ok' or 'rejected' and the first failing check.

    Checks, in order: the pattern compiles, the keyword and the exclusion
    compile when set, the pattern cannot match the empty string, and no rule of
    the same catalog at a lower position has exactly the same name.
    """
    # Rows equal in (catalog, position) are copies: keep one.
    rules = catalog.select(*RULE_COLUMNS).distinct()
    first_pos = F.min("position").over(Window.partitionBy("catalog", "pattern_name"))
    reason = (
        F.when(~_compiles("pattern"), F.lit("bad_pattern"))
        .when(F.col("keyword").isNotNull() & ~_compiles("keyword"), F.lit("bad_keyword"))
        .when(F.col("exclude").isNotNull() & ~_compiles("exclude"), F.lit("bad_exclude"))
        .when(_matches_empty("pattern"), F.lit("empty_match"))
        .when(F.col("position") > first_pos, F.lit("duplicate_name"))
    )
    return rules.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
    )


def validation_report(catalog: DataFrame) -> DataFrame:
    """The validation result in report form: catalog, position, pattern_name, status, reason."""
    return validate_rules(catalog).select(
        "catalog", F.col("position").cast("int").alias("position"), "pattern_name", "status", "reason"
    )


def rejected_rules(catalog: DataFrame) -> DataFrame:
    """Catalog rows that must not run, unchanged, for the quarantine table."""
    return validate_rules(catalog).where(F.col("status") == "rejected").select(*RULE_COLUMNS)


def load_rules(
    catalog: DataFrame,
    catalogs: list[str],
    positions: tuple[int, int] | None = None,
    names: list[str] | None = None,
) -> list[Rule]:
    """Valid rules of the given catalogs, in catalog order then position order.

    `positions` keeps an inclusive range of positions; `names` keeps only the
    named rules. Rejected rules are never returned.
    """
    ok = validate_rules(catalog.where(F.col("catalog").isin(catalogs))).where(F.col("status") == "ok")
    if positions is not None:
        ok = ok.where(F.col("position").between(positions[0], positions[1]))
    if names is not None:
        ok = ok.where(F.col("pattern_name").isin(names))
    rows = ok.select(*RULE_COLUMNS).collect()
    order = {c: i for i, c in enumerate(catalogs)}
    rows.sort(key=lambda r: (order[r["catalog"]], r["position"]))
    return [
        Rule(r["catalog"], int(r["position"]), r["pattern_name"], r["pattern"], r["keyword"], r["exclude"])
        for r in rows
    ]


def rules_frame(spark, rules: list[Rule]) -> DataFrame:
    """The given rules as a small DataFrame (catalog, position, pattern_name, rule_id)."""
    data = [(r.catalog, r.position, r.name, i) for i, r in enumerate(rules)]
    return spark.createDataFrame(data, "catalog string, position int, pattern_name string, rule_id int")
