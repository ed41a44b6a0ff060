"""Rule matching over segments: tokens, code-point offsets, keyword gate and exclusion.

Design
------
* Every rule becomes literal Spark expressions, so each regex is compiled once
  per task and the whole catalog runs in one projection over one scan.
* `regexp_extract_all(segment, p, 0)` yields the tokens (leftmost,
  non-overlapping, as the JVM finds them) and `split(segment, p, -1)` the text
  between them; a fold over both gives each token's one-based start in code
  points. The split runs only for segments where the rule matched.
* A cheap `contains` pre-filter, derived from literals the pattern requires,
  skips the regex on segments that cannot match.
* The keyword gate is decided inside the row when a document row holds the
  whole gate scope (an article file, a text-table row, one abstract), and by a
  partially aggregated presence table and a semi-join when the scope spans
  many rows (an archive of abstracts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idharvest.functions.literals import literal_guard
from idharvest.operators.rules import Rule
from idharvest.session import broadcast_if_small, BROADCAST_MAX_ROWS

POSITION_TYPE = "array<struct<token:string,column_no:int>>"
HIT_TYPE = (
    "array<struct<rule_id:int,token:string,column_no:int,token_length:int,"
    "keyword_in_segment:boolean,excluded:boolean>>"
)

MATCH_FIELDS = ["rule_id", "token", "column_no", "token_length", "keyword_in_segment", "excluded"]


def token_positions(tokens: Column, gaps: Column) -> Column:
    """Pair every token with its one-based start, from the tokens and the text between them.

    Token i starts after gaps 0..i and tokens 0..i-1; lengths are counted in
    code points, as Spark's `length` does.
    """
    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(tokens)),
        tokens,
        lambda g, t: F.struct(F.length(g).alias("g"), t.alias("t")),
    )
    init = F.struct(F.lit(1).alias("pos"), F.array().cast(POSITION_TYPE).alias("out"))

    def step(acc, x):
        start = acc["pos"] + x["g"]
        return F.struct(
            (start + F.length(x["t"])).alias("pos"),
            F.array_append(acc["out"], F.struct(x["t"].alias("token"), start.alias("column_no"))).alias("out"),
        )

    return F.aggregate(pairs, init, step, lambda acc: acc["out"])


def find_tokens(segment: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match of `pattern` with its start: array<struct<token, column_no>>."""
    tokens = F.regexp_extract_all(segment, F.lit(pattern), 0)
    return token_positions(tokens, F.split(segment, pattern, -1))


def _matcher(pattern: str):
    """A one-argument lambda testing a string column against `pattern`."""
    return lambda s: s.rlike(pattern)


def keyword_rule_ids(segments: Column, rules: list[Rule]) -> Column:
    """Ids (list positions) of the keyword rules whose keyword matches in some element of `segments`."""
    items = [
        F.when(F.exists(segments, _matcher(r.keyword)), F.lit(i)) for i, r in enumerate(rules) if r.keyword is not None
    ]
    if not items:
        return F.array().cast("array<int>")
    return F.array_compact(F.array(*items))


def _hit_builder(rule_id: int, rule: Rule, seg: Column):
    """A one-argument lambda turning a (token, column_no) struct into a full hit struct."""
    kw_in_seg = seg.rlike(rule.keyword) if rule.keyword is not None else F.lit(True)

    def to_hit(h):
        excluded = h["token"].rlike(rule.exclude) if rule.exclude is not None else F.lit(False)
        return F.struct(
            F.lit(rule_id).alias("rule_id"),
            h["token"].alias("token"),
            h["column_no"].alias("column_no"),
            F.length(h["token"]).alias("token_length"),
            kw_in_seg.alias("keyword_in_segment"),
            excluded.alias("excluded"),
        )

    return to_hit


def explode_segments(docs: DataFrame, segments_col: str = "segments", markers_col: str | None = None) -> DataFrame:
    """One row per non-empty segment, numbered from 1; empty pieces keep their number but give no row.

    The outer variant of posexplode is used because the inner one makes the
    optimizer add a `size(array) > 0` filter that computes the array twice.

    With `markers_col` (an array<int> column of rule ids), every document also
    gets one marker row per id, with a null segment and the id in `_marker`;
    `find_matches(..., marker_col="_marker")` passes these rows through, so
    that one pass yields both the matches and per-document facts about them.
    """
    cols = [c for c in docs.columns if c not in (segments_col, markers_col)]
    if markers_col is None:
        return (
            docs.select(*cols, F.posexplode_outer(segments_col).alias("_pos", "segment"))
            .where(F.col("segment") != "")
            .select(*cols, (F.col("_pos") + 1).alias("segment_no"), "segment")
        )
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    marks = F.transform(
        F.col(markers_col), lambda k: F.struct(k.alias("_marker"), null_int.alias("segment_no"), null_str.alias("segment"))
    )
    pieces = F.filter(
        F.transform(
            F.col(segments_col),
            lambda seg, i: F.struct(null_int.alias("_marker"), (i + 1).alias("segment_no"), seg.alias("segment")),
        ),
        lambda x: x["segment"] != "",
    )
    return (
        docs.select(*cols, F.inline_outer(F.concat(marks, pieces)))
        .where(F.col("_marker").isNotNull() | F.col("segment").isNotNull())
    )


def find_matches(
    segments: DataFrame,
    rules: list[Rule],
    *,
    gate_col: str | None = None,
    keep_excluded: bool = False,
    segment_col: str = "segment",
    marker_col: str | None = None,
) -> DataFrame:
    """One row per match of any rule in any segment.

    `gate_col`, when given, is an array<int> column of the keyword rules whose
    keyword occurs in the row's gate scope; matches of other keyword rules are
    dropped. Without it matches are returned ungated. Excluded tokens are
    dropped unless `keep_excluded`.

    Adds rule_id, token, column_no, token_length, keyword_in_segment, excluded,
    pattern_name and catalog to the segment row's columns. With `marker_col`,
    marker rows (see `explode_segments`) come out as rows with a null token
    and the marker's rule id.
    """
    seg = F.col(segment_col)
    base_cols = segments.columns
    staged = []
    for i, r in enumerate(rules):
        tokens = F.regexp_extract_all(seg, F.lit(r.pattern), 0)
        guard = literal_guard(seg, r.pattern)
        if guard is not None:
            tokens = F.when(guard, tokens)
        staged.append(tokens.alias(f"_t{i}"))
    # Tokens are projected first so that the split below reuses them and runs
    # only where a rule matched.
    step1 = segments.select(*base_cols, *staged)
    hits = []
    for i, r in enumerate(rules):
        t = F.col(f"_t{i}")
        positions = token_positions(t, F.split(seg, r.pattern, -1))
        to_hit = _hit_builder(i, r, seg)
        cond = F.size(t) > 0
        if gate_col is not None and r.keyword is not None:
            cond = cond & F.array_contains(F.col(gate_col), i)
        hits.append(F.coalesce(F.when(cond, F.transform(positions, to_hit)), F.array().cast(HIT_TYPE)))
    if marker_col is not None:
        marker = F.struct(
            F.col(marker_col).alias("rule_id"),
            F.lit(None).cast("string").alias("token"),
            F.lit(None).cast("int").alias("column_no"),
            F.lit(None).cast("int").alias("token_length"),
            F.lit(None).cast("boolean").alias("keyword_in_segment"),
            F.lit(False).alias("excluded"),
        )
        hits.append(F.coalesce(F.when(F.col(marker_col).isNotNull(), F.array(marker)), F.array().cast(HIT_TYPE)))
    all_hits = F.flatten(F.array(*hits)) if hits else F.array().cast(HIT_TYPE)
    # The hits are built in a projection of their own (generated code, the
    # higher-order functions evaluated only where a rule matched), so that the
    # generator below reads a plain column. The outer generator keeps the
    # optimizer from inferring a `size(_hits) > 0` filter, which it would push
    # below both projections and so run every regex twice; the null row it
    # emits for a segment without hits is dropped right after.
    out = (
        step1.select(*base_cols, all_hits.alias("_hits"))
        .select(*base_cols, F.inline_outer("_hits"))
        .where(F.col("rule_id").isNotNull())
    )
    if not keep_excluded:
        out = out.where(~F.col("excluded"))
    names = F.array(*[F.lit(r.name) for r in rules])
    catalogs = F.array(*[F.lit(r.catalog) for r in rules])
    return out.withColumn("pattern_name", F.element_at(names, F.col("rule_id") + 1)).withColumn(
        "catalog", F.element_at(catalogs, F.col("rule_id") + 1)
    )


def gate_by_scope(
    matches: DataFrame,
    presence: DataFrame,
    scope_cols: list[str],
    rules: list[Rule],
    presence_bound: int | None = None,
) -> DataFrame:
    """Keep matches of keyword rules only where their keyword occurs in the same scope.

    `presence` holds the (scope, rule_id) pairs where the keyword occurs.
    `presence_bound`, a proven bound on its rows, lets a small presence table
    be broadcast; otherwise adaptive execution chooses the join.
    """
    kw_ids = [i for i, r in enumerate(rules) if r.keyword is not None]
    if not kw_ids:
        return matches
    rid = F.col("rule_id")
    if presence_bound is not None:
        presence = broadcast_if_small(presence, BROADCAST_MAX_ROWS, bound=presence_bound)
    gated = matches.where(rid.isin(kw_ids)).join(presence, [*scope_cols, "rule_id"], "left_semi")
    return matches.where(~rid.isin(kw_ids)).unionByName(gated)
