"""Judge page captures by URL lists as they stood when each page was fetched.

List changes are dated: an entry is added or removed at a time. For each entry they become
intervals in which it was active, and a capture is matched with the intervals of every entry
that can apply to its URL. An entry names a host, which includes its subdomains, or a host and
the beginning of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def canonical(url: Column) -> Column:
    """Host and path of a URL or entry: no scheme, user, port, leading 'www.', query or fragment; host in lower case."""
    bare = F.regexp_replace(F.btrim(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/:]*)", 1))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), "/+$", "")
    return F.concat(F.regexp_replace(F.regexp_replace(host, r"\.+$", ""), r"^www\.", ""), path)


def names_of(url: Column) -> Column:
    """Every entry that covers a URL: its host and parent domains, and its host with each beginning of its path."""
    full = canonical(url)
    labels = F.split(F.substring_index(full, "/", 1), r"\.")
    steps = F.split(full, "/")
    up = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    down = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    return F.array_remove(F.array_union(up, down), "")


def active_intervals(changes: DataFrame) -> DataFrame:
    """(entry, category, since, until) from list changes (entry, category, active, changed_at).

    `until` is null while an entry is still active. Of changes at the same time a removal counts;
    a repeated addition changes nothing. Changes without entry or time are ignored.
    """
    rows = changes.select(canonical(F.col("entry")).alias("entry"), F.coalesce("category", F.lit("")).alias("category"), "changed_at", F.coalesce("active", F.lit(False)).alias("active"))
    rows = rows.where("entry <> '' and changed_at is not null").groupBy("entry", "category", "changed_at").agg(F.min("active").alias("active"))
    order = Window.partitionBy("entry", "category").orderBy("changed_at")
    rows = rows.withColumn("_was", F.coalesce(F.lag("active").over(order), F.lit(False))).where("active <> _was")
    return rows.withColumn("until", F.lead("changed_at").over(order)).where("active").select("entry", "category", F.col("changed_at").alias("since"), "until")


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """`captures` (url, fetched_at, others) with _blocked, and _entries: the list entries active at fetch time.

    _entries holds (entry, category, since), sorted. An addition counts from its own time on, a removal
    too. A capture without URL or time matches nothing. Repeated captures are judged alike. The URLs and
    times are matched once each, however many captures share them, and rows are joined back to the result.
    """
    wanted = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    named = wanted.select("url", "fetched_at", F.explode(names_of(F.col("url"))).alias("entry"))
    during = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = named.join(active_intervals(changes), "entry").where(during)
    hits = hits.groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set(F.struct("entry", "category", "since"))).alias("_entries"))
    return captures.join(hits, ["url", "fetched_at"], "left").select(*(captures[c] for c in captures.columns), F.col("_entries").isNotNull().alias("_blocked"), "_entries")
