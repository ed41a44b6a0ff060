"""Connected components of tokens that are mentioned in the same segment.

The graph is never built from all pairs inside a segment: each segment links
its tokens to its smallest token (a star), which connects exactly the same
tokens with as many edges as the segment has tokens. Components are then found
by turning the graph into stars: every round links a node's neighbours to the
smallest of them, which about halves the distances in the graph. Each round is
checkpointed to the session's checkpoint folder, so a lost executor recomputes
one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idharvest.session import shared_dir

SEGMENT = ["source_path", "_rec", "segment_no"]


def star_edges(matches: DataFrame) -> DataFrame:
    """Undirected edges (a, b) linking every token of a segment to the segment's smallest token."""
    seg_tok = (
        matches.select(
            "source_path", F.coalesce(F.col("record_no"), F.lit(-1)).alias("_rec"), "segment_no", "token"
        ).distinct()
    )
    hubs = seg_tok.groupBy(*SEGMENT).agg(F.min("token").alias("hub"))
    one_way = (
        seg_tok.join(hubs, SEGMENT)
        .where(F.col("token") != F.col("hub"))
        .select(F.col("token").alias("a"), F.col("hub").alias("b"))
    )
    return one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("root"))


def connected_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b): the smallest node that it is connected with.

    A root is listed with itself. Edges with a null end and loops are ignored.
    A round first links the larger neighbours of each node to its smallest
    neighbour, then the smaller ones. It ends when every node has one edge left,
    to its root, after a number of rounds that grows with the logarithm of the
    longest path.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        roots = _smallest_neighbour(both).select("a", F.least("a", "root").alias("root"))
        larger = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = _smallest_neighbour(larger)
        smaller = larger.join(roots, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = smaller.union(roots).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every token of `nodes` with the smallest token that the edges (a, b) connect it with, and the component size."""
    roots = connected_roots(edges).withColumnRenamed("node", "token")
    labels = (
        nodes.select("token").distinct().join(roots, "token", "left").select("token", F.coalesce("root", "token").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("token", "component", "size")


def comention_components(matches: DataFrame) -> DataFrame:
    """Components of the co-mention graph of the tokens in `matches`."""
    nodes = matches.select("token").distinct()
    return connected_components(nodes, star_edges(matches))
