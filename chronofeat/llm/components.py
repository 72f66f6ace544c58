"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.store import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest id among the node and its neighbours.

    The minimum is a partial aggregate joined back, so that a node with very many neighbours is
    spread over tasks instead of being gathered in one.
    """
    near = edges if not larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # a: the node, b: a neighbour; in small steps a > b always holds.
    least = near.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a"), F.least("a", "low").alias("low"))
    linked = near.join(least, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``id`` and ``root`` for every id that an edge names; the root is the smallest id reachable.

    Edges with a null end or equal ends are ignored; repeated edges change nothing. Each step is
    written to the shared folder; the number of steps grows with the logarithm of the longest path.
    """
    edges = written(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .where(f"{a} is not null and {b} is not null and a <> b").distinct(), "edges")
    state = None
    while True:
        tally = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003),
                          F.sum(F.xxhash64("b", "a") % 998_244_353)).first()
        if tally == state or not tally[0]:
            break
        state = tally
        edges = written(_star(_star(edges, larger=True), larger=False), "edges")
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return members.union(roots)
