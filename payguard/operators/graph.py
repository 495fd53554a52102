"""Connected components of a table of links, of any size and shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.session import checkpointed

MAX_PASSES = 100
# A node's links are spread over up to this many join keys.
PARTS = 16


def _part(c: str) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(PARTS)).cast("int")


def _with_lowest(edges: DataFrame, own: bool) -> DataFrame:
    """Each edge (u, v) with ``m``, the lowest neighbour of ``u``, or ``u`` itself if that is lower and ``own``.

    Minima are aggregated before the shuffle. They are joined back on the node and a part of its
    neighbours, so that the links of a node with very many spread over tasks.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("m"), F.bit_or(F.call_function("shiftleft", F.lit(1), _part("v"))).alias("parts"))
    held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.call_function("getbit", F.col("parts"), i) == 1)
    low = low.select(F.col("u").alias("w"), (F.least("u", "m") if own else F.col("m")).alias("m"), F.explode(held).alias("part"))
    return edges.join(low, (edges.u == low.w) & (_part("v") == low.part)).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the lowest node it can reach.

    Two star contractions alternate until nothing moves: neighbours higher than a node move to the node's
    lowest neighbour, then lower ones do. Passes grow with the logarithm of the longest path. Links of
    a node to itself don't count; a node without others has no row.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    for _ in range(MAX_PASSES):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_lowest(both, own=True).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_lowest(large, own=False)
        moved = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(moved.union(small.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"components did not settle in {MAX_PASSES} passes")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
