"""From pairwise links to groups, and from candidate groups to bounded comparison tasks.

Similarity joins here work in three steps: cheap keys put likely partners into buckets,
buckets are chained into candidate groups, and every pair inside a candidate group is then
compared exactly, in tasks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_links(members: DataFrame, node: str, keys: str) -> DataFrame:
    """Link every node to the smallest node that shares one of its bucket keys.

    ``keys`` is an array column. Bucket minima are aggregated before the shuffle, so a bucket
    that holds a third of all rows costs one row per task, and no pair list is ever built.
    """
    pairs = members.select(F.col(node).alias("__n"), F.explode(keys).alias("__k"))
    centres = pairs.groupBy("__k").agg(F.min("__n").alias("__c"), F.count(F.lit(1)).alias("__m")).where("__m > 1")
    return pairs.join(centres, "__k").where("__n <> __c").select(F.col("__n").alias("a"), F.col("__c").alias("b")).distinct()


def comparison_blocks(groups: DataFrame, block_size: int) -> DataFrame:
    """Deal the members of each group into tasks that together compare every pair once.

    ``groups`` has (node, component). A group larger than ``block_size`` is cut into parts by a
    hash of the node, and each pair of parts becomes a task: its rows have the same ``component``
    and ``block``; ``side`` is 0 or 1 for the two parts, and 2 where a part meets itself.
    """
    parts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("__p"))
    part = F.pmod(F.xxhash64("node"), F.col("__p")).cast("int")
    return (
        groups.join(parts, "component")
        .withColumn("__i", part)
        .withColumn("__j", F.explode(F.sequence(F.lit(0), F.col("__p") - 1)))
        .select(
            "node",
            "component",
            (F.least("__i", "__j").cast("long") * F.col("__p") + F.greatest("__i", "__j")).alias("block"),
            F.when(F.col("__i") == F.col("__j"), 2).when(F.col("__i") < F.col("__j"), 0).otherwise(1).alias("side"),
        )
    )


class Labels:
    """Component labels of the members of one comparison task, merged as links are found."""

    def __init__(self, np, n: int):
        self.of = np.arange(n)

    def merge(self, x: int, others) -> None:
        """Put member ``x`` and the members ``others`` under one label."""
        labels = {int(self.of[y]) for y in others} | {int(self.of[x])}
        low = min(labels)
        for old in labels - {low}:
            self.of[self.of == old] = low
