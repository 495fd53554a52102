"""What each feature adds to a forest's score, read off the path through every tree.

Each node knows which share of its training weight was fraud. Going down a tree, every change of that
share is credited to the feature that the parent splits on. Summed over a path, the credits lead from
the root's share to the leaf's, which is the tree's vote; so a forest's probability is the mean root
share plus the mean credits. The credits depend on the leaf alone: they are worked out once per leaf,
and explaining a row means looking up its leaves.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.schema import FEATURE_COLUMNS
from payguard.session import join_path

_NODES = "treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int, split: struct<featureIndex: int>>"


def leaf_credits(spark, model_path: str) -> tuple[DataFrame, float]:
    """(tree, leaf, credits) of a saved forest pipeline, and the mean fraud share of its roots.

    Leaves are numbered from the left, as MLlib does. The driver reads the model only: a few
    thousand nodes, however large the training data was.
    """
    trees: dict[int, dict] = {}
    for r in spark.read.schema(_NODES).parquet(join_path(model_path, "stages", "*RandomForestClassifier*", "data")).collect():
        trees.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData
    share = lambda node: node.impurityStats[1] / sum(node.impurityStats)
    rows = []
    for tree, nodes in trees.items():
        leaf, ahead = 0, [(0, [0.0] * len(FEATURE_COLUMNS))]
        while ahead:
            number, credits = ahead.pop()
            node = nodes[number]
            if node.leftChild < 0:
                rows.append((tree, leaf, credits))
                leaf += 1
                continue
            for child in (node.rightChild, node.leftChild):
                own = credits.copy()
                own[node.split.featureIndex] += share(nodes[child]) - share(node)
                ahead.append((child, own))
    base = sum(share(nodes[0]) for nodes in trees.values()) / len(trees)
    return spark.createDataFrame(rows, "tree int, leaf int, credits array<double>"), base


def contributions(model: PipelineModel, model_path: str, rows: DataFrame, key: str = "txn_id") -> DataFrame:
    """(key, feature, value, contribution, rank, base): one row per row and feature, largest contribution first.

    ``rows`` are feature rows without missing values. Equal contributions are ranked in feature order.
    """
    credits, base = leaf_credits(rows.sparkSession, model_path)
    assembler, forest = model.stages[0], model.stages[-1].copy()
    placed = forest.setLeafCol("leaves").transform(assembler.transform(rows))
    leaves = vector_to_array("leaves").cast("array<int>")
    n_trees = forest.getNumTrees
    paths = placed.select(key, *FEATURE_COLUMNS, F.posexplode(leaves).alias("tree", "leaf"))
    # A row per leaf of the model, so it may be broadcast.
    sums = paths.join(F.broadcast(credits), ["tree", "leaf"]).groupBy(key, *FEATURE_COLUMNS).agg(
        *[(F.sum(F.col("credits")[i]) / n_trees).alias(f"credit_{i}") for i in range(len(FEATURE_COLUMNS))]
    )
    features = F.array_sort(F.array(*[
        F.struct((-F.col(f"credit_{i}")).alias("less"), F.lit(i).alias("place"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(FEATURE_COLUMNS)
    ]))
    ranked = sums.select(key, F.posexplode(features).alias("rank", "f"))
    return ranked.select(
        key, "f.feature", "f.value", (F.lit(0.0) - F.col("f.less")).alias("contribution"), (F.col("rank") + 1).alias("rank"), F.lit(base).alias("base")
    )
