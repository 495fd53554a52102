"""Repeatable sampling, splitting, capping and class weighting.

Every draw is a hash of the transaction id with its own salt, so results do not
depend on partitioning or input order (``randomSplit`` does), and the cap, split,
sample and folds are independent of one another.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions.columns import unit_hash
from payguard.operators.ordering import rank_cutoff
from payguard.session import checkpointed

DEFAULT_SEED = 42
DEFAULT_CAP = 292_000
SPLIT_WEIGHTS = (0.7, 0.15, 0.15)
SPLIT_NAMES = ("train", "validation", "test")


def split_column(key: str = "txn_id", weights=SPLIT_WEIGHTS, names=SPLIT_NAMES, seed: int = DEFAULT_SEED):
    """Column naming each row's split; each row lands in split i with probability weights[i]."""
    total = float(sum(weights))
    u = unit_hash(key, f"split:{seed}")
    expr = None
    acc = 0.0
    for i, (w, name) in enumerate(zip(weights, names)):
        acc += w / total
        if i == len(weights) - 1:
            expr = expr.otherwise(F.lit(name)) if expr is not None else F.lit(name)
        else:
            expr = F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name))
    return expr


def split_dataset(df: DataFrame, key: str = "txn_id", weights=SPLIT_WEIGHTS, names=SPLIT_NAMES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``split`` column: a narrow projection, no shuffle."""
    return df.withColumn("split", split_column(key, weights, names, seed))


def fold_column(key: str = "txn_id", folds: int = 3, seed: int = DEFAULT_SEED):
    """Cross-validation fold number in [0, folds), independent of the split."""
    return F.floor(unit_hash(key, f"fold:{seed}") * folds).cast("int")


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED, key: str = "txn_id") -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``."""
    return df.where(unit_hash(key, f"sample:{seed}") < F.lit(float(fraction)))


def cap_majority(
    df: DataFrame,
    cap: int = DEFAULT_CAP,
    seed: int = DEFAULT_SEED,
    key: str = "txn_id",
    label: str = "isFraud",
    majority: int = 0,
) -> DataFrame:
    """Exactly ``min(cap, n)`` majority-class rows, chosen by a salted hash of the key.

    The choice is repeatable, independent of partitioning and blind to time. When the
    class is much larger than the cap, a hash cut-off first keeps a little more than
    ``cap`` candidates with a plain filter; the exact first ``cap`` by (hash, key) are then
    picked with a distributed running count, never a single-task sort.
    """
    normals = df.where(F.col(label) == F.lit(majority)).withColumn("__u", unit_hash(key, f"cap:{seed}"))
    n = normals.count()
    if n <= cap:
        return normals.drop("__u")
    slack = 10.0 * math.sqrt(cap) + 100.0
    t = min(1.0, (cap + slack) / n)
    candidates = normals.where(F.col("__u") < F.lit(t))
    if t < 1.0 and candidates.count() < cap:
        candidates = normals
    return rank_cutoff(candidates, "__u", key, cap).drop("__u")


def modelling_population(df: DataFrame, cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED, label: str = "isFraud") -> DataFrame:
    """Every fraud row plus the capped normal rows; a null label is excluded."""
    fraud = df.where(F.col(label) == 1)
    return fraud.unionByName(cap_majority(df, cap, seed, label=label))


def class_weights(df: DataFrame, label: str = "label", weight_col: str = "classWeight") -> DataFrame:
    """Balanced weights ``n / (2 * n_c)``: each present class's rows together weigh n / 2.

    The class counts are one tiny grouped aggregate (one row per label value), joined
    back with a broadcast. They are stored at once, as a model fit reads its rows several
    times and would count them anew each time.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    counts = counts.withColumn("__n", F.sum("__nc").over(Window.partitionBy()))
    counts = checkpointed(counts.select(label, (F.col("__n") / (F.lit(2.0) * F.col("__nc"))).alias(weight_col)))
    return df.join(F.broadcast(counts), label, "left")
