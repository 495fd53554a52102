"""Exact ROC and precision-recall curves and their areas, per group.

Equal scores form one curve point. Points are counted per (group, score) with a
grouped aggregate, and the cumulative counts at each threshold come from
``ordering.running_totals`` (score ranges, never a whole group in one task). Every
area is then a plain grouped sum over points, because the previous point of a curve
is always ``(tp - pos, fp - neg)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions.columns import is_missing
from payguard.operators.ordering import DEFAULT_BUCKETS, quantile_splits, running_totals

F1_EPSILON = 1e-12
DEFAULT_THRESHOLD = 0.5


def usable_scores(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows with a usable score (not null, not NaN)."""
    return df.where(~is_missing(score))


def curve_points(
    df: DataFrame, group_cols: list[str], label: str = "label", score: str = "score", buckets: int | None = DEFAULT_BUCKETS
) -> DataFrame:
    """One row per (group, distinct score): threshold, pos, neg, tp, fp, P, N.

    tp / fp count rows with score >= threshold labelled 1 / 0; P / N are the group totals.
    """
    usable = usable_scores(df, label, score).select(*group_cols, F.col(score).cast("double").alias("threshold"), F.col(label).alias("__y"))
    pts = usable.groupBy(*group_cols, "threshold").agg(
        F.count_if(F.col("__y") == 1).alias("pos"), F.count_if(F.col("__y") == 0).alias("neg")
    )
    splits = quantile_splits(usable, "threshold", buckets)
    ranked = running_totals(pts, group_cols, "threshold", ["pos", "neg"], descending=True, splits=splits)
    return ranked.select(
        *group_cols,
        "threshold",
        "pos",
        "neg",
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        F.col("total_pos").cast("long").alias("P"),
        F.col("total_neg").cast("long").alias("N"),
    )


def _precision(tp: Column, fp: Column) -> Column:
    return F.try_divide(tp.cast("double"), (tp + fp).cast("double"))


def roc_curve(points: DataFrame, group_cols: list[str]) -> DataFrame:
    return points.select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
    )


def pr_curve(points: DataFrame, group_cols: list[str]) -> DataFrame:
    return points.select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        _precision(F.col("tp"), F.col("fp")).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def curve_areas(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """auroc, aupr (start at the first precision), pr_auc (start at precision 1) and
    average_precision per group, in one grouped sum over curve points."""
    tp, fp, pos, neg, P, N = (F.col(c) for c in ["tp", "fp", "pos", "neg", "P", "N"])
    prec = _precision(tp, fp)
    prev_tp, prev_fp = tp - pos, fp - neg
    prev_prec = _precision(prev_tp, prev_fp)
    d_recall = pos / P
    roc_term = neg.cast("double") * (2 * tp - pos).cast("double")
    trap_first = d_recall * (prec + F.coalesce(prev_prec, prec)) / 2
    trap_one = d_recall * (prec + F.coalesce(prev_prec, F.lit(1.0))) / 2
    agg = points.groupBy(*group_cols).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(roc_term).alias("__roc"),
        F.sum(F.when(pos > 0, trap_first).otherwise(0.0)).alias("__aupr"),
        F.sum(F.when(pos > 0, trap_one).otherwise(0.0)).alias("__prauc"),
        F.sum(F.when(pos > 0, d_recall * prec).otherwise(0.0)).alias("__ap"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *group_cols,
        F.col("P").cast("long").alias("positives"),
        F.col("N").cast("long").alias("negatives"),
        F.when(both, F.col("__roc") / (F.lit(2.0) * F.col("P") * F.col("N"))).alias("auroc"),
        F.when(both, F.col("__aupr")).alias("aupr"),
        F.when(both, F.col("__prauc")).alias("pr_auc"),
        F.when(F.col("P") > 0, F.col("__ap")).alias("average_precision"),
    )


def best_threshold(points: DataFrame, groups: DataFrame, group_cols: list[str]) -> DataFrame:
    """The point maximising f1 = 2PR / (P + R + 1e-12) per group, ties to the lowest threshold.

    ``groups`` lists every group (so a group without usable points still gets a row with
    threshold 0.5, f1 0 and null precision and recall).
    """
    pr = pr_curve(points, group_cols).withColumn(
        "f1", F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON))
    ).where(F.col("f1").isNotNull())
    best = pr.groupBy(*group_cols).agg(
        F.max_by(
            F.struct("threshold", "precision", "recall", "f1"),
            F.struct(F.col("f1"), -F.col("threshold")),
        ).alias("__b")
    )
    joined = groups.join(best, [groups[c].eqNullSafe(best[c]) for c in group_cols], "left").select(
        *[groups[c] for c in group_cols], "__b"
    )
    return joined.select(
        *group_cols,
        F.coalesce(F.col("__b.threshold"), F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.col("__b.precision").alias("precision"),
        F.col("__b.recall").alias("recall"),
        F.coalesce(F.col("__b.f1"), F.lit(0.0)).alias("f1"),
    )


# Size of the score sketches: ranks err by less than 0.05 % of a class, and not at all below this many rows.
SKETCH_K = 16_000
# Scores, evenly spaced in rank, that stand for a class in the estimate.
SKETCH_POINTS = 4_000


def approx_auroc(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact row counts and an estimate of the area under the ROC curve per group, from one pass over the scores.

    Each class keeps a mergeable quantile sketch of its scores, so only sketches are shuffled. Evenly
    spaced quantiles of both classes then take the place of all scores, and the area is the share of
    pairs in which the positive scores higher, ties counting half. The estimate errs by about 0.001 at most
    and is null when a class is missing.
    """
    classes = {"pos": 1, "neg": 0}
    sums = usable_scores(df, label, score).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(label) == y).alias(f"n_{name}") for name, y in classes.items()],
        *[F.kll_sketch_agg_double(F.when(F.col(label) == y, F.col(score).cast("double")), SKETCH_K).alias(name) for name, y in classes.items()],
    )
    ranks = F.lit([(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)])
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    groups = sums.select(*group_cols, "n", F.col("n_pos").alias("positives"), F.col("n_neg").alias("negatives"),
                         *[F.when(both, F.kll_sketch_get_quantile_double(name, ranks)).alias(name) for name in classes])
    points = None
    for name in classes:
        some = groups.select(*group_cols, "n", "positives", "negatives", F.explode_outer(name).alias("s"), *[F.lit(int(name == c)).alias(c) for c in classes])
        points = some if points is None else points.union(some)
    # A group has as many points as two sketches give, however many rows it has.
    points = points.groupBy(*group_cols, "n", "positives", "negatives", "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    above = F.coalesce(F.sum("pos").over(Window.partitionBy(*group_cols).orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.sum(F.when(F.col("s").isNotNull(), F.col("neg") * (F.col("above") + F.col("pos") / 2)))
    return points.withColumn("above", above).groupBy(*group_cols, "n", "positives", "negatives").agg((won / SKETCH_POINTS**2).alias("auroc"))
