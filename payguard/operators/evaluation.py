"""Classification metrics from one grouped aggregate.

All confusion-based metrics of a group come from four conditional counts computed in
a single ``groupBy().agg()`` (map-side partial aggregation, one small shuffle), never
from repeated passes per metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.functions.columns import is_missing


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 on a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f(precision: Column, recall: Column, beta2: float = 1.0) -> Column:
    return _ratio((1 + beta2) * precision * recall, F.lit(beta2) * precision + recall)


def confusion_counts(df: DataFrame, group_cols: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: n, positives, tp, fp, fn, tn (prediction compared as 1 / 0)."""
    y = F.col(label)
    p = F.col(prediction)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("positives"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, fraud-class and support-weighted metrics to a ``confusion_counts`` table."""
    tp, fp, fn, tn, n = (F.col(c) for c in ["tp", "fp", "fn", "tn", "n"])
    prec1 = _ratio(tp, tp + fp)
    rec1 = _ratio(tp, tp + fn)
    prec0 = _ratio(tn, tn + fn)
    rec0 = _ratio(tn, tn + fp)
    out = counts.withColumns(
        {
            "accuracy": _ratio(tp + tn, n),
            "fraud_precision": prec1,
            "fraud_recall": rec1,
            "precision_0": prec0,
            "recall_0": rec0,
        }
    )
    out = out.withColumns(
        {
            "fraud_f1": _f(F.col("fraud_precision"), F.col("fraud_recall")),
            "fraud_f2": _f(F.col("fraud_precision"), F.col("fraud_recall"), 4.0),
            "f1_0": _f(F.col("precision_0"), F.col("recall_0")),
        }
    )
    w1 = _ratio(tp + fn, n)
    w0 = _ratio(tn + fp, n)
    return out.withColumns(
        {
            "weighted_precision": w0 * F.col("precision_0") + w1 * F.col("fraud_precision"),
            "weighted_recall": w0 * F.col("recall_0") + w1 * F.col("fraud_recall"),
            "weighted_f1": w0 * F.col("f1_0") + w1 * F.col("fraud_f1"),
        }
    )


def confusion_matrix(df: DataFrame, group_cols: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """All four (label, prediction) cells per group, zero counts included."""
    counts = confusion_counts(df, group_cols, label, prediction)
    cells = F.array(
        *[
            F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(c).cast("long").alias("count"))
            for y, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return counts.select(*group_cols, F.inline(cells))


def threshold_predictions(score: str, threshold: float | Column, out: str = "prediction"):
    """1 when score >= threshold, else 0; null or NaN scores predict 0."""
    s = F.col(score)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(~is_missing(s) & (s >= t), F.lit(1)).otherwise(F.lit(0)).alias(out)


def class_report(counts_with_metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg' and 'weighted avg' per group."""
    m = counts_with_metrics
    n = F.col("n").cast("long")
    rows = F.array(
        F.struct(F.lit("0").alias("row"), F.col("precision_0").alias("precision"), F.col("recall_0").alias("recall"),
                 F.col("f1_0").alias("f1"), (F.col("tn") + F.col("fp")).cast("long").alias("support")),
        F.struct(F.lit("1").alias("row"), F.col("fraud_precision").alias("precision"), F.col("fraud_recall").alias("recall"),
                 F.col("fraud_f1").alias("f1"), (F.col("tp") + F.col("fn")).cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("row"), ((F.col("precision_0") + F.col("fraud_precision")) / 2).alias("precision"),
                 ((F.col("recall_0") + F.col("fraud_recall")) / 2).alias("recall"),
                 ((F.col("f1_0") + F.col("fraud_f1")) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), F.col("weighted_precision").alias("precision"),
                 F.col("weighted_recall").alias("recall"), F.col("weighted_f1").alias("f1"), n.alias("support")),
    )
    return m.select(*group_cols, F.inline(rows))


def per_class_rows(counts_with_metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per (group, class in 0 and 1) with precision, recall, f1 and support."""
    m = counts_with_metrics
    rows = F.array(
        F.struct(F.lit(0).alias("class"), F.col("precision_0").alias("precision"), F.col("recall_0").alias("recall"),
                 F.col("f1_0").alias("f1"), (F.col("tn") + F.col("fp")).cast("long").alias("support")),
        F.struct(F.lit(1).alias("class"), F.col("fraud_precision").alias("precision"), F.col("fraud_recall").alias("recall"),
                 F.col("fraud_f1").alias("f1"), (F.col("tp") + F.col("fn")).cast("long").alias("support")),
    )
    return m.select(*group_cols, F.inline(rows))
