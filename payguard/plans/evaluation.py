"""Model-quality reports over stored predictions, per model and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.functions.columns import fraud_probability
from payguard.operators import curves
from payguard.operators import evaluation as ev
from payguard.session import checkpointed, work_dir
from payguard.sources import files
from payguard.sources.tables import read_predictions

GROUP = ["model", "split"]


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions as (model, split, txn_id, label, prediction, score, typeIndex)."""
    p = read_predictions(spark, data_dir)
    return p.select(
        "model", "split", "txn_id", "typeIndex",
        F.col("actual_isFraud").alias("label"),
        F.col("predicted_isFraud").alias("prediction"),
        fraud_probability("probability").alias("score"),
    )


# SQL prelude shared by the reports below.
SCORED_SQL = (
    "SELECT model, split, txn_id, typeIndex, actual_isFraud AS label, predicted_isFraud AS prediction, "
    "probability[2] AS score FROM predictions"
)

_COUNTS_SQL = """
SELECT {g}, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
FROM {src} GROUP BY {g}
"""


def _z(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END"


def _metrics_sql(counts: str) -> str:
    """SQL adding the same metric columns as ``evaluation.with_metrics``."""
    return f"""
    (SELECT *, {_z('2 * fraud_precision * fraud_recall', 'fraud_precision + fraud_recall')} AS fraud_f1,
               {_z('5 * fraud_precision * fraud_recall', '4 * fraud_precision + fraud_recall')} AS fraud_f2,
               {_z('2 * precision_0 * recall_0', 'precision_0 + recall_0')} AS f1_0
     FROM (SELECT *, {_z('tp + tn', 'n')} AS accuracy, {_z('tp', 'tp + fp')} AS fraud_precision,
                     {_z('tp', 'tp + fn')} AS fraud_recall, {_z('tn', 'tn + fn')} AS precision_0,
                     {_z('tn', 'tn + fp')} AS recall_0, {_z('tn + fp', 'n')} AS w0, {_z('tp + fn', 'n')} AS w1
           FROM ({counts})))
    """


def _weighted_sql(m: str) -> str:
    return f"""(SELECT *, w0 * precision_0 + w1 * fraud_precision AS weighted_precision,
                        w0 * recall_0 + w1 * fraud_recall AS weighted_recall,
                        w0 * f1_0 + w1 * fraud_f1 AS weighted_f1 FROM {m})"""


_PRED_COUNTS = _COUNTS_SQL.format(g="model, split", src=f"({SCORED_SQL})")
_PRED_METRICS = _weighted_sql(_metrics_sql(_PRED_COUNTS))


def _metrics(spark: SparkSession, data_dir: str, group=GROUP) -> DataFrame:
    return ev.with_metrics(ev.confusion_counts(scored_predictions(spark, data_dir), group))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted class counts, all four cells, per model and split."""
    return ev.confusion_matrix(scored_predictions(spark, data_dir), GROUP)


CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_PRED_COUNTS})
SELECT model, split, 0 AS label, 0 AS prediction, tn AS count FROM c UNION ALL
SELECT model, split, 0, 1, fp FROM c UNION ALL
SELECT model, split, 1, 0, fn FROM c UNION ALL
SELECT model, split, 1, 1, tp FROM c
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per model and split."""
    return _metrics(spark, data_dir).select(*GROUP, F.col("n").cast("long"), "accuracy")


ACCURACY_SQL = f"SELECT model, split, n, accuracy FROM {_PRED_METRICS}"


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 over both classes."""
    return _metrics(spark, data_dir).select(*GROUP, "weighted_precision", "weighted_recall", "weighted_f1")


WEIGHTED_METRICS_SQL = f"SELECT model, split, weighted_precision, weighted_recall, weighted_f1 FROM {_PRED_METRICS}"


def fraud_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-class precision, recall and F1 with their counts."""
    return _metrics(spark, data_dir).select(
        *GROUP, F.col("tp").cast("long"), F.col("fp").cast("long"), F.col("fn").cast("long"),
        F.col("fraud_precision").alias("precision"), F.col("fraud_recall").alias("recall"), F.col("fraud_f1").alias("f1"),
    )


FRAUD_METRICS_SQL = (
    f"SELECT model, split, tp, fp, fn, fraud_precision AS precision, fraud_recall AS recall, fraud_f1 AS f1 FROM {_PRED_METRICS}"
)


def fraud_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall-leaning F2 of the fraud class."""
    return _metrics(spark, data_dir).select(*GROUP, F.col("fraud_f2").alias("f2"))


FRAUD_F2_SQL = f"SELECT model, split, fraud_f2 AS f2 FROM {_PRED_METRICS}"


def threshold_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Classification report when predicting fraud at score >= threshold."""
    p = scored_predictions(spark, data_dir).select(*GROUP, "label", ev.threshold_predictions("score", threshold))
    m = ev.with_metrics(ev.confusion_counts(p, GROUP))
    return ev.class_report(m, GROUP)


_THRESH_SRC = (
    f"(SELECT model, split, label, CASE WHEN score IS NOT NULL AND NOT isnan(score) AND score >= 0.5 "
    f"THEN 1 ELSE 0 END AS prediction FROM ({SCORED_SQL}))"
)
_THRESH_METRICS = _weighted_sql(_metrics_sql(_COUNTS_SQL.format(g="model, split", src=_THRESH_SRC)))

THRESHOLD_REPORT_SQL = f"""
WITH m AS (SELECT * FROM {_THRESH_METRICS})
SELECT model, split, '0' AS row, precision_0 AS precision, recall_0 AS recall, f1_0 AS f1, tn + fp AS support FROM m UNION ALL
SELECT model, split, '1', fraud_precision, fraud_recall, fraud_f1, tp + fn FROM m UNION ALL
SELECT model, split, 'accuracy', NULL, NULL, accuracy, n FROM m UNION ALL
SELECT model, split, 'macro avg', (precision_0 + fraud_precision) / 2, (recall_0 + fraud_recall) / 2, (f1_0 + fraud_f1) / 2, n FROM m UNION ALL
SELECT model, split, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, n FROM m
"""


def _points(spark: SparkSession, data_dir: str, group=GROUP) -> DataFrame:
    return curves.curve_points(scored_predictions(spark, data_dir), group)


# SQL: exact curve points per (model, split).
CURVE_POINTS_SQL = f"""
WITH s AS ({SCORED_SQL}),
pts AS (SELECT model, split, score AS threshold,
               count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM s WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY model, split, score)
SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER g AS P, sum(neg) OVER g AS N
FROM pts
WINDOW w AS (PARTITION BY model, split ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING),
       g AS (PARTITION BY model, split)
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve: one point per distinct score."""
    return curves.roc_curve(_points(spark, data_dir), GROUP)


ROC_CURVE_SQL = f"""
WITH c AS ({CURVE_POINTS_SQL})
SELECT model, split, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr FROM c
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve: one point per distinct score."""
    return curves.pr_curve(_points(spark, data_dir), GROUP)


PR_CURVE_SQL = f"""
WITH c AS ({CURVE_POINTS_SQL})
SELECT model, split, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM c
"""

_AREAS_SQL = f"""
WITH c AS ({CURVE_POINTS_SQL}),
t AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS prec,
                CASE WHEN tp - pos + fp - neg > 0 THEN (tp - pos) / (tp - pos + fp - neg) END AS prev_prec FROM c),
a AS (SELECT model, split, first(P) AS P, first(N) AS N,
             sum(neg * (2 * tp - pos)) AS roc,
             sum(CASE WHEN pos > 0 THEN pos / P * (prec + coalesce(prev_prec, prec)) / 2 ELSE 0 END) AS aupr,
             sum(CASE WHEN pos > 0 THEN pos / P * (prec + coalesce(prev_prec, 1.0)) / 2 ELSE 0 END) AS pr_auc,
             sum(CASE WHEN pos > 0 THEN pos / P * prec ELSE 0 END) AS ap
      FROM t GROUP BY model, split)
SELECT model, split, P, N,
       CASE WHEN P > 0 AND N > 0 THEN roc / (2.0 * P * N) END AS auroc,
       CASE WHEN P > 0 AND N > 0 THEN aupr END AS aupr,
       CASE WHEN P > 0 AND N > 0 THEN pr_auc END AS pr_auc,
       CASE WHEN P > 0 THEN ap END AS average_precision
FROM a
"""


def _areas(spark: SparkSession, data_dir: str, group=GROUP) -> DataFrame:
    return curves.curve_areas(_points(spark, data_dir, group), group)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve (ties count one half)."""
    return _areas(spark, data_dir).select(*GROUP, "auroc")


ROC_AUC_SQL = f"SELECT model, split, auroc FROM ({_AREAS_SQL})"


def aupr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid PR area starting at the first point's precision (the training evaluator's definition)."""
    return _areas(spark, data_dir).select(*GROUP, "aupr")


AUPR_SQL = f"SELECT model, split, aupr FROM ({_AREAS_SQL})"


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid PR area starting at precision one (the baseline analysis' definition)."""
    return _areas(spark, data_dir).select(*GROUP, "pr_auc")


PR_AUC_SQL = f"SELECT model, split, pr_auc FROM ({_AREAS_SQL})"


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise area under the PR curve."""
    return _areas(spark, data_dir).select(*GROUP, "average_precision")


AVERAGE_PRECISION_SQL = f"SELECT model, split, average_precision FROM ({_AREAS_SQL})"


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold maximising fraud F1, ties to the lowest threshold."""
    s = scored_predictions(spark, data_dir)
    groups = s.select(*GROUP).distinct()
    return curves.best_threshold(curves.curve_points(s, GROUP), groups, GROUP)


BEST_THRESHOLD_SQL = f"""
WITH c AS ({CURVE_POINTS_SQL}),
pr AS (SELECT model, split, threshold, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN P > 0 THEN tp / P END AS recall FROM c),
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-12) AS f1 FROM pr WHERE precision IS NOT NULL AND recall IS NOT NULL),
b AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY model, split ORDER BY f1 DESC, threshold ASC) = 1),
g AS (SELECT DISTINCT model, split FROM predictions)
SELECT g.model, g.split, coalesce(b.threshold, 0.5) AS threshold, b.precision, b.recall, coalesce(b.f1, 0.0) AS f1
FROM g LEFT JOIN b ON g.model IS NOT DISTINCT FROM b.model AND g.split IS NOT DISTINCT FROM b.split
"""


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job's ten metrics for every model and split, with support."""
    m = _metrics(spark, data_dir)
    a = _areas(spark, data_dir).select(*GROUP, "auroc", "aupr")
    # Both sides hold one row per (model, split): a handful of rows.
    j = m.join(F.broadcast(a), [m[c].eqNullSafe(a[c]) for c in GROUP], "left").select(m["*"], a["auroc"], a["aupr"])
    return j.select(
        *GROUP, F.col("n").cast("long"), F.col("positives").cast("long"), "auroc", "aupr", "accuracy",
        "weighted_precision", "weighted_recall", "weighted_f1", "fraud_precision", "fraud_recall", "fraud_f1", "fraud_f2",
    )


def store_metrics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the metrics of every model and split as CSV and JSON, and read the JSON back."""
    metrics = checkpointed(metrics_by_split(spark, data_dir))
    paths = files.store_metrics(metrics, output or work_dir(spark, "metrics"), "metrics")
    return files.load_metrics(spark, paths["json"], metrics.schema)


METRICS_BY_SPLIT_SQL = f"""
WITH m AS (SELECT * FROM {_PRED_METRICS}), a AS ({_AREAS_SQL})
SELECT m.model, m.split, m.n, m.positives, a.auroc, a.aupr, m.accuracy, m.weighted_precision, m.weighted_recall,
       m.weighted_f1, m.fraud_precision, m.fraud_recall, m.fraud_f1, m.fraud_f2
FROM m LEFT JOIN a ON m.model IS NOT DISTINCT FROM a.model AND m.split IS NOT DISTINCT FROM a.split
"""


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic baseline's validation ('val') and test metrics."""
    s = scored_predictions(spark, data_dir).where((F.col("model") == "logistic") & F.col("split").isin("validation", "test"))
    s = s.withColumn("split", F.when(F.col("split") == "validation", F.lit("val")).otherwise(F.col("split")))
    m = ev.with_metrics(ev.confusion_counts(s, ["split"]))
    a = curves.curve_areas(curves.curve_points(s, ["split"]), ["split"]).select("split", "auroc")
    j = m.join(F.broadcast(a), "split", "left")
    return j.select(
        "split", "accuracy", F.col("fraud_precision").alias("precision"), F.col("fraud_recall").alias("recall"),
        F.col("fraud_f1").alias("f1"), F.coalesce(F.col("auroc"), F.lit(float("nan"))).alias("roc_auc"),
    )


_BASE_SRC = (
    f"(SELECT CASE split WHEN 'validation' THEN 'val' ELSE split END AS model_split, * FROM ({SCORED_SQL}) "
    f"WHERE model = 'logistic' AND split IN ('validation', 'test'))"
)

BASELINE_METRICS_SQL = f"""
WITH m AS (SELECT * FROM {_metrics_sql(_COUNTS_SQL.format(g='model, split', src=_BASE_SRC))}),
a AS ({_AREAS_SQL})
SELECT CASE m.split WHEN 'validation' THEN 'val' ELSE m.split END AS split, m.accuracy, m.fraud_precision AS precision,
       m.fraud_recall AS recall, m.fraud_f1 AS f1, coalesce(a.auroc, 'NaN'::DOUBLE) AS roc_auc
FROM m LEFT JOIN a ON a.model = m.model AND a.split = m.split
"""


def metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud detection quality per transaction type code."""
    g = GROUP + ["typeIndex"]
    m = ev.with_metrics(ev.confusion_counts(scored_predictions(spark, data_dir), g))
    return m.select(
        *g, *[F.col(c).cast("long") for c in ["n", "positives", "tp", "fp", "fn"]],
        F.col("fraud_precision").alias("precision"), F.col("fraud_recall").alias("recall"),
    )


METRICS_BY_TYPE_SQL = f"""
SELECT model, split, typeIndex, n, positives, tp, fp, fn, fraud_precision AS precision, fraud_recall AS recall
FROM {_metrics_sql(_COUNTS_SQL.format(g='model, split, typeIndex', src=f'({SCORED_SQL})'))}
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC estimated from sketches of the scores, with exact counts."""
    return curves.approx_auroc(scored_predictions(spark, data_dir), GROUP)
