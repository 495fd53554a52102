"""Small hand-built inputs with known answers, including edge rows."""

import math

import pytest

from payguard.operators import curves, explore, features, models, sampling
from payguard.operators import evaluation as ev
from payguard.schema import FEATURE_COLUMNS

NAN = float("nan")

# (type, amount, old sender, new sender, old recipient, new recipient) -> typeIndex, errors, ratio
EDGE_ROWS = [
    ("CASH_OUT", 1000.0, 1000.0, 0.0, 0.0, 1000.0, 0.0, 0.0, 0.0, 0.999999999),
    ("PAYMENT", 250.0, 1000.0, 750.0, 0.0, 0.0, 1.0, 0.0, 250.0, 0.24999999975),
    ("CASH_IN", 100.0, 50.0, 150.0, 500.0, 400.0, 2.0, 200.0, 200.0, 1.99999996),
    ("TRANSFER", 500.0, 0.0, 0.0, 0.0, 0.0, 3.0, 500.0, 500.0, 5e8),
    ("DEBIT", 0.0, 10.0, 10.0, 5.0, 5.0, 4.0, 0.0, 0.0, 0.0),
    ("cash_out", 8.0, 16.0, 8.0, 0.0, 8.0, 5.0, 0.0, 0.0, 0.49999996875),
    (None, None, 16.0, 8.0, 0.0, 8.0, 5.0, None, None, None),
    ("TRANSFER", 1.0, -1e-6, 0.0, 0.0, 1.0, 3.0, 1.000001, 0.0, None),
    ("TRANSFER", NAN, 16.0, 8.0, 0.0, 8.0, 3.0, NAN, NAN, NAN),
]


def _edge_df(spark):
    rows = [(i, 1, r[0], r[1], r[2], r[3], r[4], r[5], 0, 0) for i, r in enumerate(EDGE_ROWS)]
    return spark.createDataFrame(
        rows,
        "txn_id long, step int, type string, amount double, oldbalanceOrg double, newbalanceOrig double, "
        "oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int",
    )


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(b):
        return math.isnan(a)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def test_feature_edge_rows(spark):
    got = {r.txn_id: r for r in features.feature_table(_edge_df(spark)).collect()}
    for i, e in enumerate(EDGE_ROWS):
        r = got[i]
        assert r.typeIndex == e[6]
        assert _close(r.errorBalanceOrig, e[7]) and _close(r.errorBalanceDest, e[8]) and _close(r.amountToBalanceRatio, e[9]), (i, r)


def test_fill_after_derivation_and_skip(spark):
    ft = features.feature_table(_edge_df(spark))
    filled = {r.txn_id: r for r in features.fill_features(ft).collect()}
    # Filling after deriving: a null amount gives zero errors, never -8.
    assert filled[6].errorBalanceOrig == 0.0 and filled[6].amount == 0.0
    for r in filled.values():
        for c in FEATURE_COLUMNS:
            v = getattr(r, c)
            assert v is not None and not (isinstance(v, float) and math.isnan(v))
    kept = {r.txn_id for r in features.assemble_features(ft).collect()}
    assert kept == {0, 1, 2, 3, 4, 5}


def test_sender_gap_sign(spark):
    from payguard.operators.alerts import with_gaps

    r = with_gaps(_edge_df(spark)).where("txn_id = 3").first()
    assert r.sender_gap == -500.0


# (label, score) pairs with known curve values.
TEN_SCORES = [(1, 0.9), (0, 0.9), (1, 0.8), (1, 0.6), (0, 0.5), (0, 0.3), (1, 0.3), (0, 0.2), (0, 0.1), (0, 0.1)]


def _scores(spark, rows=TEN_SCORES):
    return spark.createDataFrame([("g", y, s) for y, s in rows], "g string, label int, score double")


def test_curve_areas_golden(spark):
    pts = curves.curve_points(_scores(spark), ["g"], buckets=4)
    a = curves.curve_areas(pts, ["g"]).first()
    assert a.auroc == pytest.approx(0.791667, abs=1e-6)
    assert a.aupr == pytest.approx(0.594345, abs=1e-6)
    assert a.pr_auc == pytest.approx(0.656845, abs=1e-6)
    assert a.average_precision == pytest.approx(0.622024, abs=1e-6)
    pr = {r.threshold: r for r in curves.pr_curve(pts, ["g"]).collect()}
    assert pr[0.6].precision == pytest.approx(0.75) and pr[0.6].recall == pytest.approx(0.75)
    assert pr[0.3].tp == 4 and pr[0.3].fp == 3


def test_curve_matches_mllib(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.linalg import Vectors

    rows = [(float(y), Vectors.dense([1 - s, s])) for y, s in TEN_SCORES]
    df = spark.createDataFrame(rows, ["label", "rawPrediction"])
    roc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(df)
    pr = BinaryClassificationEvaluator(metricName="areaUnderPR", numBins=0).evaluate(df)
    a = curves.curve_areas(curves.curve_points(_scores(spark), ["g"]), ["g"]).first()
    assert a.auroc == pytest.approx(roc, abs=1e-12) and a.aupr == pytest.approx(pr, abs=1e-12)


def test_best_threshold_golden(spark):
    s = _scores(spark)
    b = curves.best_threshold(curves.curve_points(s, ["g"]), s.select("g").distinct(), ["g"]).first()
    assert b.threshold == 0.6 and b.f1 == pytest.approx(0.75, abs=1e-9)


def test_curve_edge_groups(spark):
    rows = [("empty_scores", 1, None), ("empty_scores", 0, NAN), ("one_class", 1, 0.4), ("one_class", 1, 0.7),
            ("ties", 1, 0.5), ("ties", 0, 0.5), ("ties", 0, 0.5)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    pts = curves.curve_points(df, ["g"])
    a = {r.g: r for r in curves.curve_areas(pts, ["g"]).collect()}
    assert "empty_scores" not in a
    assert a["one_class"].auroc is None and a["one_class"].aupr is None
    assert a["ties"].auroc == pytest.approx(0.5)
    b = {r.g: r for r in curves.best_threshold(pts, df.select("g").distinct(), ["g"]).collect()}
    assert b["empty_scores"].threshold == 0.5 and b["empty_scores"].f1 == 0.0 and b["empty_scores"].precision is None


def test_confusion_metrics_golden(spark):
    df = _scores(spark).select("g", "label", ev.threshold_predictions("score", 0.5))
    m = ev.with_metrics(ev.confusion_counts(df, ["g"])).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (3, 2, 1, 4)
    assert m.accuracy == pytest.approx(0.7)
    assert m.weighted_precision == pytest.approx(0.72) and m.weighted_recall == pytest.approx(0.7)
    assert m.weighted_f1 == pytest.approx(0.703030, abs=1e-6)


@pytest.mark.parametrize(
    "counts, expected",
    [
        ((199962, 4440, 12, 281), (0.9783, 0.0595, 0.9590, 0.1121)),
        ((43004, 967, 6, 35), (0.9779, 0.0349, 0.8537, 0.0671)),
        ((43958, 13, 21, 20), (None, 0.6061, 0.4878, 0.5405)),
    ],
)
def test_published_confusion_counts(spark, counts, expected):
    tn, fp, fn, tp = counts
    df = spark.createDataFrame([(tn, fp, fn, tp, tn + fp + fn + tp, tp + fn)], "tn long, fp long, fn long, tp long, n long, positives long")
    m = ev.with_metrics(df).first()
    acc, p, r, f1 = expected
    if acc is not None:
        assert m.accuracy == pytest.approx(acc, abs=5e-5)
    assert m.fraud_precision == pytest.approx(p, abs=5e-5)
    assert m.fraud_recall == pytest.approx(r, abs=5e-5)
    assert m.fraud_f1 == pytest.approx(f1, abs=5e-5)


def test_platt_golden(spark):
    a, b = models.fit_platt(_scores(spark))
    assert a == pytest.approx(0.461798, abs=1e-5) and b == pytest.approx(-0.352519, abs=1e-5)


def test_histogram_three_bins(spark):
    df = spark.createDataFrame([(i, 0, float(v)) for i, v in enumerate([0, 1, 2, 20, 50, 300, 1000])], "txn_id long, isFraud int, amount double")
    got = sorted((r.bin, round(r.bin_low, 9), round(r.bin_high, 9), r["count"]) for r in explore.amount_histogram(df, 3).collect())
    assert got == [(1, 1.0, 10.0, 2), (2, 10.0, 100.0, 2), (3, 100.0, 1000.0, 2)]


def test_correlation_constant_and_pairwise(spark):
    rows = [(1.0, 1.0, 3.0), (1.0, 2.0, None), (1.0, 4.0, 5.0), (1.0, 7.0, 4.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r for r in explore.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")].corr is None and got[("a", "a")].corr is None
    assert got[("b", "c")].corr == pytest.approx(0.5) and got[("c", "b")].n == 3
    assert got[("b", "b")].corr == pytest.approx(1.0)


def test_box_statistics_golden(spark):
    vals = [0, 1, 2, 3, 4, 5, 6, 7, 99]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "txn_id long, amount double")
    r = explore.box_statistics(explore.unpivot_amounts(df, columns=["amount"])).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (3.0, 5.0, 7.0, 1.0, 8.0, 1)


def test_class_weights_golden(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "txn_id long, label int")
    w = {r.label: r.classWeight for r in sampling.class_weights(df, "label").collect()}
    assert w == {0: 0.625, 1: 2.5}
