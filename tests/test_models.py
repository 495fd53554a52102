"""Model invariants, persistence, the logistic objective and the streaming scorer."""

import os
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.operators import models, sampling
from payguard.plans import evaluation, modelling, streams
from payguard.schema import FEATURE_COLUMNS
from payguard.sources import files
from payguard.sources.tables import stream_table
from payguard.streaming import jobs
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def forest(spark):
    return modelling.trained_forest(spark, sf_dir("sf0.01"))


def test_forest_shape_and_importances(spark, forest):
    model, _, _ = forest
    trees = models.tree_summary(model)
    assert len(trees) == 20 and all(d <= 7 and n % 2 == 1 for _, d, n in trees)
    imp = models.importances(model)
    assert abs(sum(v for _, _, v in imp) - 1.0) < 1e-9 and [r for r, _, _ in imp] == list(range(1, 12))


def test_scores_are_probabilities_and_repeatable(spark, forest):
    model, _, ft = forest
    test = ft.where(F.col("split") == "test")
    a = {r.txn_id: r for r in models.score(model, test).collect()}
    b = {r.txn_id: r for r in models.score(model, test).collect()}
    for k, r in a.items():
        assert abs(sum(r.probability) - 1.0) < 1e-9 and 0 <= r.probability[1] <= 1
        assert r.prediction == (1.0 if r.probability[1] > 0.5 else 0.0) and b[k].probability == r.probability


def test_saved_model_scores_identically(spark, forest):
    rows = modelling.persist_model(spark, sf_dir("sf0.01")).collect()
    assert rows and all(r.p_fraud_before == r.p_fraud_after for r in rows)
    with pytest.raises(models.ModelNotFoundError):
        models.load_model(os.path.join(tempfile.mkdtemp(), "absent"))


def test_one_class_training_is_rejected(spark):
    df = spark.createDataFrame([(float(i), 0) for i in range(5)], "x double, label int")
    with pytest.raises(models.OneClassError):
        models.require_two_classes(df)


def test_weighted_rows_are_counted_once_and_know_their_classes(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(label):
        read.add(1)
        return label

    rows = spark.range(50).select(F.udf(seen, "int")((F.col("id") % 5 == 0).cast("int")).alias("label"))
    weighted = sampling.class_weights(rows, "label")
    counted = read.value
    assert len(weighted.collect()) == 50 and read.value == counted + 50
    assert models.require_two_classes(weighted).schema["label"].metadata["ml_attr"]["num_vals"] == 2


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(0)
    n = 400
    x = rng.normal(size=(n, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=n) > 1.0).astype(int)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    # Newton's method on sum w * logloss + |b|^2 / 2 (intercept not penalised).
    X = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        g = X.T @ (w * (p - y)) + np.r_[0, beta[1:]]
        H = (X * (w * p * (1 - p))[:, None]).T @ X + np.diag([0, 1, 1, 1])
        beta -= np.linalg.solve(H, g)
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame([(float(a), float(b), float(c), int(t), float(ww)) for (a, b, c), t, ww in zip(x, y, w)],
                               "a double, b double, c double, label int, classWeight double")
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    lr = LogisticRegression(weightCol="classWeight", regParam=1.0 / w.sum(), standardization=False, maxIter=1000, tol=1e-10).fit(df)
    got = np.r_[lr.intercept, lr.coefficients.toArray()]
    assert np.allclose(got, beta, rtol=1e-3, atol=1e-5)


def test_standardization_stats(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = models.standardization_stats(df, ["a", "b"])
    assert stats == [(1, "a", 2.0, 1.0), (2, "b", 5.0, 1.0)]


def test_stream_scores_equal_batch_and_restart_is_clean(spark, forest):
    d = sf_dir("sf0.001")
    model, path, _ = forest
    base = tempfile.mkdtemp(prefix="payguard-stream-")
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    src = stream_table(spark, d, "txn_messages")
    jobs.start_scoring(src, path, sink, ckpt).awaitTermination()
    first = spark.read.parquet(sink).count()
    jobs.start_scoring(stream_table(spark, d, "txn_messages"), path, sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    assert out.count() == first == spark.read.parquet(os.path.join(d, "txn_messages.parquet")).count()
    batch = jobs.score_stream(spark.read.parquet(os.path.join(d, "txn_messages.parquet")), model)
    got = {(r.partition, r.offset): r.probability for r in out.collect()}
    want = {(r.partition, r.offset): r.probability for r in batch.collect()}
    assert got == want


def test_quarantine_reasons(spark):
    rows = streams.corrupt_messages(spark, sf_dir("sf0.01")).collect()
    assert rows and {r.reason for r in rows} <= {"null_payload", "not_object", "wrong_type"}
    assert all((r.payload is None) == (r.reason == "null_payload") for r in rows)


def test_forest_does_not_depend_on_partitions(spark):
    shapes = []
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for n in (5, 8):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            shapes.append([t.toDebugString for t in modelling.trained_forest(spark, sf_dir("sf0.001"))[0].stages[-1].trees])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [re.sub("uid=[^,]*", "", t) for t in shapes[0]] == [re.sub("uid=[^,]*", "", t) for t in shapes[1]]


def test_stored_predictions_replace_older_ones_and_feed_reports(spark):
    folder = tempfile.mkdtemp(prefix="payguard-table-")
    table = os.path.join(folder, "predictions.parquet")
    spark.range(3).write.parquet(table)
    got = modelling.write_predictions(spark, sf_dir("sf0.01"), table)
    kept = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "predictions.parquet"))
    assert dict(got.dtypes) == dict(kept.dtypes) and got.select("model", "split", "scored_at").distinct().count() == 1
    assert [(r.model, r.split, r.n) for r in evaluation.metrics_by_split(spark, folder).collect()] == [("forest", "test", got.count())]


def test_logistic_pipeline_scores_plain_features(spark):
    rng = np.random.default_rng(1)
    rows = [tuple(float(v) for v in rng.normal(3, 5, len(FEATURE_COLUMNS))) for _ in range(200)]
    df = spark.createDataFrame([(*r, int(r[1] > 3), 1.0) for r in rows], [*FEATURE_COLUMNS, "label", "classWeight"])
    stats = models.standardization_stats(df)
    plain, scaled = models.fit_logistic(df, stats=stats), models.fit_logistic(models.standardize(df, stats))
    path = models.save_model(plain, os.path.join(tempfile.mkdtemp(prefix="payguard-model-"), "logistic"))
    p = lambda m, d: [r.fraud_probability for r in models.score(m, d).collect()]
    assert np.allclose(p(models.load_model(path), df), p(scaled, models.standardize(df, stats)), atol=1e-9)


def test_metrics_never_stored_read_as_none(spark):
    assert files.load_metrics(spark, os.path.join(tempfile.mkdtemp(), "absent"), "n long") is None


def test_logistic_training_rows_are_made_once(spark, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    def rows(*_):
        # Features are made up for the test.
        df = spark.range(200).select((F.col("id") % 2).cast("int").alias("label"), *[F.rand(i).alias(c) for i, c in enumerate(FEATURE_COLUMNS)])
        return df.mapInArrow(seen, df.schema)

    monkeypatch.setattr(modelling, "logistic_training_rows", rows)
    assert modelling.train_logistic(spark, "").count() == len(FEATURE_COLUMNS) + 1
    assert made.value == 200
