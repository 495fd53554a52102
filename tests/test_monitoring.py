"""Drift, continuous loading, live reports and back-tests."""

import math
import os
import tempfile

import numpy as np
import pytest
from tests.conftest import sf_dir
from pyspark.sql import functions as F

from payguard.operators import drift, models
from payguard.operators.dedupe import distinct_transactions
from payguard.operators.drift import distribution_distance
from payguard.operators.ordering import running_totals
from payguard.plans import monitoring
from payguard.schema import TABLE_SCHEMAS
from payguard.streaming import jobs


def _distance(a: list, b: list) -> float | None:
    """Largest gap between the shares of values at or below any number, by trying them all."""
    a, b = ([v for v in x if v is not None and not math.isnan(v)] for x in (a, b))
    if not a or not b:
        return None
    return max(abs(np.mean([v <= x for v in a]) - np.mean([v <= x for v in b])) for x in a + b)


def test_distance_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    odd = [None, math.nan, math.inf, -math.inf, -0.0, 0.0]
    left = [(float(rng.integers(0, 9)), float(rng.normal()), None) for _ in range(150)] + [(v, v, None) for v in odd]
    right = [(float(rng.integers(2, 12)), float(rng.normal(1)), 1.0) for _ in range(90)] + [(v, v, 2.0) for v in odd]
    names = ["ties", "spread", "absent"]
    a, b = (spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)) for rows in (left, right))
    there, back = ({r.feature: r for r in distribution_distance(x, y, names).collect()} for x, y in ((a, b), (b, a)))
    for i, name in enumerate(names):
        want = _distance([r[i] for r in left], [r[i] for r in right])
        assert there[name].distance == back[name].distance == (want if want is None else pytest.approx(want, abs=1e-12))
    assert (there["ties"].n_stored, there["ties"].missing_stored, there["absent"].n_stored) == (154, 2, 0)


def test_distance_is_exact_with_few_ranges(spark, monkeypatch):
    monkeypatch.setattr(drift, "RANGES", 4, raising=False)
    rng = np.random.default_rng(5)
    odd = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 0.0]
    left = [(float(v), float(w)) for v, w in zip(rng.normal(size=300), rng.integers(-2, 3, 300))] + [(v, v) for v in odd]
    right = [(float(v), -0.0 if w == 0 else float(w)) for v, w in zip(rng.normal(size=200), rng.integers(-2, 3, 200))] + [(v, v) for v in odd]
    a, b = (spark.createDataFrame(rows, "even double, ties double") for rows in (left, right))
    for i, r in enumerate(distribution_distance(a, b, ["even", "ties"]).collect()):
        assert r.distance == pytest.approx(_distance([x[i] for x in left], [x[i] for x in right]), abs=1e-12)
        assert (r.n_stored, r.n_live, r.missing_stored, r.missing_live) == (305, 205, 2, 2)


def test_distance_ranks_few_of_the_values(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(drift, "running_totals", lambda df, *a, **k: ranked.append(df.count()) or running_totals(df, *a, **k))
    stored = spark.range(40_000).select(F.col("id").alias("x"))
    live = spark.range(40_000).select((F.col("id") * 2).alias("x"))
    assert distribution_distance(stored, live, ["x"]).first().distance == 0.5
    assert 0 < ranked[0] < 10_000


def test_distance_of_empty_tables(spark):
    none = spark.createDataFrame([], "x double")
    assert [tuple(r) for r in distribution_distance(none, none, ["x"]).collect()] == [("x", 0, 0, 0, 0, None)]


def test_ranges_and_transactions_stay_in_many_tasks(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = spark.range(1000).select((F.col("id") % 3).cast("int").alias("g"), F.col("id").cast("double").alias("v"), F.lit(1).alias("n"))
    assert running_totals(values, ["g"], "v", ["n"]).rdd.getNumPartitions() == parts
    twice = spark.range(100).withColumnRenamed("id", "txn_id").withColumn("amount", F.lit(1.0))
    once = distinct_transactions(twice.union(twice), tasks=parts)
    assert (once.rdd.getNumPartitions(), once.count()) == (parts, 100)


def test_ingest_keeps_each_transaction_once_over_restarts(spark):
    base = tempfile.mkdtemp(prefix="payguard-ingest-")
    source, sink, state = (os.path.join(base, n) for n in ("source", "sink", "state"))

    def send(*payloads):
        # Payloads are made up for the test.
        rows = spark.createDataFrame([(p,) for p in payloads], "value string").withColumn("value", F.col("value").cast("binary"))
        fields = [F.col("value") if f.name == "value" else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["txn_messages"]]
        rows.select(*fields).coalesce(1).write.mode("append").parquet(source)
        messages = spark.readStream.schema(TABLE_SCHEMAS["txn_messages"]).parquet(source)
        jobs.start_ingest(messages, sink, state).awaitTermination()
        return sorted((r.txn_id or 0, str(r.amount)) for r in spark.read.parquet(sink).collect())

    first = ['{"txn_id": 1, "amount": 2.5}', '{"amount":2.5,"txn_id":1,"memo":"x"}', '{"txn_id": 1, "amount": 0.0}', '{"txn_id":2,"amount":NaN}']
    want = [(1, "0.0"), (1, "2.5"), (2, "nan")]
    assert send(*first, "no json", None) == want
    assert send('{"txn_id": 1, "amount": -0.0}', *first, "{}") == [(0, "None"), *want]


def test_live_reports_count_every_message(spark):
    messages = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "txn_messages.parquet"))
    hours = monitoring.stream_alert_kpis(spark, sf_dir("sf0.001")).collect()
    assert sum(r.total for r in hours) == messages.count() and len({r.hour for r in hours}) == len(hours)
    assert all(r.predicted_fraud <= r.total and r.hour.minute == 0 for r in hours)
    one = monitoring.stream_accuracy(spark, sf_dir("sf0.001")).collect()
    assert len(one) == 1 and one[0].tp + one[0].fn == one[0].positives and one[0].tp + one[0].fp + one[0].fn + one[0].tn == one[0].n


def test_backtest_trains_on_earlier_weeks_only(spark):
    rows = sorted(monitoring.backtest_job(spark, sf_dir("sf0.001")).collect())
    assert [r.week for r in rows] == [2, 3, 4, 5]
    for this, following in zip(rows, rows[1:]):
        assert following.n_train == this.n_train + this.n_test and following.train_frauds == this.train_frauds + this.test_frauds


def test_retraining_keeps_the_better_model(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="payguard-retrain-"), "forest")
    current, candidate = sorted(monitoring.retrain_job(spark, sf_dir("sf0.001"), path).collect(), key=lambda r: r.model, reverse=True)
    assert (current.model, candidate.model) == ("current", "candidate") and current.kept != candidate.kept
    assert candidate.kept == (candidate.aupr is not None and candidate.aupr > (current.aupr or -1))
    assert candidate.n_train > current.n_train and (candidate.n_test, candidate.test_frauds) == (current.n_test, current.test_frauds)
    assert models.load_model(path).stages[-1].getNumTrees == models.FOREST_PARAMS["numTrees"]
    last = [r for r in monitoring.backtest_job(spark, sf_dir("sf0.001")).collect() if r.week == 4]
    assert last[0].n_train + last[0].n_test >= current.n_train
