"""The training, scoring and exploration jobs: what they return and what they store."""

import math
import os
import tempfile

import pytest

from payguard.operators import models
from payguard.plans import evaluation, jobs, modelling
from payguard.sources import files
from tests.conftest import sf_dir

SMALL = "sf0.001"
VARIANTS = {"default", "tuned", "calibrated_default", "calibrated_tuned"}


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="payguard-jobs-"), name)


def _by_class(rows):
    """Reports per variant and class, after the checks that hold for any."""
    assert {(r.variant, r["class"]) for r in rows} == {(v, c) for v in VARIANTS for c in (0, 1)} and len(rows) == 8
    by = {(r.variant, r["class"]): r for r in rows}
    assert len({sum(by[v, c].support for c in (0, 1)) for v in VARIANTS}) == 1
    assert by["default", 1].threshold == by["calibrated_default", 1].threshold == 0.5
    for r in rows:
        assert r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall) if r.precision + r.recall else 0)
    return by


def test_tuning_saves_the_chosen_forest(spark):
    path = _fresh("forest")
    rows = modelling.tune_forest(spark, sf_dir(SMALL), path).collect()
    assert [(r.numTrees, r.maxDepth) for r in rows] == models.TUNING_GRID
    best = max(rows, key=lambda r: r.avg_aupr)
    assert [r for r in rows if r.chosen] == [best] and 0 < best.avg_aupr <= 1
    trees = models.tree_summary(models.load_model(path))
    assert len(trees) == best.numTrees and max(depth for _, depth, _ in trees) <= best.maxDepth


def test_forest_job_stores_all_it_makes(spark):
    out = _fresh("run")
    metrics = {r.dataset: r for r in jobs.forest_job(spark, sf_dir(SMALL), tune=False, output=out).collect()}
    assert set(metrics) == set(files.SPLIT_NAMES)
    splits = files.read_splits(spark, os.path.join(out, "splits"))
    assert sum(r.n for r in metrics.values()) <= splits.count()
    test = spark.read.parquet(os.path.join(out, "predictions"))
    assert test.count() == metrics["test"].n and {r.split for r in test.select("split").distinct().collect()} == {"test"}
    assert spark.read.json(os.path.join(out, "metrics_json")).count() == 3
    assert spark.read.parquet(os.path.join(out, "feature_importances")).count() == 11
    assert len(models.tree_summary(models.load_model(os.path.join(out, "model")))) == 20


def test_baseline_job_reports_and_stores_the_variants(spark):
    out = _fresh("run")
    by = _by_class(jobs.baseline_job(spark, sf_dir(SMALL), out).collect())
    test = files.read_splits(spark, os.path.join(out, "splits")).where("split = 'test' and label is not null")
    assert by["default", 0].support + by["default", 1].support == test.count()
    stored = spark.read.json(os.path.join(out, "metrics_baseline_json")).collect()
    assert {r.split for r in stored} == {"val", "test"} and all(0 <= r.accuracy <= 1 for r in stored)
    assert spark.read.option("header", True).csv(os.path.join(out, "variant_summary")).count() == 8
    assert models.load_model(os.path.join(out, "model")).stages


def test_variants_of_stored_predictions(spark):
    d = sf_dir("sf0.01")
    by = _by_class(modelling.compare_variants(spark, d).collect())
    # Calibration keeps the order of scores, so the tuned thresholds cut at the same place.
    for c in (0, 1):
        assert [by["tuned", c][k] for k in ("precision", "recall", "support")] == [by["calibrated_tuned", c][k] for k in ("precision", "recall", "support")]
    best = {(r.model, r.split): r for r in evaluation.best_threshold(spark, d).collect()}["logistic", "validation"]
    assert by["tuned", 1].threshold == best.threshold


def test_requests_take_the_form_defaults(spark):
    d = sf_dir(SMALL)
    asked = {r.request_id: r for r in spark.read.parquet(os.path.join(d, "score_requests.parquet")).collect()}
    answers = {}
    for r in modelling.score_requests(spark, d).collect():
        row = asked.pop(r.request_id)
        for field, default in modelling.REQUEST_DEFAULTS.items():
            assert r[field] == (default if row[field] is None else row[field])
        assert r.verdict == ("fraud" if r.fraud_probability > 0.5 else "normal") and math.isclose(r.fraud_pct, 100 * r.fraud_probability)
        assert answers.setdefault(tuple(r[f] for f in modelling.REQUEST_DEFAULTS), r.fraud_probability) == r.fraud_probability
    assert not asked


def test_exploration_tables_are_stored(spark):
    rows = jobs.exploration_job(spark, sf_dir(SMALL)).collect()
    assert {r.table for r in rows} == {"class_distribution", "type_distribution", "fraud_by_type", "amount_histogram", "correlation_matrix", "box_statistics"}
    assert all(r.rows == spark.read.parquet(r.path).count() > 0 for r in rows)
