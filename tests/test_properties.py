"""Properties that hold whatever the data: splits, samples, caps, running totals, sketches."""

import math
import random

import pytest
from pyspark.sql import functions as F

from payguard.operators import curves, explore, ordering, profile, sampling
from payguard.plans import evaluation, profiling, transactions
from tests.conftest import sf_dir


def _ids(spark, n, parts=7):
    return spark.range(n, numPartitions=parts).withColumnRenamed("id", "txn_id")


def test_split_is_complete_disjoint_and_partition_independent(spark):
    a = sampling.split_dataset(_ids(spark, 100_000, 3))
    b = sampling.split_dataset(_ids(spark, 100_000, 11).orderBy(F.rand(7)))
    ja = {r.txn_id: r.split for r in a.collect()}
    jb = {r.txn_id: r.split for r in b.collect()}
    assert ja == jb and len(ja) == 100_000
    shares = {s: sum(1 for v in ja.values() if v == s) / 1e5 for s in ("train", "validation", "test")}
    assert abs(shares["train"] - 0.7) < 0.01 and abs(shares["validation"] - 0.15) < 0.01 and abs(shares["test"] - 0.15) < 0.01
    other = {r.txn_id: r.split for r in sampling.split_dataset(_ids(spark, 1000), seed=7).collect()}
    assert other != {k: ja[k] for k in other}


def test_sample_fraction_and_independence(spark):
    ids = _ids(spark, 100_000)
    s = sampling.sample_rows(ids, 0.1)
    assert abs(s.count() / 1e5 - 0.1) < 0.005
    joined = sampling.split_dataset(s).groupBy("split").count().collect()
    shares = {r.split: r["count"] for r in joined}
    assert abs(shares["train"] / sum(shares.values()) - 0.7) < 0.03


def test_cap_is_exact_repeatable_and_time_blind(spark):
    df = _ids(spark, 20_000).withColumn("isFraud", F.lit(0)).withColumn("step", (F.col("txn_id") / 100).cast("int"))
    a = sampling.cap_majority(df, 5000)
    b = sampling.cap_majority(df.repartition(13), 5000)
    ia = {r.txn_id for r in a.collect()}
    assert len(ia) == 5000 and ia == {r.txn_id for r in b.collect()}
    mean_step = sum(i // 100 for i in ia) / 5000
    assert abs(mean_step - 99.5) < 5
    assert sampling.cap_majority(df, 50_000).count() == 20_000


def test_running_totals_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), float(rng.randint(0, 50)), rng.randint(1, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v double, w int").groupBy("g", "v").agg(F.sum("w").alias("w"))
    for desc in (False, True):
        got = {(r.g, r.v): r.cum_w for r in ordering.running_totals(df, ["g"], "v", ["w"], descending=desc, buckets=5).collect()}
        base = {(r.g, r.v): r.w for r in df.collect()}
        for (g, v), c in got.items():
            want = sum(w for (g2, v2), w in base.items() if g2 == g and ((v2 >= v) if desc else (v2 <= v)))
            assert c == want


def test_exact_percentiles_match_python(spark):
    rng = random.Random(5)
    vals = [rng.random() * 100 for _ in range(333)] + [None, float("nan")]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    r = ordering.exact_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5}, buckets=7).first()
    clean = sorted(v for v in vals if v is not None and not math.isnan(v))

    def q(p):
        pos = p * (len(clean) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return clean[lo] + (pos - lo) * (clean[hi] - clean[lo])

    assert r.n == 333 and r.q1 == pytest.approx(q(0.25)) and r.med == pytest.approx(q(0.5))


def test_percentiles_rank_few_of_the_values(spark, monkeypatch):
    ranked, totals = [], ordering.running_totals
    monkeypatch.setattr(ordering, "running_totals", lambda df, *a, **k: ranked.append(df.count()) or totals(df, *a, **k))
    # Groups whose key is null are groups too.
    df = spark.range(40_001).select(F.when(F.col("id") >= 0, F.lit(None)).cast("string").alias("g"), (F.col("id") - 20_000).alias("v"))
    r = ordering.exact_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5}).first()
    assert (r.g, r.n, r.q1, r.med) == (None, 40_001, -10_000, 0)
    assert 0 < ranked[0] < 10_000


def test_approx_auroc_within_bound(spark):
    d = sf_dir("sf0.1")
    exact = {(r.model, r.split): r.auroc for r in evaluation.roc_auc(spark, d).collect()}
    for r in evaluation.approx_roc_auc(spark, d).collect():
        bound = math.ceil(r.n / 1000) / (2 * min(r.positives, r.negatives)) + 1e-9
        assert abs(r.auroc - exact[(r.model, r.split)]) <= bound


def test_approx_box_statistics_rank_bound(spark):
    d = sf_dir("sf0.1")
    long = explore.unpivot_amounts(transactions.transactions(spark, d, ["amount"]), columns=["amount"])
    r = explore.approx_box_statistics(long).first()
    vals = sorted(x.Value for x in long.collect() if x.Value is not None and not math.isnan(x.Value))
    n = len(vals)
    for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
        ranks = [i for i, v in enumerate(vals) if v == q]
        assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.001 * n + 1


def test_approx_profile_within_error(spark):
    d = sf_dir("sf0.1")
    exact = {r.column: r for r in profiling.profile_columns(spark, d).collect()}
    for r in profiling.approx_profile_columns(spark, d).collect():
        e = exact[r.column]
        assert r.n_missing == e.n_missing
        assert abs(r.approx_distinct - e.n_distinct) <= 0.05 * max(e.n_distinct, 1)


def test_curves_do_not_depend_on_buckets(spark):
    df = spark.createDataFrame([("g", i % 2, (i * 37 % 101) / 101.0) for i in range(500)], "g string, label int, score double")
    a1 = curves.curve_areas(curves.curve_points(df, ["g"], buckets=2), ["g"]).first()
    a2 = curves.curve_areas(curves.curve_points(df, ["g"], buckets=64), ["g"]).first()
    assert a1.auroc == pytest.approx(a2.auroc, abs=1e-12) and a1.aupr == pytest.approx(a2.aupr, abs=1e-12)


def test_profiles_keep_large_numbers_apart(spark):
    rows = [(2**53, 1e21), (2**53 + 1, 1.5), (2**53 + 1, 1.5)]
    df = spark.createDataFrame(rows, "id long, amount double")
    assert {r["column"]: r.n_distinct for r in profile.profile_columns(df).collect()} == {"id": 2, "amount": 2}
    assert {r.value for r in profile.top_values(df).collect()} == {str(2**53), str(2**53 + 1), "1.5", "1000000000000000000000.0"}


def test_profile_counts_each_column_by_its_own_values(spark):
    nan = math.nan
    rows = [(None, None, None), (0, -0.0, ""), (-3, 0.0, "ab"), (-3, nan, "ab"), (7, nan, " "), (7, 2.5, None)]
    df = spark.createDataFrame(rows, "id int, amount double, name string")
    plan = profile.value_counts(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 3 and "Generate" not in plan
    found = {r["column"]: r for r in profile.profile_columns(df).collect()}
    n, amount, name = (found[c] for c in df.columns)
    assert (n.n_missing, n.n_distinct, n.n_zeros, n.n_negative, n.p25, n.p50, n.p75) == (1, 3, 1, 2, -3, 0, 7)
    assert (amount.n_missing, amount.n_distinct, amount.n_zeros, amount.min, amount.p50, amount.max) == (3, 2, 2, 0, 0, 2.5)
    assert (name.n_missing, name.n_distinct, name.min_length, name.max_length, name.p50, name.is_unique) == (2, 3, 0, 2, None, False)
    assert profile.profile_columns(df.where("false")).collect() == []


def test_top_values_take_the_first_without_sorting_all(spark):
    nan = math.nan
    rows = [(10, nan, ""), (9, nan, "b"), (None, -0.0, "b"), (100, 0.0, "B"), (9, None, None), (None, 2.5, " ")]
    df = spark.createDataFrame(rows, "id int, amount double, name string")
    top = profile.top_values(df, 3)
    # Each column's counts pass through two bounded selections: by count, then by count and text.
    assert top._jdf.queryExecution().executedPlan().toString().count("TakeOrderedAndProject(limit=3") == 6
    found = sorted((r["column"], r["rank"], r.value, r["count"]) for r in top.collect())
    assert found == [
        ("amount", 1, "0.0", 2), ("amount", 2, "NaN", 2), ("amount", 3, "2.5", 1),
        ("id", 1, "9", 2), ("id", 2, "10", 1), ("id", 3, "100", 1),
        ("name", 1, "b", 2), ("name", 2, "", 1), ("name", 3, " ", 1),
    ]
    assert profile.top_values(df.where("false")).collect() == []


def test_reports_on_scores_that_are_all_missing(spark):
    none = spark.createDataFrame([("a", 1, None)], "split string, label int, score double")
    assert curves.curve_areas(curves.curve_points(none, ["split"]), ["split"]).collect() is not None
