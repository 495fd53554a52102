"""Profiles that grow load by load, and explanations of a forest's scores."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payguard.operators import history
from payguard.plans import modelling, profiling
from tests.conftest import sf_dir


def test_each_day_describes_all_loads_so_far(spark):
    rows = spark.read.parquet(os.path.join(sf_dir("odd"), "transfers.parquet"))
    days = rows.withColumn("day", F.to_date("loaded_at"))
    store = os.path.join(tempfile.mkdtemp(prefix="payguard-history-"), "loads")
    names = [r.day for r in days.select("day").distinct().orderBy("day").collect()]
    # Three loads, the last day in two parts.
    first, last = names[: len(names) // 2], names[-1]
    parts = [days.where(F.col("day").isin(first)), days.where(~F.col("day").isin(first) & ((F.col("day") < last) | (F.col("txn_id") % 2 == 0)))]
    parts.append(days.where((F.col("day") == last) & (F.coalesce(F.col("txn_id") % 2, F.lit(1)) == 1)))
    for part in parts:
        profiling.record_loads(part.drop("day"), store)
    got = {(r.day, r.column): r for r in history.profile_by_day(spark.read.parquet(store)).collect()}
    assert len(got) == len(names) * len(rows.columns)
    data = days.toPandas()
    for day in (names[0], names[len(names) // 2], last):
        known = data[data["day"] <= day]
        for column in rows.columns:
            r, values = got[day, column], known[column].dropna()
            assert (r.n_rows, r.n_missing) == (len(known), len(known) - len(values))
            assert r.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=1)
            if rows.schema[column].dataType.simpleString() in ("int", "bigint", "double"):
                ordered = sorted(values)
                for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                    at = p * (len(ordered) - 1)
                    ranks = [i for i, v in enumerate(ordered) if v == q]
                    assert ranks and max(ranks[0] - at, at - ranks[-1]) <= 0.01 * len(ordered) + 1
            else:
                assert r.p50 is None


def test_columns_without_values_have_no_quartiles(spark):
    rows = spark.createDataFrame([(None, math.nan, None, dt.datetime(2024, 3, 1))] * 3, "a int, b double, c string, loaded_at timestamp")
    got = {r.column: r for r in history.profile_by_day(history.summarize_loads(rows)).collect()}
    assert [(got[c].n_missing, got[c].approx_distinct, got[c].p50) for c in "abc"] == [(3, 0, None)] * 3


def test_contributions_lead_from_the_base_to_the_probability(spark):
    d = sf_dir("sf0.01")
    rows = modelling.explain_alerts(spark, d).collect()
    scored = {r.txn_id: r for r in modelling.score_batch(spark, d).where("prediction = 1").collect()}
    alerts = {}
    for r in rows:
        alerts.setdefault(r.txn_id, []).append(r)
    assert set(alerts) == set(scored) and alerts and len({r.base for r in rows}) == 1
    for txn, parts in alerts.items():
        parts.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in parts] == list(range(1, 12)) and len({r.feature for r in parts}) == 11
        assert [r.contribution for r in parts] == sorted((r.contribution for r in parts), reverse=True)
        assert parts[0].base + sum(r.contribution for r in parts) == pytest.approx(scored[txn].probability[1], abs=1e-9)
