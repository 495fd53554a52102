"""Physical plans: no Python UDFs, filters and projections reach the Parquet scan."""

import pytest

from payguard.plans import alerts, evaluation, exploration, modelling, profiling, streams, transactions
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        exploration.fraud_by_type, exploration.box_statistics, exploration.correlation_matrix,
        transactions.feature_table, transactions.balance_discrepancy, evaluation.roc_curve,
        evaluation.metrics_by_split, profiling.profile_columns, alerts.alert_report, streams.decode_messages,
    ],
)
def test_no_python_in_plan(spark, fn):
    plan = _plan(fn(spark, sf_dir("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES)


def test_filter_and_projection_reach_the_scan(spark):
    plan = _plan(exploration.fraud_by_type(spark, sf_dir("sf0.001")))
    assert "EqualTo(isFraud,1)" in plan
    assert "ReadSchema: struct<txn_id:bigint,type:string,isFraud:int>" in plan


def test_curve_window_is_range_partitioned(spark):
    plan = _plan(evaluation.roc_curve(spark, sf_dir("sf0.001")))
    # Every window over the predictions is partitioned by group and value range, never by group alone.
    assert "__bucket" in plan


def test_features_read_neither_accounts_nor_load_times(spark):
    for fn in (transactions.feature_table, modelling.modelling_features):
        plan = _plan(fn(spark, sf_dir("sf0.001")))
        assert "ReadSchema" in plan and not any(c in plan for c in ("nameOrig", "nameDest", "loaded_at"))
