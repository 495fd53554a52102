"""Every report with an expected-result SQL statement equals DuckDB running it on the same tables."""

import pytest

from payguard.plans import accounts, alerts, evaluation, exploration, ingest, profiling, transactions
from tests.conftest import sf_dir
from tests.oracle import check_against_sql

CASES = {
    "class_distribution": (exploration.class_distribution, exploration.CLASS_DISTRIBUTION_SQL),
    "type_distribution": (exploration.type_distribution, exploration.TYPE_DISTRIBUTION_SQL),
    "fraud_by_type": (exploration.fraud_by_type, exploration.FRAUD_BY_TYPE_SQL),
    "amount_histogram": (exploration.amount_histogram, exploration.AMOUNT_HISTOGRAM_SQL),
    "correlation_matrix": (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL),
    "unpivot_amounts": (exploration.unpivot_amounts, exploration.UNPIVOT_AMOUNTS_SQL),
    "box_statistics": (exploration.box_statistics, exploration.BOX_STATISTICS_SQL),
    "dedupe_transfers": (transactions.dedupe_transfers, transactions.DEDUPE_TRANSFERS_SQL),
    "filter_class": (transactions.filter_class, transactions.FILTER_CLASS_SQL),
    "encode_type": (transactions.encode_type, transactions.ENCODE_TYPE_SQL),
    "balance_errors": (transactions.balance_errors, transactions.BALANCE_ERRORS_SQL),
    "amount_balance_ratio": (transactions.amount_balance_ratio, transactions.AMOUNT_BALANCE_RATIO_SQL),
    "balance_discrepancy": (transactions.balance_discrepancy, transactions.BALANCE_DISCREPANCY_SQL),
    "feature_table": (transactions.feature_table, transactions.FEATURE_TABLE_SQL),
    "fill_features": (transactions.fill_features, transactions.FILL_FEATURES_SQL),
    "assemble_features": (transactions.assemble_features, transactions.ASSEMBLE_FEATURES_SQL),
    "earliest_transactions": (transactions.earliest_transactions, transactions.EARLIEST_TRANSACTIONS_SQL),
    "flag_rule_metrics": (transactions.flag_rule_metrics, transactions.FLAG_RULE_METRICS_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "accuracy": (evaluation.accuracy, evaluation.ACCURACY_SQL),
    "weighted_metrics": (evaluation.weighted_metrics, evaluation.WEIGHTED_METRICS_SQL),
    "fraud_metrics": (evaluation.fraud_metrics, evaluation.FRAUD_METRICS_SQL),
    "fraud_f2": (evaluation.fraud_f2, evaluation.FRAUD_F2_SQL),
    "threshold_report": (evaluation.threshold_report, evaluation.THRESHOLD_REPORT_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "pr_curve": (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    "aupr": (evaluation.aupr, evaluation.AUPR_SQL),
    "pr_auc": (evaluation.pr_auc, evaluation.PR_AUC_SQL),
    "average_precision": (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
    "best_threshold": (evaluation.best_threshold, evaluation.BEST_THRESHOLD_SQL),
    "metrics_by_split": (evaluation.metrics_by_split, evaluation.METRICS_BY_SPLIT_SQL),
    "baseline_metrics": (evaluation.baseline_metrics, evaluation.BASELINE_METRICS_SQL),
    "metrics_by_type": (evaluation.metrics_by_type, evaluation.METRICS_BY_TYPE_SQL),
    "alert_kpis": (alerts.alert_kpis, alerts.ALERT_KPIS_SQL),
    "recent_alerts": (alerts.recent_alerts, alerts.RECENT_ALERTS_SQL),
    "alert_report": (alerts.alert_report, alerts.ALERT_REPORT_SQL),
    "filter_outcomes": (alerts.filter_outcomes, alerts.FILTER_OUTCOMES_SQL),
    "fraud_probability": (alerts.fraud_probability, alerts.FRAUD_PROBABILITY_SQL),
    "class_weights": (alerts.class_weights, alerts.CLASS_WEIGHTS_SQL),
    "profile_table": (profiling.profile_table, profiling.PROFILE_TABLE_SQL),
    "profile_columns": (profiling.profile_columns, profiling.PROFILE_COLUMNS_SQL),
    "profile_top_values": (profiling.profile_top_values, profiling.PROFILE_TOP_VALUES_SQL),
    "fraud_recipients": (transactions.fraud_recipients, transactions.FRAUD_RECIPIENTS_SQL),
    "store_metrics": (evaluation.store_metrics, evaluation.METRICS_BY_SPLIT_SQL),
    "money_trails": (accounts.money_trails, accounts.MONEY_TRAILS_SQL),
    "account_speed": (accounts.account_speed, accounts.ACCOUNT_SPEED_SQL),
    "fraud_rings": (accounts.fraud_rings, accounts.FRAUD_RINGS_SQL),
    "layout_transactions": (ingest.layout_transactions, ingest.LAYOUT_TRANSACTIONS_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, data):
    fn, sql = CASES[name]
    d = sf_dir(data)
    check_against_sql(fn(spark, d), sql, d)


def test_publish_order_matches_sql(spark):
    d = sf_dir("sf0.01")
    got = ingest.publish_transactions(spark, d).select("txn_id", "publish_order")
    check_against_sql(got, ingest.PUBLISH_ORDER_SQL, d)
