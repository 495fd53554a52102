"""Dashboard and analyst views over stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.functions.columns import fraud_probability as p_fraud
from payguard.operators import alerts, sampling
from payguard.operators.dedupe import distinct_transactions
from payguard.sources.tables import read_predictions, read_transfers


def alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers per model run and split: scored, predicted fraud, actual fraud, alert rate."""
    return alerts.alert_kpis(read_predictions(spark, data_dir), ["model", "split"])


ALERT_KPIS_SQL = """
SELECT model, split, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE predicted_isFraud = 1.0) AS BIGINT) AS predicted_fraud,
       CAST(count(*) FILTER (WHERE actual_isFraud = 1) AS BIGINT) AS actual_fraud,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_isFraud = 1.0) / count(*) * 100.0 ELSE 0.0 END AS alert_rate
FROM predictions GROUP BY model, split
"""


def recent_alerts(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The 50 most recent predicted frauds of the forest's test predictions, with balance gaps."""
    p = read_predictions(spark, data_dir).where((F.col("model") == "forest") & (F.col("split") == "test"))
    r = alerts.recent_alerts(p, k)
    return r.select(
        "txn_id", "step", "typeIndex", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
        "actual_isFraud", "fraud_probability", "sender_gap", "recipient_gap",
    )


RECENT_ALERTS_SQL = """
SELECT txn_id, step, typeIndex, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, actual_isFraud,
       probability[2] AS fraud_probability, oldbalanceOrg - amount - newbalanceOrig AS sender_gap,
       oldbalanceDest + amount - newbalanceDest AS recipient_gap
FROM predictions WHERE model = 'forest' AND split = 'test' AND predicted_isFraud = 1.0
ORDER BY step DESC, txn_id DESC LIMIT 50
"""


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every predicted fraud with its accounts, type, balance gaps and whether it was real."""
    preds = read_predictions(spark, data_dir).where(F.col("predicted_isFraud") == 1.0)
    txns = distinct_transactions(read_transfers(spark, data_dir), ["type", "nameOrig", "nameDest"])
    # Alerts are a small share of predictions; the transaction side is de-duplicated and
    # projected to four columns before the join. Adaptive execution picks the strategy
    # from runtime sizes and splits skewed partitions.
    j = preds.join(txns, "txn_id", "left")
    j = alerts.with_gaps(j)
    return j.select(
        "txn_id", "model", "split", "step", "type", "nameOrig", "nameDest", "amount",
        p_fraud("probability").alias("fraud_probability"), "sender_gap", "recipient_gap",
        F.when(F.col("actual_isFraud") == 1, F.lit("confirmed")).otherwise(F.lit("false_alarm")).alias("outcome"),
    )


ALERT_REPORT_SQL = """
WITH t AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
SELECT p.txn_id, p.model, p.split, p.step, t.type, t.nameOrig, t.nameDest, p.amount, p.probability[2] AS fraud_probability,
       p.oldbalanceOrg - p.amount - p.newbalanceOrig AS sender_gap, p.oldbalanceDest + p.amount - p.newbalanceDest AS recipient_gap,
       CASE WHEN p.actual_isFraud = 1 THEN 'confirmed' ELSE 'false_alarm' END AS outcome
FROM predictions p LEFT JOIN t ON p.txn_id = t.txn_id WHERE p.predicted_isFraud = 1.0
"""


def filter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions selected by outcome: alerts, caught frauds and missed frauds."""
    r = alerts.filter_outcomes(read_predictions(spark, data_dir))
    return r.select(
        "txn_id", "model", "split", "outcome", "step", "amount", "actual_isFraud", "predicted_isFraud",
        p_fraud("probability").alias("fraud_probability"),
    )


FILTER_OUTCOMES_SQL = """
WITH o AS (
  SELECT *, 'alert' AS outcome FROM predictions WHERE predicted_isFraud = 1.0 UNION ALL
  SELECT *, 'true_positive' FROM predictions WHERE predicted_isFraud = 1.0 AND actual_isFraud = 1 UNION ALL
  SELECT *, 'missed_fraud' FROM predictions WHERE predicted_isFraud = 0.0 AND actual_isFraud = 1)
SELECT txn_id, model, split, outcome, step, amount, actual_isFraud, predicted_isFraud, probability[2] AS fraud_probability FROM o
"""


def fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """p(fraud) of each stored prediction."""
    return read_predictions(spark, data_dir).select("txn_id", "model", p_fraud("probability").alias("fraud_probability"))


FRAUD_PROBABILITY_SQL = "SELECT txn_id, model, probability[2] AS fraud_probability FROM predictions"


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the forest's training split."""
    p = read_predictions(spark, data_dir).where((F.col("model") == "forest") & (F.col("split") == "train"))
    p = p.select("txn_id", F.col("actual_isFraud").alias("label"))
    return sampling.class_weights(p, "label").select("txn_id", "label", "classWeight")


CLASS_WEIGHTS_SQL = """
WITH p AS (SELECT txn_id, actual_isFraud AS label FROM predictions WHERE model = 'forest' AND split = 'train'),
c AS (SELECT label, count(*) AS nc FROM p GROUP BY label),
n AS (SELECT sum(nc) AS n FROM c)
SELECT p.txn_id, p.label, n.n / (2.0 * c.nc) AS classWeight FROM p JOIN c USING (label), n
"""
