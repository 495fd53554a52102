"""Alert views over scored transactions for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.columns import fraud_probability, recipient_gap, sender_gap

OUTCOMES = ("alert", "true_positive", "missed_fraud")


def alert_kpis(preds: DataFrame, group_cols: list[str], actual: str = "actual_isFraud", predicted: str = "predicted_isFraud") -> DataFrame:
    """Scored, predicted-fraud and actual-fraud counts and the alert rate in percent."""
    agg = preds.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(predicted) == 1.0).alias("predicted_fraud"),
        F.count_if(F.col(actual) == 1).alias("actual_fraud"),
    )
    rate = F.when(F.col("total") > 0, F.col("predicted_fraud") / F.col("total") * 100.0).otherwise(F.lit(0.0))
    return agg.select(*group_cols, *[F.col(c).cast("long") for c in ["total", "predicted_fraud", "actual_fraud"]], rate.alias("alert_rate"))


def with_gaps(df: DataFrame) -> DataFrame:
    """Add the sender and recipient balance gaps that explain an alert."""
    return df.withColumns({"sender_gap": sender_gap(), "recipient_gap": recipient_gap()})


def recent_alerts(preds: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` latest predicted frauds by step, then txn_id (both descending).

    A top-k sort: each task keeps its own first ``k`` rows, so at most
    ``k * tasks`` rows meet in the final merge whatever the table size.
    """
    alerts = preds.where(F.col("predicted_isFraud") == 1.0)
    top = alerts.orderBy(F.col("step").desc(), F.col("txn_id").desc()).limit(k)
    return with_gaps(top.withColumn("fraud_probability", fraud_probability("probability")))


def filter_outcomes(preds: DataFrame) -> DataFrame:
    """One row per stored prediction and matching outcome (alert, true_positive, missed_fraud)."""
    p, a = F.col("predicted_isFraud"), F.col("actual_isFraud")
    tags = F.filter(
        F.array(
            F.when(p == 1.0, F.lit("alert")),
            F.when((p == 1.0) & (a == 1), F.lit("true_positive")),
            F.when((p == 0.0) & (a == 1), F.lit("missed_fraud")),
        ),
        lambda x: x.isNotNull(),
    )
    return preds.withColumn("outcome", F.explode(tags))
