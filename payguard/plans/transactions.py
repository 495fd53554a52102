"""Per-transaction reports: de-duplication, features, filters, samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.functions.columns import (
    amount_balance_ratio as ratio_expr,
    dest_balance_error,
    origin_balance_error,
    recipient_gap,
    sender_gap,
    type_index,
)
from payguard.operators import features, sampling
from payguard.operators.dedupe import dedupe_with_copies
from payguard.plans.common import DISTINCT_TRANSFERS_SQL, transactions
from payguard.schema import FEATURE_COLUMNS, MODEL_INPUT_COLUMNS, TRANSFERS_COLUMNS
from payguard.sources.tables import read_transfers


def dedupe_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction with the number of stored copies it had."""
    return dedupe_with_copies(read_transfers(spark, data_dir))


DEDUPE_TRANSFERS_SQL = """
SELECT txn_id, first(step) AS step, first(type) AS type, first(amount) AS amount, first(nameOrig) AS nameOrig,
       first(oldbalanceOrg) AS oldbalanceOrg, first(newbalanceOrig) AS newbalanceOrig, first(nameDest) AS nameDest,
       first(oldbalanceDest) AS oldbalanceDest, first(newbalanceDest) AS newbalanceDest, first(isFraud) AS isFraud,
       first(isFlaggedFraud) AS isFlaggedFraud, first(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM transfers GROUP BY txn_id
"""


def filter_class(spark: SparkSession, data_dir: str, cls: int = 1) -> DataFrame:
    """The fraud transactions (or another class) with all stored columns."""
    return transactions(spark, data_dir, TRANSFERS_COLUMNS, where=F.col("isFraud") == F.lit(cls))


FILTER_CLASS_SQL = f"WITH t AS ({DISTINCT_TRANSFERS_SQL}) SELECT * FROM t WHERE isFraud = 1"


def encode_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's fixed numeric type code."""
    return transactions(spark, data_dir, ["type"]).select("txn_id", "type", type_index("type").alias("typeIndex"))


_TYPE_INDEX_SQL = (
    "CASE type WHEN 'CASH_OUT' THEN 0.0 WHEN 'PAYMENT' THEN 1.0 WHEN 'CASH_IN' THEN 2.0 "
    "WHEN 'TRANSFER' THEN 3.0 WHEN 'DEBIT' THEN 4.0 ELSE 5.0 END"
)
_RATIO_SQL = "CASE WHEN oldbalanceOrg + 1e-6 = 0 THEN NULL ELSE amount / (oldbalanceOrg + 1e-6) END"

ENCODE_TYPE_SQL = f"WITH t AS ({DISTINCT_TRANSFERS_SQL}) SELECT txn_id, type, CAST({_TYPE_INDEX_SQL} AS DOUBLE) AS typeIndex FROM t"


def balance_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and recipient balance-consistency errors per transaction."""
    t = transactions(spark, data_dir, ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"])
    return t.select("txn_id", origin_balance_error().alias("errorBalanceOrig"), dest_balance_error().alias("errorBalanceDest"))


BALANCE_ERRORS_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
SELECT txn_id, newbalanceOrig + amount - oldbalanceOrg AS errorBalanceOrig,
       oldbalanceDest + amount - newbalanceDest AS errorBalanceDest FROM t
"""


def amount_balance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount moved relative to the sender's opening balance."""
    t = transactions(spark, data_dir, ["amount", "oldbalanceOrg"])
    return t.select("txn_id", ratio_expr().alias("amountToBalanceRatio"))


AMOUNT_BALANCE_RATIO_SQL = f"WITH t AS ({DISTINCT_TRANSFERS_SQL}) SELECT txn_id, {_RATIO_SQL} AS amountToBalanceRatio FROM t"


def balance_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each transaction's sender and recipient balances fail to account for."""
    t = transactions(
        spark, data_dir, ["step", "type", "amount", "nameOrig", "nameDest", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
    )
    return t.select(
        "txn_id", "step", "type", "amount", "nameOrig", "nameDest",
        sender_gap().alias("sender_gap"), recipient_gap().alias("recipient_gap"),
    )


BALANCE_DISCREPANCY_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
SELECT txn_id, step, type, amount, nameOrig, nameDest,
       oldbalanceOrg - amount - newbalanceOrig AS sender_gap,
       oldbalanceDest + amount - newbalanceDest AS recipient_gap FROM t
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven model features and the label, unfilled, one row per transaction."""
    return features.feature_table(transactions(spark, data_dir, MODEL_INPUT_COLUMNS))


FEATURE_TABLE_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
SELECT txn_id, step, CAST({_TYPE_INDEX_SQL} AS DOUBLE) AS typeIndex, amount, oldbalanceOrg, newbalanceOrig,
       oldbalanceDest, newbalanceDest, isFlaggedFraud,
       newbalanceOrig + amount - oldbalanceOrg AS errorBalanceOrig,
       oldbalanceDest + amount - newbalanceDest AS errorBalanceDest,
       {_RATIO_SQL} AS amountToBalanceRatio, isFraud AS label
FROM t
"""


def _filled_sql(c: str, cast: str) -> str:
    return f"CAST(CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0 ELSE {c} END AS {cast}) AS {c}"


_INT_FEATURES = {"step", "isFlaggedFraud"}

FILL_FEATURES_SQL = (
    f"WITH f AS ({FEATURE_TABLE_SQL}) SELECT txn_id, "
    + ", ".join(_filled_sql(c, "INTEGER" if c in _INT_FEATURES else "DOUBLE") for c in FEATURE_COLUMNS)
    + ", label FROM f"
)


def fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with null and NaN features set to zero after derivation."""
    return features.fill_features(features.feature_table(transactions(spark, data_dir, MODEL_INPUT_COLUMNS)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors for training; rows with a null or NaN feature are dropped."""
    ft = features.feature_table(transactions(spark, data_dir, MODEL_INPUT_COLUMNS))
    return features.assemble_features(ft).select("txn_id", "features", "label")


ASSEMBLE_FEATURES_SQL = (
    f"WITH f AS ({FEATURE_TABLE_SQL}) SELECT txn_id, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS)
    + "] AS features, label FROM f WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in FEATURE_COLUMNS)
)


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 train/validation/test assignment of every transaction."""
    return sampling.split_dataset(transactions(spark, data_dir, [])).select("txn_id", "split")


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded 10% Bernoulli sample of transactions."""
    t = transactions(spark, data_dir, ["step", "type", "amount", "isFraud"])
    return sampling.sample_rows(t, fraction, seed)


def cap_majority(spark: SparkSession, data_dir: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """At most ``cap`` normal transactions, chosen repeatably."""
    return sampling.cap_majority(transactions(spark, data_dir, TRANSFERS_COLUMNS), cap)


def modelling_population(spark: SparkSession, data_dir: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """All fraud plus the capped normal transactions: the rows the models learn from."""
    return sampling.modelling_population(transactions(spark, data_dir, TRANSFERS_COLUMNS), cap)


def earliest_transactions(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The first ``k`` transactions by step (nulls first), then txn_id."""
    t = transactions(spark, data_dir, ["step", "type", "amount", "nameOrig", "nameDest", "isFraud"])
    # A top-k sort keeps at most k rows per task; the numbering runs over those k rows only.
    top = t.orderBy(F.col("step").asc_nulls_first(), F.col("txn_id").asc()).limit(k)
    w = Window.orderBy(F.col("step").asc_nulls_first(), F.col("txn_id").asc())
    return top.select(
        F.row_number().over(w).alias("rn"), "txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"
    )


EARLIEST_TRANSACTIONS_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY step ASC NULLS FIRST, txn_id) AS INTEGER) AS rn,
       txn_id, step, type, amount, nameOrig, nameDest, isFraud
FROM t ORDER BY step ASC NULLS FIRST, txn_id LIMIT 1000
"""


def flag_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the upstream fraud flag alone finds fraud, over labelled transactions."""
    t = transactions(spark, data_dir, ["isFraud", "isFlaggedFraud"], where=F.col("isFraud").isNotNull())
    label, flag = F.col("isFraud"), F.col("isFlaggedFraud")
    counts = t.agg(
        F.count_if((label == 1) & (flag == 1)).alias("tp"),
        F.count_if((label == 0) & (flag == 1)).alias("fp"),
        F.count_if((label == 1) & (flag == 0)).alias("fn"),
        F.count_if((label == 0) & (flag == 0)).alias("tn"),
    )
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    out = counts.select(*[F.col(c).cast("long") for c in ["tp", "fp", "fn", "tn"]], p.alias("precision"), r.alias("recall"))
    return out.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    )


FLAG_RULE_METRICS_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL}),
c AS (SELECT CAST(count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 0) AS BIGINT) AS fn,
             CAST(count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 0) AS BIGINT) AS tn
      FROM t WHERE isFraud IS NOT NULL),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def fraud_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that received fraud money: its senders and amounts, beside all they received.

    Accounts are compared without surrounding blanks and with a to z in upper case. One aggregation,
    partly done before the shuffle, so an account that receives a tenth of all rows is no hot spot.
    """
    small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    account = lambda c: F.translate(F.trim(c), small, large)
    txns = transactions(spark, data_dir, ["nameOrig", "nameDest", "amount", "isFraud", "step"])
    rows = txns.select(account("nameDest").alias("account"), account("nameOrig").alias("sender"), "amount", "isFraud", "step")
    fraud = F.col("isFraud") == 1
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    per = rows.groupBy("account").agg(
        F.count_if(fraud).alias("n_frauds"),
        F.count_distinct(F.when(fraud, F.col("sender"))).alias("n_senders"),
        F.coalesce(F.sum(F.when(fraud, amount)), F.lit(0.0)).alias("fraud_amount"),
        F.min(F.when(fraud, F.col("step"))).alias("first_step"),
        F.max(F.when(fraud, F.col("step"))).alias("last_step"),
        F.count(F.lit(1)).alias("n_received"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("received_amount"),
    )
    return per.where("n_frauds > 0")


FRAUD_RECIPIENTS_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL}),
r AS (
  SELECT translate(trim(nameDest, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS account,
    translate(trim(nameOrig, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sender,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, isFraud, step
  FROM t)
SELECT account, count(*) FILTER (isFraud = 1) AS n_frauds, count(DISTINCT sender) FILTER (isFraud = 1) AS n_senders,
  coalesce(sum(amount) FILTER (isFraud = 1), 0.0) AS fraud_amount, min(step) FILTER (isFraud = 1) AS first_step,
  max(step) FILTER (isFraud = 1) AS last_step, count(*) AS n_received, coalesce(sum(amount), 0.0) AS received_amount
FROM r GROUP BY account HAVING count(*) FILTER (isFraud = 1) > 0
"""
