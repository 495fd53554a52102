"""Reports on accounts: trails of stolen money and the recent history of both sides of a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import accounts
from payguard.plans.common import DISTINCT_TRANSFERS_SQL, transactions


def _account_sql(column: str) -> str:
    return f"translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def money_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose recipient cashes out within a day, the way stolen money leaves the system."""
    columns = ["step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    return accounts.money_trails(transactions(spark, data_dir, columns, F.col("type").isin("TRANSFER", "CASH_OUT")))


MONEY_TRAILS_SQL = f"""
WITH t AS (SELECT *, {_account_sql('nameOrig')} AS s, {_account_sql('nameDest')} AS r FROM ({DISTINCT_TRANSFERS_SQL}))
SELECT a.txn_id AS transfer_id, b.txn_id AS cash_out_id, a.r AS account, a.s AS sender, b.r AS cashed_to,
       a.step AS transfer_step, b.step AS cash_out_step, a.amount AS transfer_amount, b.amount AS cash_out_amount,
       a.isFraud AS transfer_isFraud, b.isFraud AS cash_out_isFraud
FROM t a JOIN t b ON a.r = b.s AND (b.step > a.step OR b.step = a.step AND b.txn_id > a.txn_id) AND b.step <= a.step + 24
WHERE a.type = 'TRANSFER' AND b.type = 'CASH_OUT'
"""


def account_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much a transaction's sender has just sent and its recipient has just received."""
    return accounts.account_speed(transactions(spark, data_dir, ["step", "amount", "nameOrig", "nameDest"]))


ACCOUNT_SPEED_SQL = f"""
WITH t AS (
    SELECT txn_id, step, CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS a,
           {_account_sql('nameOrig')} AS s, {_account_sql('nameDest')} AS r FROM ({DISTINCT_TRANSFERS_SQL})
), sent AS (
    SELECT i.txn_id, count(*) AS n, sum(j.a) AS a FROM t i JOIN t j ON i.s = j.s
     AND (j.step < i.step OR j.step = i.step AND j.txn_id < i.txn_id) AND j.step >= i.step - 24 GROUP BY 1
), received AS (
    SELECT i.txn_id, count(*) AS n, sum(j.a) AS a, count(DISTINCT j.s) AS senders FROM t i JOIN t j ON i.r = j.r
     AND (j.step < i.step OR j.step = i.step AND j.txn_id < i.txn_id) AND j.step >= i.step - 24 GROUP BY 1
)
SELECT t.txn_id, t.step,
       CASE WHEN step IS NOT NULL THEN coalesce(sent.n, 0) END AS sent_count,
       CASE WHEN step IS NOT NULL THEN coalesce(sent.a, 0) END AS sent_amount,
       CASE WHEN step IS NOT NULL THEN coalesce(received.n, 0) END AS received_count,
       CASE WHEN step IS NOT NULL THEN coalesce(received.a, 0) END AS received_amount,
       CASE WHEN step IS NOT NULL THEN coalesce(senders, 0) END AS received_senders
FROM t LEFT JOIN sent USING (txn_id) LEFT JOIN received USING (txn_id)
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts that fraudulent transactions link, with their size and money."""
    return accounts.fraud_rings(transactions(spark, data_dir, ["amount", "nameOrig", "nameDest"], F.col("isFraud") == 1))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE f AS (
    SELECT {_account_sql('nameOrig')} AS a, {_account_sql('nameDest')} AS b,
           CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount
    FROM ({DISTINCT_TRANSFERS_SQL}) WHERE isFraud = 1
), link AS (SELECT a, b FROM f UNION SELECT b, a FROM f),
reach AS (SELECT a, a AS b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
ring AS (SELECT a AS account, min(b) AS ring FROM reach GROUP BY a),
totals AS (SELECT ring, count(*) AS n, sum(amount) AS amount FROM f JOIN ring ON f.a = ring.account GROUP BY ring),
sizes AS (SELECT ring, count(*) AS n FROM ring GROUP BY ring)
SELECT account, ring, (SELECT count(*) FROM f WHERE f.a = account) AS frauds_sent, (SELECT count(*) FROM f WHERE f.b = account) AS frauds_received,
       sizes.n AS ring_accounts, totals.n AS ring_frauds, totals.amount AS ring_amount
FROM ring JOIN sizes USING (ring) JOIN totals USING (ring)
"""
