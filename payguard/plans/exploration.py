"""Exploratory reports over the whole, uncapped transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import explore
from payguard.plans.common import DISTINCT_TRANSFERS_SQL, transactions
from payguard.schema import MONEY_COLUMNS


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many transactions are fraud and how many are not."""
    return explore.class_distribution(transactions(spark, data_dir, ["isFraud"]))


CLASS_DISTRIBUTION_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
SELECT isFraud,
       CASE isFraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS class_label,
       CAST(count(*) AS BIGINT) AS count
FROM t GROUP BY isFraud
"""


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many transactions there are of each stored type text."""
    return explore.type_distribution(transactions(spark, data_dir, ["type"]))


TYPE_DISTRIBUTION_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
SELECT type, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY type
"""


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which transaction types carry the fraud."""
    return explore.fraud_by_type(transactions(spark, data_dir, ["type", "isFraud"], where=F.col("isFraud") == 1))


FRAUD_BY_TYPE_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
SELECT type, CAST(count(*) AS BIGINT) AS count FROM t WHERE isFraud = 1 GROUP BY type
"""


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Amount distribution per class over log10 bins shared by both classes."""
    valid = F.col("isFraud").isin(0, 1) & (F.col("amount") > 0) & ~F.isnan("amount")
    return explore.amount_histogram(transactions(spark, data_dir, ["amount", "isFraud"], where=valid), bins)


AMOUNT_HISTOGRAM_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL}),
v AS (SELECT isFraud, log10(amount) AS lg FROM t
      WHERE isFraud IN (0, 1) AND amount > 0 AND NOT isnan(amount)),
r AS (SELECT min(lg) AS lo, max(lg) AS hi, (max(lg) - min(lg)) / 50 AS w FROM v),
b AS (SELECT isFraud, CASE WHEN r.w > 0 THEN least(CAST(floor((lg - r.lo) / r.w) AS INTEGER) + 1, 50) ELSE 1 END AS bin,
             r.lo, r.w FROM v, r)
SELECT isFraud, bin, pow(10.0, lo + (bin - 1) * w) AS bin_low, pow(10.0, lo + bin * w) AS bin_high,
       CAST(count(*) AS BIGINT) AS count
FROM b GROUP BY isFraud, bin, lo, w
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the eight numeric columns, all transactions."""
    return explore.correlation_matrix(transactions(spark, data_dir, explore.CORRELATION_COLUMNS))


def _correlation_sql() -> str:
    cols = explore.CORRELATION_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(regr_count(y, x) AS BIGINT) AS n, "
                f"CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) * regr_syy(y, x) > 0 "
                f"THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr "
                f"FROM (SELECT CASE WHEN isnan(CAST({a} AS DOUBLE)) THEN NULL ELSE CAST({a} AS DOUBLE) END AS x, "
                f"CASE WHEN isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({b} AS DOUBLE) END AS y FROM t)"
            )
    return f"WITH t AS ({DISTINCT_TRANSFERS_SQL})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def unpivot_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money columns in long format, each value offset by one."""
    return explore.unpivot_amounts(transactions(spark, data_dir, MONEY_COLUMNS))


UNPIVOT_AMOUNTS_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT txn_id, '{c}' AS Feature, {c} + 1 AS Value FROM t" for c in MONEY_COLUMNS
)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of each money column (value plus one)."""
    return explore.box_statistics(explore.unpivot_amounts(transactions(spark, data_dir, MONEY_COLUMNS)))


BOX_STATISTICS_SQL = f"""
WITH u AS ({UNPIVOT_AMOUNTS_SQL}),
v AS (SELECT Feature, Value FROM u WHERE Value IS NOT NULL AND NOT isnan(Value)),
q AS (SELECT Feature, CAST(count(*) AS BIGINT) AS n,
             quantile_cont(Value, 0.25) AS q1, quantile_cont(Value, 0.5) AS median,
             quantile_cont(Value, 0.75) AS q3
      FROM v GROUP BY Feature)
SELECT q.Feature, q.n, q.q1, q.median, q.q3,
       min(v.Value) FILTER (WHERE v.Value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.Value) FILTER (WHERE v.Value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.Value < q.q1 - 1.5 * (q.q3 - q.q1)
                              OR v.Value > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM v JOIN q USING (Feature)
GROUP BY q.Feature, q.n, q.q1, q.median, q.q3
"""


def approx_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics with sketch quartiles (rank error under 0.1%), for very large tables."""
    return explore.approx_box_statistics(explore.unpivot_amounts(transactions(spark, data_dir, MONEY_COLUMNS)))
