"""Profiles of the stored transaction table exactly as stored (copies included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.operators import history, profile
from payguard.schema import TRANSFERS_SCHEMA
from payguard.session import join_path, work_dir
from payguard.sources.tables import read_transfers

_KINDS = {f.name: profile.column_kind(f.dataType) for f in TRANSFERS_SCHEMA.fields}


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset overview: rows, columns, missing cells and duplicate rows."""
    return profile.profile_table(read_transfers(spark, data_dir))


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if _KINDS[c] == "double" else f"({c} IS NULL)"


PROFILE_TABLE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, {len(_KINDS)} AS n_columns,
       CAST(coalesce(sum({' + '.join(f'CASE WHEN {_missing_sql(c)} THEN 1 ELSE 0 END' for c in _KINDS)}), 0) AS BIGINT) AS missing_cells,
       CASE WHEN count(*) > 0 THEN sum({' + '.join(f'CASE WHEN {_missing_sql(c)} THEN 1 ELSE 0 END' for c in _KINDS)}) / (count(*) * {len(_KINDS)}) ELSE 0.0 END AS missing_share,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)) AS BIGINT) AS duplicate_rows
FROM transfers
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile with exact distinct counts and quartiles."""
    return profile.profile_columns(read_transfers(spark, data_dir))


def _profile_column_sql(c: str) -> str:
    k = _KINDS[c]
    pres = f"NOT {_missing_sql(c)}"
    num = k in ("int", "double")
    x = f"CAST({c} AS DOUBLE)"
    nz = f"CAST(count(*) FILTER (WHERE {pres} AND {c} = 0) AS BIGINT)" if num else "CAST(NULL AS BIGINT)"
    nn = f"CAST(count(*) FILTER (WHERE {pres} AND {c} < 0) AS BIGINT)" if num else "CAST(NULL AS BIGINT)"
    stat = (lambda f: f"{f}({x}) FILTER (WHERE {pres})") if num else (lambda f: "CAST(NULL AS DOUBLE)")
    q = (lambda p: f"quantile_cont({x}, {p}) FILTER (WHERE {pres})") if num else (lambda p: "CAST(NULL AS DOUBLE)")
    ln = (lambda f: f"CAST({f}(length({c})) FILTER (WHERE {pres}) AS INTEGER)") if k == "string" else (lambda f: "CAST(NULL AS INTEGER)")
    nd = f"count(DISTINCT {c}) FILTER (WHERE {pres})"
    return f"""SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS n_missing,
      CAST({nd} AS BIGINT) AS n_distinct, {nz} AS n_zeros, {nn} AS n_negative, {stat('min')} AS min, {stat('max')} AS max,
      {stat('avg')} AS mean, {stat('stddev_samp')} AS stddev, {q(0.25)} AS p25, {q(0.5)} AS p50, {q(0.75)} AS p75,
      {ln('min')} AS min_length, {ln('max')} AS max_length, {nd} = 1 AS is_constant,
      ({nd} = count(*) FILTER (WHERE {pres}) AND count(*) FILTER (WHERE {_missing_sql(c)}) = 0) AS is_unique
    FROM transfers"""


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_profile_column_sql(c) for c in _KINDS)


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column missing counts, estimated distinct counts and sketch quartiles for very large tables."""
    return profile.approx_profile_columns(read_transfers(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent values of each column with their share of all rows."""
    return profile.top_values(read_transfers(spark, data_dir), k)


def _text_sql(c: str) -> str:
    k = _KINDS[c]
    if k == "int":
        return f"CAST({c} AS VARCHAR)"
    if k == "double":
        return (
            f"CASE WHEN isnan({c}) THEN 'NaN' WHEN CAST({c} AS VARCHAR) NOT LIKE '%e%' THEN CAST({c} AS VARCHAR) "
            f"ELSE regexp_replace(regexp_replace(CAST(TRY_CAST({c} AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\\.$', '.0') END"
        )
    if k == "timestamp":
        return f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')"
    return c


PROFILE_TOP_VALUES_SQL = (
    "WITH v AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS col, {_text_sql(c)} AS value FROM transfers WHERE {c} IS NOT NULL" for c in _KINDS)
    + "\n), c AS (SELECT col, value, count(*) AS n FROM v GROUP BY col, value)\n"
    + 'SELECT col AS "column", CAST(rk AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS count, '
    + "n / (SELECT count(*) FROM transfers) AS share\n"
    + "FROM (SELECT *, row_number() OVER (PARTITION BY col ORDER BY n DESC, value ASC) AS rk FROM c) WHERE rk <= 10"
)


def record_loads(rows: DataFrame, store: str) -> None:
    """Add the summaries of newly loaded rows to the stored ones."""
    history.summarize_loads(rows).write.mode("append").parquet(store)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table's profile after each day's load, from stored summaries of the loads.

    Run :func:`record_loads` on a new load to bring the profile up to date.
    """
    store = join_path(work_dir(spark, "profiles"), "loads")
    record_loads(read_transfers(spark, data_dir), store)
    return history.profile_by_day(spark.read.parquet(store))
