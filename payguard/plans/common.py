"""Shared table preparation for the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from payguard.operators.dedupe import distinct_transactions
from payguard.sources.tables import read_transfers

# SQL prelude: one row per transaction of the stored table (copies share a txn_id).
DISTINCT_TRANSFERS_SQL = "SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY txn_id) = 1"


def transactions(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None, where: Column | None = None, tasks: int | None = None
) -> DataFrame:
    """One row per transaction, carrying only ``columns`` (plus ``txn_id``), in ``tasks`` partitions if given.

    ``where`` is applied before de-duplication: copies of a transaction are identical,
    so the result is the same, and the predicate reaches the Parquet scan (Catalyst
    cannot push a filter on other columns below the de-duplicating aggregate).
    """
    raw = read_transfers(spark, data_dir)
    if where is not None:
        raw = raw.where(where)
    return distinct_transactions(raw, columns, tasks=tasks)
