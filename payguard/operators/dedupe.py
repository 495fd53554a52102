"""One row per transaction.

The loader sometimes writes a transaction twice; the copies are identical and share
a ``txn_id``. Reports count transactions, not stored rows, so they start here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_transactions(df: DataFrame, columns: list[str] | None = None, key: str = "txn_id", tasks: int | None = None) -> DataFrame:
    """Keep one stored row per ``key``.

    Only ``columns`` (plus the key) are carried through the shuffle, so a report that
    needs two columns shuffles two columns. Copies are identical, so which copy
    survives does not matter, and comparing whole rows lets Spark aggregate by hash.

    Adaptive execution merges the result into few tasks. Give the number of ``tasks`` to keep
    if each row takes much more memory in the next step.
    """
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        df = df.select(*keep)
    if tasks:
        df = df.repartition(tasks, key)
    return df.distinct()


def dedupe_with_copies(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per ``key`` with its stored values and ``copies`` = number of stored rows.

    A single hash aggregation on the key: partial aggregation folds copies that sit in
    the same input split before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in others],
        F.count(F.lit(1)).alias("copies"),
    ).select(key, *others, "copies")
