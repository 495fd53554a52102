"""Running totals and order statistics without a single-task window.

A window ordered over a whole group puts that group in one task. Here the order
column is first cut into value ranges at approximate quantiles (the boundaries only
balance the work, they never change a result). Each range is summed, the ranges'
totals are turned into offsets on a table of (group, range) rows, and the running
sum inside each range is a window over that range only.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.session import checkpointed

DEFAULT_BUCKETS = None
MAX_BUCKETS = 1 << 15
# Ranges in which percentiles are looked for. Groups share them, so each group's values fall in only some.
PERCENTILE_RANGES = 1 << 10


def default_buckets(df: DataFrame) -> int:
    """Value ranges to cut an order into: four per shuffle partition (so every task gets a
    few ranges), between 16 and 32768. More partitions on a bigger cluster mean smaller
    ranges per task."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(16, min(MAX_BUCKETS, 4 * parts))


def quantile_splits(df: DataFrame, col: str, buckets: int | None = DEFAULT_BUCKETS) -> list[float]:
    """Strictly increasing split points from approximate quantiles of ``col``.

    One distributed pass with a bounded sketch per task; only ``buckets`` numbers
    come back to the driver.
    """
    return splits_by_column(df, [col], buckets)[0]


def splits_by_column(df: DataFrame, columns: list[str], buckets: int | None = DEFAULT_BUCKETS, rank_error: float | None = None) -> list[list[float]]:
    """The :func:`quantile_splits` of several columns, from one pass over all of them.

    A larger ``rank_error`` makes the ranges less even and each task's sketches smaller.
    """
    if buckets is None:
        buckets = default_buckets(df)
    if buckets <= 1:
        return [[-math.inf, math.inf] for _ in columns]
    probs = [i / buckets for i in range(1, buckets)]
    found = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).approxQuantile(columns, probs, rank_error or 1.0 / (4 * buckets))
    return [[-math.inf, *sorted({q for q in qs if q is not None and math.isfinite(q)}), math.inf] for qs in found]


def value_range(df: DataFrame, value_col: str, splits: list[float], out: str) -> DataFrame:
    """Add ``out``: the number of the range between ``splits`` that a double column falls into."""
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=value_col, outputCol=out, handleInvalid="keep").transform(df)


def interleaved(x: Column, y: Column, bits: int) -> Column:
    """Place on the Z-order curve of a cell in a grid of ``2^bits`` columns and rows.

    Neighbouring places are mostly neighbouring cells, so a run of them covers little of either axis.
    """
    place = F.lit(0).cast("long")
    for i in range(bits):
        for shift, axis in enumerate((x, y)):
            bit = F.shiftright(axis, i).bitwiseAND(F.lit(1)).cast("long")
            place = place.bitwiseOR(F.shiftleft(bit, 2 * i + shift))
    return place


def number_rows(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Number all rows from 1 in ``order``, which may have any number of equal leading values.

    Rows are range-partitioned on the whole order, so a single hot value spreads over tasks if the
    later columns tell its rows apart. The partitions' sizes, one row each, give the offsets.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = checkpointed(df.repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id()))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    # One row per partition, so it may be broadcast.
    return placed.join(F.broadcast(offsets), "__part").withColumn(out, F.col("__before") + within).drop("__part", "__before")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    descending: bool = False,
    tie_cols: list[str] | None = None,
    splits: list[float] | None = None,
    buckets: int | None = DEFAULT_BUCKETS,
    prefix: str = "cum_",
    total_prefix: str = "total_",
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same group that come at or before
    this row in ``order_col`` order (then ``tie_cols``), and ``total_<c>``: the group's sum.

    ``order_col`` must be numeric and not null/NaN. Pass ``splits`` (from
    :func:`quantile_splits` on any sample of the order values) to avoid the extra
    quantile pass over ``df``.
    """
    tie_cols = tie_cols or []
    if splits is None:
        splits = quantile_splits(df, order_col, buckets)
    x = df.withColumn("__rt_ord", F.col(order_col).cast("double"))
    x = value_range(x, "__rt_ord", splits, "__bucket").drop("__rt_ord").withColumn("__bucket", F.col("__bucket").cast("int"))

    totals = x.groupBy(*group_cols, "__bucket").agg(*[F.sum(c).alias(f"__bt_{c}") for c in sum_cols])
    border = F.col("__bucket").desc() if descending else F.col("__bucket").asc()
    before = Window.partitionBy(*group_cols).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        "__bucket",
        *[F.coalesce(F.sum(f"__bt_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in sum_cols],
        *[F.sum(f"__bt_{c}").over(whole).alias(f"{total_prefix}{c}") for c in sum_cols],
    )
    keys = [*group_cols, "__bucket"]
    # A given number of partitions keeps adaptive execution from merging many ranges into one task's sort.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = _null_safe_join(x, offsets, keys).repartition(parts, *keys)

    o = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = (
        Window.partitionBy(*group_cols, "__bucket")
        .orderBy(o, *[F.col(t) for t in tie_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.withColumns(
        {f"{prefix}{c}": F.col(f"__off_{c}") + F.sum(c).over(within) for c in sum_cols}
    ).drop("__bucket", *[f"__off_{c}" for c in sum_cols])


def narrowed_counts(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    range_col: str,
    sum_cols: list[str],
    mark_open: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sums of ``sum_cols`` per group and value, with values kept apart only in the ranges that matter.

    ``range_col`` numbers value ranges in rising order and is null for a null value. ``mark_open`` gets one row per
    group and range, with the sums below the range (``before_<c>``), up to its end (``upto_<c>``) and over the
    group (``total_<c>``), and adds the flag ``open``. All values of a range that isn't open count at
    its largest value. So running totals stay exact at every value that is left, and most rows fold before the shuffle.
    """
    keys = [*group_cols, range_col]
    ranges = df.where(F.col(range_col).isNotNull()).groupBy(*keys).agg(
        F.max(value_col).alias("__top"), *[F.sum(c).alias(f"__in_{c}") for c in sum_cols]
    )
    group = Window.partitionBy(*group_cols)
    upto = group.orderBy(range_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.select(
        "*", *[F.sum(f"__in_{c}").over(upto).alias(f"upto_{c}") for c in sum_cols], *[F.sum(f"__in_{c}").over(group).alias(f"total_{c}") for c in sum_cols]
    )
    ranges = mark_open(ranges.withColumns({f"before_{c}": F.col(f"upto_{c}") - F.col(f"__in_{c}") for c in sum_cols}))
    # One row per group and range at most, however long the table is.
    placed = _null_safe_join(df, F.broadcast(ranges.select(*keys, "__top", "open")), keys, "left")
    value = F.when(F.col("open"), F.col(value_col)).otherwise(F.col("__top"))
    return placed.withColumn(value_col, value).groupBy(*group_cols, value_col).agg(*[F.sum(c).alias(c) for c in sum_cols])


def exact_percentiles(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: dict[str, float],
    buckets: int | None = PERCENTILE_RANGES,
    count_col: str | None = None,
) -> DataFrame:
    """Exact percentiles per group with linear interpolation at position ``p * (n - 1)``.

    Values are first counted in ranges, which tell where each percentile lies. Only the values of
    those ranges are ranked with :func:`running_totals`. The value at 0-based
    rank r is the smallest value whose inclusive running count exceeds r. Pass
    ``count_col`` when ``values`` already holds one row per distinct value with its count.
    Returns one row per group with ``n`` and one column per entry of ``probs``.
    Null and NaN values are ignored.
    """
    weight = F.col(count_col) if count_col else F.lit(1)
    clean = values.select(*group_cols, F.col(value_col).cast("double").alias("__v"), weight.alias("__n")).where(
        F.col("__v").isNotNull() & ~F.isnan("__v")
    )
    n = F.col("total___n")
    positions = {name: F.lit(float(p)) * (n - 1) for name, p in probs.items()}

    def mark_open(ranges: DataFrame) -> DataFrame:
        ranks = [rank(pos) for pos in positions.values() for rank in (F.floor, F.ceil)]
        return ranges.withColumn("open", reduce(or_, [(F.col("before___n") <= r) & (F.col("upto___n") > r) for r in ranks]))

    splits = quantile_splits(clean, "__v", buckets)
    counts = checkpointed(narrowed_counts(value_range(clean, "__v", splits, "__range"), group_cols, "__v", "__range", ["__n"], mark_open))
    ranked = running_totals(counts, group_cols, "__v", ["__n"])
    aggs: list[Column] = []
    for name, pos in positions.items():
        lo = F.floor(pos)
        hi = F.ceil(pos)
        v_lo = F.min(F.when(F.col("cum___n") > lo, F.col("__v")))
        v_hi = F.min(F.when(F.col("cum___n") > hi, F.col("__v")))
        frac = F.first(pos - lo)
        aggs.append((v_lo + frac * (v_hi - v_lo)).alias(name))
    return ranked.groupBy(*group_cols).agg(F.first(n).cast("long").alias("n"), *aggs)


def rank_cutoff(df: DataFrame, order_col: str, tie_col: str, k: int, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Rows whose position in (``order_col``, ``tie_col``) ascending order is below ``k``.

    Exact and distributed: each row's position is a running count, so no task ever holds
    more than one value range.
    """
    counted = df.withColumn("__one", F.lit(1))
    ranked = running_totals(counted, [], order_col, ["__one"], tie_cols=[tie_col], buckets=buckets)
    return ranked.where(F.col("cum___one") <= k).drop("__one", "cum___one", "total___one")


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_col: Column | None = None,
    salt_buckets: int = 256,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered from 1.

    Two rounds keep any one task small: rows are first ranked inside (group, salt)
    sub-groups and only each sub-group's first ``k`` survive, so the final per-group
    window sees at most ``salt_buckets * k`` rows.
    """
    salt = salt_col if salt_col is not None else F.pmod(F.xxhash64(*[c for c in df.columns]), F.lit(salt_buckets))
    pre = df.withColumn("__salt", salt)
    w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    pre = pre.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1", "__salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
