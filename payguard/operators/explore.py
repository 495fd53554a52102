"""Exploratory summaries of the transaction table, computed over all rows.

Each function takes one row per transaction (see ``operators.dedupe``) and returns a
small aggregate table; nothing is sampled unless the caller composes ``sample_rows``.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.functions.columns import is_missing
from payguard.operators.ordering import exact_percentiles
from payguard.schema import MONEY_COLUMNS
from payguard.session import checkpointed

CLASS_LABELS = {0: "Not Fraud", 1: "Fraud"}

# The eight numeric transaction columns the correlation matrix covers, in display order.
CORRELATION_COLUMNS = [
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
    "step",
]


def class_distribution(txns: DataFrame) -> DataFrame:
    """Transactions per ``isFraud`` value (a null label is its own row), labelled."""
    return txns.groupBy("isFraud").agg(F.count(F.lit(1)).alias("count")).select(
        "isFraud",
        F.when(F.col("isFraud") == 0, F.lit(CLASS_LABELS[0]))
        .when(F.col("isFraud") == 1, F.lit(CLASS_LABELS[1]))
        .alias("class_label"),
        "count",
    )


def type_distribution(txns: DataFrame) -> DataFrame:
    """Transactions per stored type text, grouped exactly as stored (null included)."""
    return txns.groupBy("type").agg(F.count(F.lit(1)).alias("count"))


def filter_class(df: DataFrame, cls: int = 1, label: str = "isFraud") -> DataFrame:
    """Rows of one class; a null label matches no class."""
    return df.where(F.col(label) == F.lit(cls))


def fraud_by_type(txns: DataFrame) -> DataFrame:
    """Fraud transactions per stored type; types without fraud are absent."""
    return type_distribution(filter_class(txns, 1))


def amount_histogram(txns: DataFrame, bins: int = 50) -> DataFrame:
    """Per-class counts over ``bins`` equal-width log10 bins shared by both classes.

    Only positive, non-NaN amounts of rows labelled 0 or 1 count. The bin range comes
    from one global min/max aggregate (two numbers), then counting is a grouped
    aggregate with map-side combine.
    """
    valid = txns.where(F.col("isFraud").isin(0, 1) & (F.col("amount") > 0) & ~F.isnan("amount")).select(
        "isFraud", F.log10("amount").alias("lg")
    )
    row = valid.agg(F.min("lg").alias("lo"), F.max("lg").alias("hi")).first()
    spark = txns.sparkSession
    if row is None or row["lo"] is None:
        return spark.createDataFrame([], "isFraud int, bin int, bin_low double, bin_high double, count bigint")
    lo, hi = float(row["lo"]), float(row["hi"])
    w = (hi - lo) / bins
    if w > 0:
        raw = F.floor((F.col("lg") - F.lit(lo)) / F.lit(w)).cast("int") + 1
        b = F.least(raw, F.lit(bins))
    else:
        b = F.lit(1)
    counted = valid.withColumn("bin", b).groupBy("isFraud", "bin").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        "isFraud",
        "bin",
        F.pow(F.lit(10.0), F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_low"),
        F.pow(F.lit(10.0), F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_high"),
        "count",
    )


def _pair_sums(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(a, b, n, x, y, xx, yy, xy): sums over complete rows for every unordered pair, from one sum per column or product."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)],
        *[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"p{i}_{j}") for i, j in pairs],
    )
    parts = {"n": "n", "x": "s{0}", "y": "s{1}", "xx": "p{0}_{0}", "yy": "p{1}_{1}", "xy": "p{0}_{1}"}
    entry = lambda i, j: F.struct(F.lit(columns[i]).alias("a"), F.lit(columns[j]).alias("b"), *[F.col(c.format(i, j)).alias(name) for name, c in parts.items()])
    return sums.select(F.inline(F.array(*[entry(i, j) for i, j in pairs])))


def _pair_sums_with_gaps(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The same sums where a row counts for the pairs that it has both values of."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    entries = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs])
    x, y = F.col("x"), F.col("y")
    return rows.select(F.inline(entries)).where(x.isNotNull() & y.isNotNull()).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"), F.sum(x * y).alias("xy")
    )


def correlation_matrix(txns: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both values are present.

    Values are taken as distances from their column's mean, so that sums of products stay exact enough
    for large money values. Complete rows, which are nearly all, add to one sum per pair of columns;
    only rows with a null or NaN fan out into pairs. A constant column gives a null.
    """
    txns = checkpointed(txns.select(*[F.when(~is_missing(c), F.col(c).cast("double")).alias(c) for c in columns]))
    means = txns.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in columns]).first()
    moved = txns.select(*[(F.col(c) - F.lit(means[c])).alias(c) for c in columns])
    complete = reduce(and_, [F.col(c).isNotNull() for c in columns])
    per = _pair_sums(moved.where(complete), columns).union(_pair_sums_with_gaps(moved.where(~complete), columns))
    per = per.groupBy("a", "b").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])

    def spread(total: str, square: str) -> Column:
        # What rounding leaves of a constant column counts as nothing.
        left = F.col(square) - F.col(total) * F.col(total) / F.col("n")
        return F.when(left > 1e-14 * F.col(square), left).otherwise(0.0)

    shared = F.col("xy") - F.col("x") * F.col("y") / F.col("n")
    corr = F.when(F.col("n") >= 2, F.try_divide(shared, F.sqrt(spread("x", "xx") * spread("y", "yy"))))
    mirrored = F.array(*[F.struct(F.col(p).alias("col_a"), F.col(q).alias("col_b")) for p, q in (("a", "b"), ("b", "a"))])
    return per.select(F.explode(F.array_distinct(mirrored)).alias("p"), F.col("n").cast("long").alias("n"), corr.alias("corr")).select("p.*", "n", "corr")


def unpivot_amounts(txns: DataFrame, key: str = "txn_id", columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    """Long format (key, Feature, Value) of the money columns, offset by one for log axes."""
    longf = txns.select(key, *columns).unpivot([key], columns, "Feature", "Value")
    return longf.withColumn("Value", F.col("Value") + F.lit(1.0))


def _whiskers(values: DataFrame, quartiles: DataFrame, rows: Column) -> DataFrame:
    """Whiskers and outlier counts that follow exactly from given quartiles; ``rows`` counts those behind a value."""
    q = quartiles.withColumn("__iqr", F.col("q3") - F.col("q1"))
    # One row per Feature: a handful of rows, always small enough to broadcast.
    j = values.join(F.broadcast(q), "Feature")
    low_fence = F.col("q1") - F.lit(1.5) * F.col("__iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("__iqr")
    wl = F.min(F.when(F.col("Value") >= low_fence, F.col("Value")))
    wh = F.max(F.when(F.col("Value") <= high_fence, F.col("Value")))
    # A value is below whisker_low exactly when it is below the low fence (and likewise
    # above), so whiskers and outliers come from the same single pass.
    out = j.groupBy("Feature").agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        wl.alias("whisker_low"),
        wh.alias("whisker_high"),
        F.sum(F.when((F.col("Value") < low_fence) | (F.col("Value") > high_fence), rows).otherwise(0)).alias("outliers"),
    )
    return out.select("Feature", F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("long"))


def box_statistics(long_values: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation), whiskers at 1.5 IQR and outlier counts per Feature."""
    # Several passes follow; they read each distinct value once, with its count.
    values = checkpointed(long_values.where(~is_missing("Value")).groupBy("Feature", "Value").agg(F.count(F.lit(1)).alias("rows")))
    quart = exact_percentiles(values, ["Feature"], "Value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, count_col="rows")
    return _whiskers(values, quart, F.col("rows"))


def approx_box_statistics(long_values: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """As :func:`box_statistics`, with sketch quartiles whose rank error is below ``rank_error * n``.

    ``percentile_approx`` returns values present in the data, with relative rank error
    ``1 / accuracy``; the whiskers and outliers then follow exactly from those quartiles.
    """
    accuracy = int(math.ceil(2.0 / rank_error))
    values = long_values.select("Feature", "Value").where(~is_missing("Value"))
    quart = values.groupBy("Feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Value", [0.25, 0.5, 0.75], accuracy).alias("__q"),
    ).select("Feature", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    return _whiskers(values, quart, F.lit(1))
