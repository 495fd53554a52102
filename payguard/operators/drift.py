"""Distance between the distributions of the same columns in two tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions.columns import is_missing
from payguard.operators.ordering import narrowed_counts, running_totals, splits_by_column, value_range
from payguard.session import checkpointed

SIDES = ("stored", "live")
# Ranges per column. The distance of two samples of n rows from one distribution is near 1 / sqrt(n), and a range
# can be left out if it holds a much smaller share than that.
RANGES = 1 << 12


def _values(df: DataFrame, columns: list[str], side: str) -> DataFrame:
    """(v0, v1, ..., stored, live): each column as a double, with 1 for its side; missing values as null."""
    # Ranges tell -0.0 from 0.0, which are one value.
    doubles = [F.when(F.col(c) == 0, 0.0).when(~is_missing(c), F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)]
    return df.select(*doubles, *[F.lit(int(s == side)).cast("long").alias(s) for s in SIDES])


def _share(place: str, side: str) -> Column:
    return F.try_divide(F.col(f"{place}_{side}").cast("double"), F.col(f"total_{side}").cast("double"))


def _may_hold_distance(ranges: DataFrame) -> DataFrame:
    """Mark the ranges inside which the shares may differ by more than at the end of any range."""
    stored, live = SIDES
    at_ends = F.max(F.abs(_share("upto", stored) - _share("upto", live))).over(Window.partitionBy("position"))
    inside = F.greatest(_share("upto", stored) - _share("before", live), _share("upto", live) - _share("before", stored))
    return ranges.withColumn("open", inside > at_ends)


def distribution_distance(stored: DataFrame, live: DataFrame, columns: list[str]) -> DataFrame:
    """Exact two-sample Kolmogorov-Smirnov distance of each numeric column, with counts.

    One row per column: (feature, n_stored, n_live, missing_stored, missing_live, distance). Null and
    NaN are missing and left out of the shares; the distance is null when a side has no value. Rows are first
    counted in value ranges. Only values in ranges that may hold the largest difference are shuffled and
    ranked one by one, so neither a frequent value nor a long column ends up in one task.
    """
    both = checkpointed(_values(stored, columns, "stored").union(_values(live, columns, "live")))
    values = [f"v{i}" for i in range(len(columns))]
    for v, splits in zip(values, splits_by_column(both, values, RANGES, 1 / RANGES)):
        both = value_range(both, v, splits, f"range_{v}")
    cells = [
        F.struct(F.lit(i).alias("position"), F.col(v).alias("value"), F.when(F.col(v).isNotNull(), F.col(f"range_{v}")).alias("range"))
        for i, v in enumerate(values)
    ]
    cells = both.select(F.inline(F.array(*cells)), *SIDES)
    counts = narrowed_counts(cells, ["position"], "value", "range", list(SIDES), _may_hold_distance)
    # The rows lie like this already. Asking for it keeps adaptive execution from merging the counts into few, large tasks.
    parts = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = checkpointed(counts.repartition(parts, "position", "value"))

    there = F.col("value").isNotNull()
    sizes = counts.groupBy("position").agg(
        *[F.sum(F.when(there, F.col(s)).otherwise(0)).alias(f"n_{s}") for s in SIDES],
        *[F.sum(F.when(there, 0).otherwise(F.col(s))).alias(f"missing_{s}") for s in SIDES],
    )
    ranked = running_totals(counts.where(there), ["position"], "value", list(SIDES))
    distance = ranked.groupBy("position").agg(F.max(F.abs(_share("cum", "stored") - _share("cum", "live"))).alias("distance"))

    names = stored.sparkSession.createDataFrame(list(enumerate(columns)), "position int, feature string")
    out = names.join(sizes, "position", "left").join(distance, "position", "left")
    return out.select("feature", *[F.coalesce(f"{k}_{s}", F.lit(0)).cast("long").alias(f"{k}_{s}") for k in ("n", "missing") for s in SIDES], "distance")
