"""Column profiles that grow with the table: a summary per load, merged when the profile is read.

A load's summary holds, for every column, exact counts and two mergeable sketches: HyperLogLog for
distinct values and KLL for quantiles. The profile of a day merges the summaries of all loads up to it, so a
new load is read once and older ones never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.operators.profile import column_kind, missing, sketch_key

# 2^14 registers: distinct counts err by about 1 %.
HLL_LG_K = 14
# Ranks err by about 0.3 % of the rows.
KLL_K = 1000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize_loads(rows: DataFrame, loaded_at: str = "loaded_at") -> DataFrame:
    """(day, column, n_rows, n_missing, values, distribution) for each UTC day on which ``rows`` were loaded.

    One aggregate over the rows; what is shuffled are the sketches, a few kilobytes per task, day and
    column. ``distribution`` is null for columns that hold no numbers.
    """
    day = F.to_date(F.to_utc_timestamp(loaded_at, F.current_timezone()))
    kinds = {f.name: column_kind(f.dataType) for f in rows.schema.fields}
    sketches = []
    for c, kind in kinds.items():
        present = ~missing(c, kind)
        sketches += [F.count_if(missing(c, kind)).alias(f"missing_{c}"), F.hll_sketch_agg(F.when(present, sketch_key(c, kind)), HLL_LG_K).alias(f"values_{c}")]
        if kind in ("int", "double"):
            sketches.append(F.kll_sketch_agg_double(F.when(present, F.col(c).cast("double")), KLL_K).alias(f"distribution_{c}"))
    loads = rows.withColumn("__day", day).groupBy("__day").agg(F.count(F.lit(1)).alias("n_rows"), *sketches)
    columns = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"missing_{c}").alias("n_missing"), F.col(f"values_{c}").alias("values"),
            (F.col(f"distribution_{c}") if kind in ("int", "double") else F.lit(None).cast("binary")).alias("distribution"),
        )
        for c, kind in kinds.items()
    ]
    return loads.select(F.col("__day").alias("day"), "n_rows", F.inline(F.array(*columns)))


def profile_by_day(summaries: DataFrame) -> DataFrame:
    """(day, column, n_rows, n_missing, approx_distinct, p25, p50, p75): the table as it was after each day's loads.

    A day may have several summaries. The running merge goes over one row per day and column.
    """
    merges = [F.sum(c).alias(c) for c in ("n_rows", "n_missing")]
    merges += [F.hll_union_agg("values").alias("values"), F.kll_merge_agg_double("distribution").alias("distribution")]
    days = summaries.groupBy("day", "column").agg(*merges, F.count("distribution").alias("numbers"))
    so_far = Window.partitionBy("column").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select(
        "day", "column", "numbers", F.sum("n_rows").over(so_far).alias("n_rows"), F.sum("n_missing").over(so_far).alias("n_missing"),
        F.hll_sketch_estimate(F.hll_union_agg("values").over(so_far)).alias("approx_distinct"),
        F.kll_merge_agg_double("distribution").over(so_far).alias("distribution"),
    )
    some = (F.col("numbers") > 0) & (F.col("n_missing") < F.col("n_rows"))
    quartiles = [F.when(some, F.kll_sketch_get_quantile_double("distribution", F.lit(p))).alias(name) for name, p in QUARTILES.items()]
    return known.select("day", "column", "n_rows", "n_missing", "approx_distinct", *quartiles)
