"""Column profiles of a stored table: overview, per-column statistics, top values.

Per-column work runs on one long table of (column, value, count), built by one grouped
aggregation per column (map-side combine folds repeated values before the shuffle).
Distinct counts, exact quartiles and most frequent values all read that table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.functions.columns import plain_number_text
from payguard.operators.ordering import exact_percentiles, top_k_per_group
from payguard.session import checkpointed

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_kind(dt: T.DataType) -> str:
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "double"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return "string"


def missing(c: str, kind: str):
    x = F.col(c)
    return (x.isNull() | F.isnan(x)) if kind == "double" else x.isNull()


def iso_timestamp_text(c):
    """ISO 8601 text of a timestamp in UTC, microsecond precision."""
    utc = F.to_utc_timestamp(c, F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def profile_table(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells (null, or NaN in doubles), share missing, duplicate rows.

    One grouped aggregation over all columns (null equals null, as in DISTINCT) gives both
    the distinct-row count and, weighted by copies, the missing-cell count.
    """
    kinds = {f.name: column_kind(f.dataType) for f in df.schema.fields}
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    missing_in_row = sum(F.when(missing(c, k), 1).otherwise(0) for c, k in kinds.items()) if kinds else F.lit(0)
    agg = grouped.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("__distinct"),
        F.coalesce(F.sum(F.col("__copies") * missing_in_row), F.lit(0)).alias("missing_cells"),
    )
    ncols = len(df.columns)
    return agg.select(
        F.col("n_rows").cast("long"),
        F.lit(ncols).cast("int").alias("n_columns"),
        F.col("missing_cells").cast("long"),
        F.when(F.col("n_rows") > 0, F.col("missing_cells") / (F.col("n_rows") * F.lit(ncols))).otherwise(F.lit(0.0)).alias("missing_share"),
        (F.col("n_rows") - F.col("__distinct")).cast("long").alias("duplicate_rows"),
    )


def long_values(df: DataFrame) -> DataFrame:
    """(column, kind, num, whole, str): one entry per input cell, column after column.

    Numbers and timestamps travel as doubles (timestamps as epoch microseconds), integers and
    timestamps also as bigints, which keep large ids apart, and text as itself; text forms for display are made only after counting.
    """
    entries = []
    for f in df.schema.fields:
        kind = column_kind(f.dataType)
        c = F.col(f.name)
        if kind in ("int", "double"):
            num, s = c.cast("double"), F.lit(None).cast("string")
        elif kind == "timestamp":
            num, s = F.unix_micros(c).cast("double"), F.lit(None).cast("string")
        else:
            num, s = F.lit(None).cast("double"), c.cast("string")
        whole = c.cast("long") if kind == "int" else F.unix_micros(c) if kind == "timestamp" else F.lit(None).cast("long")
        cell = [F.lit(f.name).alias("column"), F.lit(kind).alias("kind"), num.alias("num"), whole.alias("whole"), s.alias("str")]
        entries.append(df.select(*cell))
    return reduce(DataFrame.union, entries)


def _value_key(f: T.StructField) -> str:
    """The column of :func:`long_values` that tells the values of a field apart."""
    return {"double": "num", "string": "str"}.get(column_kind(f.dataType), "whole")


def value_counts(df: DataFrame) -> DataFrame:
    """(column, kind, num, whole, str, count): rows per distinct value of each column, nulls included.

    Each column is read and counted on its own, so a task holds values of one column only.
    """
    counts = []
    for f in df.schema.fields:
        key = _value_key(f)
        cell = {name: F.lit(None).cast(t) for name, t in (("num", "double"), ("whole", "long"), ("str", "string"))}
        if key == "whole":
            cell["num"] = F.col(key).cast("double")
        cell[key] = F.col(key)
        n = long_values(df.select(f.name)).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
        names = [F.lit(f.name).alias("column"), F.lit(column_kind(f.dataType)).alias("kind")]
        counts.append(n.select(*names, *[c.alias(name) for name, c in cell.items()], "count"))
    return reduce(DataFrame.union, counts)


def value_text(kind="kind", num="num", s="str"):
    """Display text of a counted value: decimal for numbers, ISO 8601 for timestamps."""
    k = F.col(kind)
    return (
        F.when(k == "int", F.col("whole").cast("string"))
        .when(k == "double", plain_number_text(num))
        .when(k == "timestamp", iso_timestamp_text(F.timestamp_micros(F.col("whole"))))
        .otherwise(F.col(s))
    )


def _cell_missing():
    k = F.col("kind")
    return (
        F.when(k == "string", F.col("str").isNull())
        .when(k == "double", F.col("num").isNull() | F.isnan("num"))
        .otherwise(F.col("num").isNull())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: missing, distinct, zeros, negatives, range, moments, exact quartiles,
    string lengths and constant / unique flags."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The counts lie by value already. Asking for it keeps adaptive execution from merging a column into few, large tasks.
    stored = {
        f.name: checkpointed(value_counts(df.select(f.name)).repartition(parts, _value_key(f))).withColumn("__missing", _cell_missing())
        for f in df.schema.fields
    }
    vc = reduce(DataFrame.union, stored.values())
    is_num = F.col("kind").isin("int", "double")
    per = vc.groupBy("column", "kind").agg(
        F.sum(F.when(F.col("__missing"), F.col("count")).otherwise(0)).alias("n_missing"),
        F.count_if(~F.col("__missing")).alias("n_distinct"),
        F.sum(F.when(~F.col("__missing"), F.col("count")).otherwise(0)).alias("n_present"),
        F.sum(F.when(~F.col("__missing") & is_num & (F.col("num") == 0), F.col("count")).otherwise(0)).alias("n_zeros"),
        F.sum(F.when(~F.col("__missing") & is_num & (F.col("num") < 0), F.col("count")).otherwise(0)).alias("n_negative"),
        F.min(F.when(~F.col("__missing") & is_num, F.col("num"))).alias("min"),
        F.max(F.when(~F.col("__missing") & is_num, F.col("num"))).alias("max"),
        F.min(F.when(~F.col("__missing") & (F.col("kind") == "string"), F.char_length("str"))).alias("min_length"),
        F.max(F.when(~F.col("__missing") & (F.col("kind") == "string"), F.char_length("str"))).alias("max_length"),
    )
    # Moments straight from the wide table: one pass, stable merged central moments.
    kinds = {f.name: column_kind(f.dataType) for f in df.schema.fields}
    num_cols = [c for c, k in kinds.items() if k in ("int", "double")]
    moments = None
    if num_cols:
        clean = {c: F.when(~missing(c, kinds[c]), F.col(c).cast("double")) for c in num_cols}
        wide = df.agg(*[x for c in num_cols for x in (F.avg(clean[c]).alias(f"m_{c}"), F.stddev_samp(clean[c]).alias(f"s_{c}"))])
        moments = wide.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("stddev")) for c in num_cols]))
        )
    numbers = reduce(DataFrame.union, [stored[c] for c in num_cols], vc.where("false")).where(~F.col("__missing"))
    quart = exact_percentiles(numbers, ["column"], "num", QUARTILES, count_col="count").drop("n")
    out = per
    if moments is not None:
        out = out.join(F.broadcast(moments), "column", "left")
    else:
        out = out.withColumn("mean", F.lit(None).cast("double")).withColumn("stddev", F.lit(None).cast("double"))
    # Both sides have one row per column of the profiled table.
    out = out.join(F.broadcast(quart), "column", "left")
    numeric = F.col("kind").isin("int", "double")
    return out.select(
        "column",
        F.col("n_missing").cast("long"),
        F.col("n_distinct").cast("long"),
        F.when(numeric, F.col("n_zeros")).cast("long").alias("n_zeros"),
        F.when(numeric, F.col("n_negative")).cast("long").alias("n_negative"),
        "min", "max", "mean", "stddev", "p25", "p50", "p75",
        F.col("min_length").cast("int"), F.col("max_length").cast("int"),
        (F.col("n_distinct") == 1).alias("is_constant"),
        ((F.col("n_distinct") == F.col("n_present")) & (F.col("n_missing") == 0)).alias("is_unique"),
    )


def sketch_key(c: str, kind: str):
    """A value the HLL sketch accepts (int, bigint, string), one-to-one with the column's values."""
    if kind == "double":
        return F.col(c).cast("string")
    if kind == "timestamp":
        return F.unix_micros(c)
    if kind == "int":
        return F.col(c).cast("long")
    return F.col(c)


def approx_profile_columns(df: DataFrame, lg_config_k: int = 14, rank_error: float = 0.01) -> DataFrame:
    """Exact missing counts, HyperLogLog distinct estimates and sketch quartiles per column,
    all from one aggregation over the table (no shuffle of values).

    ``lg_config_k`` 14 (16K buckets) gives about 1% relative error on the distinct count;
    the sketches merge across tasks, so the cost per row is constant at any table size.
    Quartiles come from ``percentile_approx`` with rank error below ``rank_error * n``.
    """
    accuracy = int(math.ceil(2.0 / rank_error))
    kinds = {f.name: column_kind(f.dataType) for f in df.schema.fields}
    aggs = []
    for c, k in kinds.items():
        present = F.when(~missing(c, k), sketch_key(c, k))
        aggs.append(F.count_if(missing(c, k)).alias(f"miss_{c}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(present, lg_config_k)).alias(f"dist_{c}"))
        if k in ("int", "double"):
            num = F.when(~missing(c, k), F.col(c).cast("double"))
            aggs.append(F.percentile_approx(num, [0.25, 0.5, 0.75], accuracy).alias(f"q_{c}"))
    wide = df.agg(*aggs)
    rows = []
    for c, k in kinds.items():
        q = F.col(f"q_{c}") if k in ("int", "double") else F.lit(None).cast("array<double>")
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"miss_{c}").cast("long").alias("n_missing"),
                F.col(f"dist_{c}").cast("long").alias("approx_distinct"),
                q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of each column with their share of all rows.

    Ties go to the smaller text form. Only values whose count reaches the column's ``k``-th largest
    count can qualify. Of these, a task keeps the first ``k`` that it reads, without sorting them all.
    """
    total = df.count()
    first = []
    for c in df.columns:
        vc = value_counts(df.select(c)).where(F.col("num").isNotNull() | F.col("str").isNotNull())
        cut = vc.orderBy(F.col("count").desc()).limit(k).agg(F.min("count").alias("__cut"))  # a single row
        often = vc.join(F.broadcast(cut), F.col("count") >= F.col("__cut")).select("column", value_text().alias("value"), "count")
        first.append(often.orderBy(F.col("count").desc(), F.col("value").asc()).limit(k))
    cand = reduce(DataFrame.union, first)
    ranked = top_k_per_group(
        cand.select("column", "value", "count"),
        ["column"],
        [F.col("count").desc(), F.col("value").asc()],
        k,
        salt_col=F.pmod(F.xxhash64("value"), F.lit(256)),
    )
    return ranked.select(
        "column", F.col("rank").cast("int"), "value", F.col("count").cast("long"),
        (F.col("count") / F.lit(float(total) if total else float("nan"))).alias("share"),
    )
