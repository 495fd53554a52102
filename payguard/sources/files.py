"""File-based sinks and their read-back: split folders, the access-path layout, metrics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from payguard.functions.columns import is_missing
from payguard.operators.ordering import interleaved, quantile_splits, value_range
from payguard.schema import FEATURE_TABLE_SCHEMA, TRANSFERS_COLUMNS, TRANSFERS_SCHEMA
from payguard.session import join_path

SPLIT_NAMES = ("train", "validation", "test")


class MissingSplitError(FileNotFoundError):
    """A split folder holds no part file."""


def split_folder(base: str, split: str) -> str:
    return join_path(base, f"split={split}")


def write_splits(df: DataFrame, base: str) -> None:
    """Overwrite one headered CSV folder per split, written in parallel by every task."""
    df.write.mode("overwrite").partitionBy("split").option("header", True).csv(base)


def has_part_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds at least one ``part-*.csv`` file (a listing, no data read)."""
    try:
        found = (
            spark.read.format("binaryFile").option("pathGlobFilter", "part-*.csv").load(folder).select("path").limit(1).collect()
        )
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise
    return len(found) > 0


def read_splits(spark: SparkSession, base: str, names=SPLIT_NAMES) -> DataFrame:
    """Read the split folders back with the declared feature-table schema, never inferred.

    Only ``part-*.csv`` files count. Raises :class:`MissingSplitError` naming the folder
    when a split has none.
    """
    out = None
    for name in names:
        folder = split_folder(base, name)
        if not has_part_files(spark, folder):
            raise MissingSplitError(f"split folder {folder} has no part-*.csv file")
        part = (
            spark.read.schema(FEATURE_TABLE_SCHEMA).option("header", True).option("pathGlobFilter", "part-*.csv").csv(folder)
        ).withColumn("split", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


# Written before each type in its folder's name, as a folder name can't tell an empty text from null.
KIND = "is "


def write_layout(df: DataFrame, path: str, files: int | None = None) -> None:
    """Store transactions for their access paths.

    There is a folder for each ``isFraud`` and ``type``, so a filter on either reads only matching
    ones. Inside a folder, files follow a Z-order curve over ``step`` and ``amount``: each covers a
    narrow range of both, and a filter on either skips most files by their statistics. A busy hour is
    cut into several files. Rows without an amount have files of their own, as a NaN voids a file's
    statistics. Within each file rows are sorted by amount, largest first.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both orders are cut into this many powers of two, four times as many cells as there are files.
    bits = max(1, math.ceil(math.log2(n) / 2) + 1)
    laid = df.withColumns({"fraud": F.col("isFraud"), "kind": F.concat(F.lit(KIND), "type")})
    cells = []
    for column in ("step", "amount"):
        splits = quantile_splits(df, column, 1 << bits)
        laid = value_range(laid.withColumn("__v", F.col(column).cast("double")), "__v", splits, f"__{column}").drop("__v")
        cells.append(F.coalesce(F.least(F.col(f"__{column}").cast("int"), F.lit((1 << bits) - 1)), F.lit(0)))
    laid = laid.repartitionByRange(n, "fraud", "kind", is_missing("amount"), interleaved(*cells, bits), "step", "txn_id")
    laid = laid.drop("isFraud", "type", "__step", "__amount").sortWithinPartitions("fraud", "kind", F.col("amount").desc())
    laid.write.mode("overwrite").partitionBy("fraud", "kind").parquet(path)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the laid-out table; filters on ``isFraud`` and ``type`` read only the folders that match."""
    stored = [f for f in TRANSFERS_SCHEMA if f.name not in ("isFraud", "type")]
    schema = StructType([*stored, StructField("fraud", IntegerType()), StructField("kind", StringType())])
    rows = spark.read.schema(schema).parquet(path)
    return rows.withColumns({"isFraud": F.col("fraud"), "type": F.substr("kind", F.lit(len(KIND) + 1))}).select(*TRANSFERS_COLUMNS)


def store_metrics(df: DataFrame, base: str, name: str) -> dict:
    """Write a small metrics table as headered CSV and as JSON lines; returns the paths."""
    csv_path = join_path(base, f"{name}_csv")
    json_path = join_path(base, f"{name}_json")
    df.write.mode("overwrite").option("header", True).csv(csv_path)
    df.write.mode("overwrite").json(json_path)
    return {"csv": csv_path, "json": json_path}


def load_metrics(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read stored JSON metrics back with a schema; ``None`` when nothing is stored there."""
    try:
        return spark.read.schema(schema).json(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
