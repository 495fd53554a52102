"""Reading the stored tables with their declared schemas.

Every table is read with a fixed schema (never inferred), so a scan plans without
touching the data, and filters and projections reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.schema import TABLE_SCHEMAS
from payguard.session import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan one stored table. Parquet by default; any other format takes ``options``."""
    reader = spark.read.format(fmt).options(**(options or {}))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.load(table_path(data_dir, name))
    return reader.load(data_dir if name is None else join_path(data_dir, name))


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfers")


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def stream_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a stored table as a stream, from its earliest data.

    A table stored as a folder of part files is watched itself, and files that land in it
    later are new data. A table stored as one file is picked out of its folder by name. Any
    other ``fmt`` (such as a message broker's) takes all it needs from ``options``.
    """
    if fmt != "parquet":
        return spark.readStream.format(fmt).options(**(options or {})).load()
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**(options or {}))
    files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
