"""Loading and storing: CSV uploads, split folders, the access-path layout, the topic backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.operators import features, sampling
from payguard.plans.common import DISTINCT_TRANSFERS_SQL, transactions
from payguard.schema import MODEL_INPUT_COLUMNS, TRANSACTION_COLUMNS, TRANSFERS_COLUMNS
from payguard.session import join_path, work_dir
from payguard.sources import files, topic, uploads
from payguard.sources.tables import read_transfers, read_upload_lines


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient typing of uploaded CSV lines: values that do not cast become null."""
    return uploads.cast_lines(read_upload_lines(spark, data_dir))


def ingest_uploads(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Strict import: replace the stored table with accepted rows (ids assigned once, here)
    and write rejected lines with their reason to the quarantine. Returns the stored rows."""
    accepted, rejected = uploads.parse_lines(lines, checkpoint=True)
    stored = uploads.assign_transaction_ids(accepted)
    stored.select("txn_id", "file_name", "line_no", *TRANSACTION_COLUMNS).write.mode("overwrite").parquet(table_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path)


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded CSV lines strictly, quarantine bad lines and replace the stored table."""
    base = work_dir(spark, "ingest")
    stored = ingest_uploads(spark, read_upload_lines(spark, data_dir), join_path(base, "transactions"), join_path(base, "quarantine"))
    return stored.select("file_name", "line_no", *TRANSACTION_COLUMNS)


def reject_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The import's quarantine: every data line refused, with the reason and first bad column."""
    _, rejected = uploads.parse_lines(read_upload_lines(spark, data_dir))
    return rejected


def split_feature_table(spark: SparkSession, data_dir: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """Unfilled feature table of the modelling population with its split."""
    pop = sampling.modelling_population(transactions(spark, data_dir, MODEL_INPUT_COLUMNS), cap)
    return sampling.split_dataset(features.feature_table(pop))


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train/validation/test as headered CSV folders and return the rows read back."""
    base = join_path(work_dir(spark, "splits"), "features")
    files.write_splits(split_feature_table(spark, data_dir), base)
    return files.read_splits(spark, base).select("txn_id", "split", *[c for c in files.FEATURE_TABLE_SCHEMA.fieldNames() if c != "txn_id"])


def read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved split folders back into one table with a split column."""
    return write_splits(spark, data_dir)


def layout_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the table by class and type, amount-sorted and step-prunable; return it read back."""
    path = join_path(work_dir(spark, "layout"), "transfers")
    files.write_layout(read_transfers(spark, data_dir), path)
    return files.read_layout(spark, path)


LAYOUT_TRANSACTIONS_SQL = f"SELECT {', '.join(TRANSFERS_COLUMNS)} FROM transfers"


def publish_transactions(spark: SparkSession, data_dir: str, kafka_options: dict | None = None, topic_name: str | None = None) -> DataFrame:
    """Backfill the topic: one JSON message per transaction, numbered in step order."""
    t = transactions(spark, data_dir, TRANSACTION_COLUMNS)
    msgs = topic.publish_order(t.withColumn("value", topic.encode_message()))
    msgs = msgs.select("txn_id", "publish_order", "value")
    path = None if kafka_options else join_path(work_dir(spark, "topic"), "messages")
    topic.write_messages(msgs, path, kafka_options, topic_name)
    return msgs


PUBLISH_ORDER_SQL = f"""
WITH t AS ({DISTINCT_TRANSFERS_SQL})
SELECT txn_id, CAST(row_number() OVER (ORDER BY step ASC NULLS FIRST, txn_id) AS BIGINT) AS publish_order FROM t
"""
