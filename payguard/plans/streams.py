"""Streaming reports over the transaction topic, run to completion from the earliest offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.plans.modelling import trained_forest
from payguard.schema import TRANSACTION_COLUMNS
from payguard.session import join_path, work_dir
from payguard.sources.tables import read_messages, stream_table
from payguard.streaming import jobs
from payguard.streaming.decode import decode


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message decoded into the transaction schema, corrupt payload text kept."""
    d = decode(read_messages(spark, data_dir))
    return d.select("partition", "offset", "txn_id", *TRANSACTION_COLUMNS, "corrupt_record")


def corrupt_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming quarantine of missing or undecodable payloads, with the reason."""
    base = work_dir(spark, "streams", "quarantine")
    sink, ckpt = join_path(base, "sink"), join_path(base, "checkpoint")
    jobs.start_quarantine(stream_table(spark, data_dir, "txn_messages"), sink, ckpt).awaitTermination()
    return spark.read.parquet(sink).select("partition", "offset", "timestamp", "reason", "payload")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming feature rows: decoded, derived and zero-filled, one per message."""
    base = work_dir(spark, "streams", "features")
    sink, ckpt = join_path(base, "sink"), join_path(base, "checkpoint")
    jobs.start_features(stream_table(spark, data_dir, "txn_messages"), sink, ckpt).awaitTermination()
    return spark.read.parquet(sink)


def scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows that the live scorer appends to its sink, with a forest trained on the stored transactions."""
    _, model_path, _ = trained_forest(spark, data_dir)
    base = work_dir(spark, "streams", "scoring")
    sink, ckpt = join_path(base, "sink"), join_path(base, "checkpoint")
    jobs.start_scoring(stream_table(spark, data_dir, "txn_messages"), model_path, sink, ckpt).awaitTermination()
    return spark.read.parquet(sink)


def stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the saved forest, appending each micro-batch to the prediction sink."""
    return scored_stream(spark, data_dir).select(
        "partition", "offset", "txn_id", *TRANSACTION_COLUMNS, "prediction", "probability",
    )


def stream_ingest_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Load the topic into a table of typed transactions, each once, and quarantine unreadable messages.

    ``fmt`` and ``options`` choose another stream source, such as a message broker.
    """
    base = work_dir(spark, "streams", "ingest")
    messages = stream_table(spark, data_dir, "txn_messages", fmt, options)
    running = [
        start(messages, join_path(base, name), join_path(base, f"{name}-checkpoint"))
        for name, start in (("transactions", jobs.start_ingest), ("quarantine", jobs.start_quarantine))
    ]
    for query in running:
        query.awaitTermination()
    return spark.read.parquet(join_path(base, "transactions"))
