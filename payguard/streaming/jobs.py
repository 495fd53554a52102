"""Streaming jobs over the transaction topic: features, scoring and quarantine.

Each job is a stateless map over messages (no watermark or state is needed: a late
message is scored like any other). Delivery is exactly-once into files: the file sink
commits through its own log, and the ``foreachBatch`` sink overwrites a folder named by
the micro-batch id, so a batch replayed after a failure replaces its earlier output. Connectors
that can only append get each message once through a ledger of their batches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payguard.operators import features, models
from payguard.schema import FEATURE_COLUMNS, MONEY_COLUMNS, TRANSACTION_COLUMNS
from payguard.session import join_path
from payguard.streaming.decode import decode
from payguard.streaming.delivery import start_delivery

# Formats whose output is a folder that a replayed batch can overwrite.
FILE_FORMATS = ("parquet", "json", "orc", "csv")


def stream_features(messages: DataFrame) -> DataFrame:
    """Decode each message, derive the eleven features from decoded values and zero-fill them."""
    d = decode(messages)
    ft = features.derive_features(d)
    ft = features.fill_features(ft)
    return ft.withColumn("label", F.col("isFraud"))


# Decoded fields that are also model features: zero-filling would overwrite them.
_SHARED = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFlaggedFraud"]


def score_stream(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Score every message with a model loaded once; filled features mean none is dropped.

    The output reports the decoded values (nulls stay null), the prediction, the
    probability as a plain array and the corrupt payload text beside its row.
    """
    d = decode(messages)
    d = d.withColumns({f"__raw_{c}": F.col(c) for c in _SHARED})
    ft = features.fill_features(features.derive_features(d))
    scored = models.score(model, ft)
    return scored.select(
        "partition", "offset", "timestamp", "txn_id",
        *[F.col(f"__raw_{c}").alias(c) if c in _SHARED else F.col(c) for c in TRANSACTION_COLUMNS],
        "prediction", "probability", "corrupt_record",
    )


def start_scoring(
    messages: DataFrame,
    model_path: str,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
) -> StreamingQuery:
    """Start the scoring stream: load the model once, append each non-empty micro-batch.

    File formats overwrite a folder per batch, so a replayed batch replaces its earlier output. Any
    other ``sink_format`` is a connector, such as a database's, that can append and read with
    ``sink_options``; it gets each message once, as :mod:`payguard.streaming.delivery` describes.
    """
    model = models.load_model(model_path)
    scored = score_stream(messages, model)
    options = sink_options or {}
    if sink_format not in FILE_FORMATS:
        spark = messages.sparkSession
        return start_delivery(
            scored,
            lambda rows: rows.write.mode("append").format(sink_format).options(**options).save(),
            lambda: spark.read.format(sink_format).options(**options).load(),
            checkpoint, available_now,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            batch.write.mode("overwrite").format(sink_format).options(**options).save(join_path(sink_path, f"batch_id={batch_id}"))

    w = scored.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def start_quarantine(messages: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every message whose payload is missing or not cleanly decodable, with the reason."""
    d = decode(messages).where(F.col("reason").isNotNull())
    q = d.select("partition", "offset", "timestamp", "reason", F.col("payload"))
    w = q.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(sink_path)


def start_features(messages: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the decoded, zero-filled feature rows of every message."""
    f = stream_features(messages).select("partition", "offset", "txn_id", *FEATURE_COLUMNS, "label")
    w = f.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(sink_path)


def start_ingest(messages: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every readable transaction once, however often and however late it is sent again.

    Messages equal in all decoded fields are one transaction. Those fields are the query's state and
    never expire, as a repeat may come at any time; for long-lived topics use Spark's RocksDB state
    store, which keeps them on disk.
    """
    fields = ["txn_id", *TRANSACTION_COLUMNS]
    d = decode(messages).where(F.col("reason").isNull()).select(*fields)
    # Adding zero turns -0.0 into the equal 0.0, as state is compared by its bytes.
    d = d.withColumns({c: F.col(c) + F.lit(0.0) for c in MONEY_COLUMNS}).dropDuplicates(fields)
    w = d.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(sink_path)
