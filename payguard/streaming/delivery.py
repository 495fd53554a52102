"""Delivering each message once into sinks that can only append.

Structured Streaming runs a micro-batch again when a job stops before the batch is logged. A sink
that overwrites by batch id is not harmed, but a database table would hold the rows twice. A
ledger beside the query's checkpoint notes when the write of a batch begins and when it has ended.
A batch that ended is skipped. One that began but never ended may be in the sink in part, so only
then the sink is read, and the rows whose message it lacks are appended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payguard.session import join_path

# A message's place in its topic, which no other message has.
MESSAGE_KEY = ["partition", "offset"]


class Ledger:
    """Marker files, one when the write of a micro-batch begins and one when it has ended."""

    def __init__(self, spark: SparkSession, folder: str):
        self.path = lambda *parts: spark._jvm.org.apache.hadoop.fs.Path(join_path(folder, *parts))
        self.files = self.path().getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, event: str, batch_id: int) -> bool:
        return self.files.exists(self.path(event, str(batch_id)))

    def note(self, event: str, batch_id: int) -> None:
        self.files.create(self.path(event, str(batch_id)), True).close()


def deliver(batch: DataFrame, batch_id: int, ledger: Ledger, append: Callable[[DataFrame], None], delivered: Callable[[], DataFrame]) -> None:
    """Append the rows of one micro-batch, unless the sink has them from an earlier try.

    ``append`` writes rows to the sink; ``delivered`` reads the sink, which must return the message
    key. The read is limited to the batch's range of offsets, which a connector can push down.
    """
    if ledger.has("ended", batch_id):
        return
    if ledger.has("begun", batch_id):
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        if low is not None:
            known = delivered().where(F.col("offset").between(low, high)).select(*MESSAGE_KEY)
            batch = batch.join(known, MESSAGE_KEY, "left_anti")
    else:
        ledger.note("begun", batch_id)
    append(batch)
    ledger.note("ended", batch_id)


def start_delivery(
    rows: DataFrame, append: Callable[[DataFrame], None], delivered: Callable[[], DataFrame], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a stream that appends each message's row to a sink once, over failures and restarts.

    ``rows`` needs the columns of the message key. The ledger lies beside the checkpoint and belongs to it:
    keep or delete both together.
    """
    ledger = Ledger(rows.sparkSession, checkpoint.rstrip("/") + "-ledger")

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            deliver(batch, batch_id, ledger, append, delivered)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
