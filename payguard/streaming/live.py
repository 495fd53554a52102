"""Alert figures that are right at any moment while the scorer runs.

Counts per hour are the state of a streaming aggregate. Each micro-batch emits the hours that it
changed, with their new totals, and the sink keeps these under the batch's number. The latest entry of an
hour holds its figures, so a replayed batch changes nothing and readers need no lock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payguard.session import join_path

FIGURES = "hour timestamp, total long, predicted_fraud long, actual_fraud long"


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Scored messages, alerts and actual frauds for each hour of the broker's timestamps."""
    return scored.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1).alias("predicted_fraud"),
        F.count_if(F.col("isFraud") == 1).alias("actual_fraud"),
    ).select(F.col("window.start").alias("hour"), "total", "predicted_fraud", "actual_fraud")


def start_alert_kpis(scored: DataFrame, sink_path: str, checkpoint: str, forget_after: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly figures of a scored stream current in ``sink_path``.

    The state is one small row per hour, about 9,000 a year, so by default hours are never closed and
    a message counts however late it comes. With ``forget_after`` (such as ``'30 days'``) an hour that
    lies so far behind the latest message is final: its state goes, and later messages for it don't count.
    """
    if forget_after:
        scored = scored.withWatermark("timestamp", forget_after)

    def write(changed: DataFrame, batch_id: int) -> None:
        # The few changed hours go into one file. Merging the partitions without a shuffle would have one task
        # hold the hash tables of all of them.
        changed.repartition(1).write.mode("overwrite").parquet(join_path(sink_path, f"batch={batch_id}"))

    w = hourly_counts(scored).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_alert_kpis(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current figures of every hour, with the share of alerts in percent."""
    entries = spark.read.schema(f"{FIGURES}, batch long").parquet(sink_path)
    last = entries.groupBy("hour").agg(F.max_by(F.struct("total", "predicted_fraud", "actual_fraud"), "batch").alias("now"))
    return last.select("hour", "now.*").withColumn("alert_rate", F.col("predicted_fraud") / F.col("total") * 100)
