"""Streams that fail, restart and run late: every message counts once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payguard.streaming import live
from payguard.streaming.delivery import start_delivery

SCORED = "partition int, offset long, timestamp timestamp, prediction double, isFraud int"


def stream(spark, folder):
    return spark.readStream.schema(SCORED).option("maxFilesPerTrigger", 1).parquet(folder)


def send(spark, folder, rows):
    spark.createDataFrame(rows, SCORED).coalesce(1).write.mode("append").parquet(folder)


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute)


@pytest.mark.parametrize("written", [0, 0.5, 1])
def test_a_sink_that_only_appends_gets_each_message_once(spark, written):
    base = tempfile.mkdtemp(prefix="payguard-delivery-")
    source, sink, checkpoint = (os.path.join(base, n) for n in ("source", "sink", "checkpoint"))
    for part in range(3):
        send(spark, source, [(part, i, at(1), 0.0, 0) for i in range(20)])
    tries = []

    def append(rows):
        tries.append(1)
        if len(tries) == 2:
            # The second batch fails after this share of its rows reached the sink.
            rows.where(F.col("offset") < 20 * written).write.mode("append").parquet(sink)
            raise OSError("lost the sink")
        rows.write.mode("append").parquet(sink)

    def run():
        start_delivery(stream(spark, source), append, lambda: spark.read.parquet(sink), checkpoint).awaitTermination()

    with pytest.raises(Exception, match="lost the sink"):
        run()
    run()
    run()
    got = [(r.partition, r.offset) for r in spark.read.parquet(sink).collect()]
    assert sorted(got) == [(part, i) for part in range(3) for i in range(20)]


def test_live_figures_are_right_after_every_batch_and_for_late_messages(spark):
    base = tempfile.mkdtemp(prefix="payguard-live-")
    source, sink, checkpoint = (os.path.join(base, n) for n in ("source", "sink", "checkpoint"))
    batches = [
        [(0, 0, at(1), 1.0, 1), (0, 1, at(1, 59), 0.0, None), (0, 2, at(2), 1.0, 0)],
        [(1, 0, at(9), 0.0, 1), (0, 3, at(2, 30), 0.0, 0)],
        [(1, 1, at(1, 5), 1.0, 1)],
    ]
    sent = []
    for rows in batches:
        send(spark, source, rows)
        sent += rows
        live.start_alert_kpis(stream(spark, source), sink, checkpoint).awaitTermination()
        want = {}
        for _, _, time, prediction, fraud in sent:
            total = want.setdefault(time.replace(minute=0), [0, 0, 0])
            total[0] += 1
            total[1] += prediction == 1
            total[2] += fraud == 1
        got = live.read_alert_kpis(spark, sink).collect()
        assert {r.hour: [r.total, r.predicted_fraud, r.actual_fraud] for r in got} == want
        assert all(r.alert_rate == pytest.approx(100 * r.predicted_fraud / r.total) for r in got)


def test_hours_far_behind_are_final_when_asked(spark):
    base = tempfile.mkdtemp(prefix="payguard-final-")
    source, sink, checkpoint = (os.path.join(base, n) for n in ("source", "sink", "checkpoint"))
    for rows in ([(0, 0, at(1), 1.0, 1)], [(0, 1, at(9), 0.0, 0)], [(1, 0, at(1), 1.0, 1), (1, 1, at(8), 1.0, 1)]):
        send(spark, source, rows)
        live.start_alert_kpis(stream(spark, source), sink, checkpoint, forget_after="3 hours").awaitTermination()
    assert {r.hour.hour: r.total for r in live.read_alert_kpis(spark, sink).collect()} == {1: 1, 8: 1, 9: 1}


def test_hourly_counts_are_kept_by_many_tasks(spark):
    base = tempfile.mkdtemp(prefix="payguard-tasks-")
    source, sink, checkpoint = (os.path.join(base, n) for n in ("source", "sink", "checkpoint"))
    send(spark, source, [(0, i, at(i), 0.0, 0) for i in range(20)])
    query = live.start_alert_kpis(stream(spark, source), sink, checkpoint)
    query.awaitTermination()
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(status.getStageInfo, stages) if info]
    assert max(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
