"""Watching a deployed model: drift of its features, live alerts and accuracy, and weekly back-tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import curves, drift, features, models, sampling
from payguard.operators import evaluation as ev
from payguard.plans.common import transactions
from payguard.plans.modelling import placed, trained_forest
from payguard.plans.streams import scored_stream, stream_ingest_job
from payguard.schema import FEATURE_COLUMNS, MODEL_INPUT_COLUMNS, TRANSACTION_COLUMNS
from payguard.session import checkpointed, join_path, work_dir
from payguard.sources import files
from payguard.sources.tables import read_messages, stream_table
from payguard.streaming import live
from payguard.streaming.decode import decode
from payguard.streaming.jobs import score_stream

WEEK_HOURS, LAST_STEP = 168, 744
METRICS = ["auroc", "aupr", "fraud_precision", "fraud_recall", "fraud_f1"]


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has moved in the live stream from the stored transactions.

    Every readable message counts, sent again or not. A large distance says that the model
    should be trained anew.
    """
    # Each transaction becomes eleven values to count, so many tasks share them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = features.feature_table(transactions(spark, data_dir, MODEL_INPUT_COLUMNS, tasks=tasks))
    live = features.derive_features(decode(read_messages(spark, data_dir)).where("reason is null"))
    return drift.distribution_distance(kept, live, FEATURE_COLUMNS)


def stream_alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages, alerts and actual frauds for each UTC hour in which the topic received them."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    per_hour = scored_stream(spark, data_dir).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1).alias("predicted_fraud"),
        F.count_if(F.col("isFraud") == 1).alias("actual_fraud"),
    )
    return per_hour.withColumn("alert_rate", F.col("predicted_fraud") / F.col("total") * 100)


def live_alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of :func:`stream_alert_kpis`, kept current by the running stream itself."""
    _, model_path, _ = trained_forest(spark, data_dir)
    base = work_dir(spark, "streams", "alert_kpis")
    scored = score_stream(stream_table(spark, data_dir, "txn_messages"), models.load_model(model_path))
    live.start_alert_kpis(scored, join_path(base, "hours"), join_path(base, "checkpoint")).awaitTermination()
    return live.read_alert_kpis(spark, join_path(base, "hours"))


def stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live scorer's predictions against the labels in the messages, as one row.

    A transaction that was sent again counts once; messages without a 0 or 1 label are left out.
    """
    fields = ["txn_id", *TRANSACTION_COLUMNS]
    scored = scored_stream(spark, data_dir).where(F.col("isFraud").isin(0, 1)).dropDuplicates(fields)
    scored = checkpointed(scored.select(F.col("isFraud").alias("label"), "prediction", F.col("probability")[1].alias("score")))
    counts = ev.with_metrics(ev.confusion_counts(scored, []))
    areas = curves.curve_areas(curves.curve_points(scored, []), [])
    # Both sides are a single row.
    both = counts.withColumn("one", F.lit(1)).join(areas.select(F.lit(1).alias("one"), "auroc", "aupr"), "one", "left")
    return both.select(
        "n", "positives", "tp", "fp", "fn", "tn", "accuracy",
        F.col("fraud_precision").alias("precision"), F.col("fraud_recall").alias("recall"), F.col("fraud_f1").alias("f1"),
        "auroc", "aupr",
    )


def _labelled() -> Column:
    """Transactions that can train or test a model: labelled, and dated within the table's month."""
    return F.col("isFraud").isin(0, 1) & F.col("step").between(1, LAST_STEP)


def _labelled_features(rows: DataFrame) -> DataFrame:
    return features.drop_invalid_features(features.feature_table(rows.where(_labelled())))


def backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-time test of the forest: train on all earlier weeks, measure on the next, for weeks 2 to 5.

    The metrics are null for a week without transactions, or when the weeks before it lack a class.
    """
    ft = _labelled_features(transactions(spark, data_dir, MODEL_INPUT_COLUMNS, _labelled()))
    ft = placed(ft.withColumn("week", F.ceil(F.col("step") / WEEK_HOURS).cast("int")))

    weeks = range(2, -(-LAST_STEP // WEEK_HOURS) + 1)
    sizes = {r.week: (r.n, r.frauds) for r in ft.groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("frauds")).collect()}
    rows, scored = [], ft.where("false").select("week", "label", F.lit(0.0).alias("prediction"), F.lit(0.0).alias("score"))
    for week in weeks:
        n, frauds = (sum(sizes.get(w, (0, 0))[i] for w in range(1, week)) for i in (0, 1))
        rows.append((week, n, frauds, *sizes.get(week, (0, 0))))
        if 0 < frauds < n and week in sizes:
            model = models.fit_forest(sampling.class_weights(ft.where(F.col("week") < week), "label"))
            found = models.score(model, ft.where(F.col("week") == week))
            scored = scored.union(found.select("week", "label", "prediction", F.col("fraud_probability").alias("score")))
    scored = checkpointed(scored)
    metrics = ev.with_metrics(ev.confusion_counts(scored, ["week"])).join(
        curves.curve_areas(curves.curve_points(scored, ["week"]), ["week"]), "week", "left"
    )
    report = spark.createDataFrame(rows, "week int, n_train long, train_frauds long, n_test long, test_frauds long")
    return report.join(metrics.select("week", *METRICS), "week", "left")


def retrain_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the forest again with what the stream has brought, and keep the better one of old and new.

    The current forest learns from stored transactions, the candidate from streamed ones too. Both leave
    out the latest week, on which they are compared. The candidate is kept if its AUPR is higher, or if only it has
    one. The kept model replaces the one in ``model_path``, and the metrics of both are stored beside it.
    """
    base = work_dir(spark, "retraining")
    known = transactions(spark, data_dir, MODEL_INPUT_COLUMNS)
    live_rows = stream_ingest_job(spark, data_dir).join(known.select("txn_id"), "txn_id", "left_anti")
    sources = [_labelled_features(rows).withColumn("streamed", F.lit(new)) for rows, new in ((known, False), (live_rows, True))]
    ft = placed(sources[0].union(sources[1]).withColumn("latest", F.col("step") > LAST_STEP - WEEK_HOURS))
    test = ft.where("latest")

    fitted, sizes, scored = {}, [], test.where("false").select(F.lit("").alias("model"), "label", F.lit(0.0).alias("prediction"), F.lit(0.0).alias("score"))
    n_test, test_frauds = test.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    for name, train in (("current", ft.where("not latest and not streamed")), ("candidate", ft.where("not latest"))):
        n, frauds = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
        sizes.append((name, n, frauds, n_test, test_frauds))
        if 0 < frauds < n:
            fitted[name] = models.fit_forest(sampling.class_weights(train, "label"))
            found = models.score(fitted[name], test)
            scored = scored.union(found.select(F.lit(name), "label", "prediction", F.col("fraud_probability").alias("score")))
    scored = checkpointed(scored)
    metrics = ev.with_metrics(ev.confusion_counts(scored, ["model"])).join(curves.curve_areas(curves.curve_points(scored, ["model"]), ["model"]), "model", "left")
    report = checkpointed(
        spark.createDataFrame(sizes, "model string, n_train long, train_frauds long, n_test long, test_frauds long").join(metrics.select("model", *METRICS), "model", "left")
    )
    aupr = {r.model: -1.0 if r.aupr is None else r.aupr for r in report.select("model", "aupr").collect()}
    kept = "candidate" if aupr["candidate"] > aupr["current"] else "current"
    if kept in fitted:
        models.save_model(fitted[kept], model_path or join_path(base, "forest"))
    report = report.withColumn("kept", F.col("model") == kept)
    files.store_metrics(report, base, "metrics")
    return report
