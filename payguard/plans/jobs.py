"""End-to-end jobs: exploration, the forest training job and the logistic baseline job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import curves, explore, features, models, sampling
from payguard.operators import evaluation as ev
from payguard.plans.common import transactions
from payguard.plans.modelling import placed, prediction_records, variant_report
from payguard.schema import MODEL_INPUT_COLUMNS, MONEY_COLUMNS, TRANSFERS_COLUMNS
from payguard.session import checkpointed, join_path, work_dir
from payguard.sources import files


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write class counts, type counts, fraud by type, the log amount histogram, the
    correlation matrix and box statistics as tables; return (table, path, rows).

    The de-duplicated transaction table is checkpointed once to the shared checkpoint
    folder, so the six summaries read it instead of re-running the de-duplication, and
    a lost executor only recomputes from that checkpoint.
    """
    base = work_dir(spark, "exploration")
    txns = checkpointed(transactions(spark, data_dir, TRANSFERS_COLUMNS))
    tables = {
        "class_distribution": explore.class_distribution(txns),
        "type_distribution": explore.type_distribution(txns),
        "fraud_by_type": explore.fraud_by_type(txns),
        "amount_histogram": explore.amount_histogram(txns),
        "correlation_matrix": explore.correlation_matrix(txns),
        "box_statistics": explore.box_statistics(explore.unpivot_amounts(txns, columns=MONEY_COLUMNS)),
    }
    rows = []
    for name, df in tables.items():
        path = join_path(base, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def _forest_metrics(scored: DataFrame) -> DataFrame:
    groups = ["split"]
    m = ev.with_metrics(ev.confusion_counts(scored, groups))
    a = curves.curve_areas(curves.curve_points(scored, groups, "label", "fraud_probability"), groups).select("split", "auroc", "aupr")
    j = m.join(F.broadcast(a), "split", "left")
    return j.select(
        F.col("split").alias("dataset"), F.col("n").cast("long"), F.col("positives").cast("long"), "auroc", "aupr", "accuracy",
        "weighted_precision", "weighted_recall", "weighted_f1", "fraud_precision", "fraud_recall", "fraud_f1", "fraud_f2",
    )


def forest_job(spark: SparkSession, data_dir: str, tune: bool = True, output: str | None = None) -> DataFrame:
    """Load, cap, derive, split, weight, tune (unless told not to), train, evaluate and store.

    Writes to ``output``, or a fresh folder: the split CSV folders, the model, the metrics (CSV and JSON), the feature importances,
    the curve points of every split and the test predictions; returns the metrics per split.
    """
    base = output or work_dir(spark, "forest_job")
    pop = sampling.modelling_population(transactions(spark, data_dir, MODEL_INPUT_COLUMNS))
    ft = placed(sampling.split_dataset(features.feature_table(pop)))
    files.write_splits(ft, join_path(base, "splits"))
    valid = features.drop_invalid_features(ft)
    train = sampling.class_weights(valid.where(F.col("split") == "train"), "label")
    model = models.tune_forest(train.withColumn("fold", sampling.fold_column("txn_id", 3)))[0] if tune else models.fit_forest(train)
    models.save_model(model, join_path(base, "model"))
    scored = models.score(model, valid)
    metrics = checkpointed(_forest_metrics(scored))
    files.store_metrics(metrics, base, "metrics")
    importances = spark.createDataFrame(models.importances(model), "rank int, feature string, importance double")
    importances.write.mode("overwrite").parquet(join_path(base, "feature_importances"))
    curve = curves.curve_points(scored, ["split"], "label", "fraud_probability")
    curve.write.mode("overwrite").parquet(join_path(base, "curve_points"))
    test = prediction_records(scored.where(F.col("split") == "test"), "forest")
    test.write.mode("overwrite").parquet(join_path(base, "predictions"))
    return metrics


def baseline_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train the balanced logistic baseline on the saved splits, report it, tune and calibrate.

    Steps: write the split folders from the stored transactions, read them back (failing
    on a split with no part file), zero-fill features, standardise with training
    statistics, fit, save the model, store validation and test metrics, then compare the
    default, tuned and calibrated variants on test and store that summary as CSV.
    """
    base = output or work_dir(spark, "baseline_job")
    pop = sampling.modelling_population(transactions(spark, data_dir, MODEL_INPUT_COLUMNS))
    splits_dir = join_path(base, "splits")
    files.write_splits(sampling.split_dataset(features.feature_table(pop)), splits_dir)
    data = checkpointed(features.fill_features(files.read_splits(spark, splits_dir)).where(F.col("label").isNotNull()))
    stats = models.standardization_stats(data.where(F.col("split") == "train"))
    train = sampling.class_weights(data.where(F.col("split") == "train"), "label")
    model = models.fit_logistic(train, stats=stats)
    models.save_model(model, join_path(base, "model"))
    scored = models.score(model, data.where(F.col("split").isin("validation", "test"))).select(
        "split", "label", "prediction", F.col("fraud_probability").alias("score")
    )
    scored = checkpointed(scored)
    m = ev.with_metrics(ev.confusion_counts(scored, ["split"]))
    a = curves.curve_areas(curves.curve_points(scored, ["split"]), ["split"]).select("split", "auroc")
    metrics = m.join(F.broadcast(a), "split", "left").select(
        F.when(F.col("split") == "validation", F.lit("val")).otherwise(F.col("split")).alias("split"), "accuracy",
        F.col("fraud_precision").alias("precision"), F.col("fraud_recall").alias("recall"), F.col("fraud_f1").alias("f1"),
        F.coalesce(F.col("auroc"), F.lit(float("nan"))).alias("roc_auc"),
    )
    files.store_metrics(metrics, base, "metrics_baseline")
    report = variant_report(scored.where(F.col("split") == "validation"), scored.where(F.col("split") == "test"), spark)
    report = checkpointed(report)
    report.write.mode("overwrite").option("header", True).csv(join_path(base, "variant_summary"))
    return report
