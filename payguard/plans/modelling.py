"""Model jobs: the class-weighted forest, its tuning and scoring, and the logistic baseline."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.functions.columns import fraud_probability
from payguard.operators import curves, explain, features, models, sampling
from payguard.operators import evaluation as ev
from payguard.plans.common import transactions
from payguard.schema import FEATURE_COLUMNS, MODEL_INPUT_COLUMNS
from payguard.session import checkpointed, join_path, work_dir
from payguard.sources.tables import read_predictions, read_score_requests

# Partitions that forests are trained in, whatever the session's settings.
TRAINING_PARTITIONS = 64


def modelling_features(spark: SparkSession, data_dir: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """Feature table of the modelling population with its split; rows with an invalid feature dropped."""
    pop = sampling.modelling_population(transactions(spark, data_dir, MODEL_INPUT_COLUMNS), cap)
    ft = features.drop_invalid_features(features.feature_table(pop))
    return sampling.split_dataset(ft)


def weighted_training_rows(ft: DataFrame) -> DataFrame:
    """Training split rows with balanced class weights."""
    return sampling.class_weights(ft.where(F.col("split") == "train"), "label")


def placed(ft: DataFrame) -> DataFrame:
    """Store rows by ``txn_id`` in a fixed number of sorted partitions.

    Bootstrap draws go by place, so the same transactions and seed give the same trees on any cluster.
    Training also reads the table more than once, and a lost executor recomputes from here.
    """
    return checkpointed(ft.repartition(TRAINING_PARTITIONS, "txn_id").sortWithinPartitions("txn_id", *FEATURE_COLUMNS))


def trained_forest(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str, DataFrame]:
    """Fit the forest with the chosen settings on the stored transactions.

    Returns the model, the folder it was saved to, and the split feature table.
    """
    ft = placed(modelling_features(spark, data_dir))
    model = models.fit_forest(weighted_training_rows(ft))
    return model, models.save_model(model, join_path(work_dir(spark, "models"), "forest")), ft


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted forest (20 trees, depth 7); one row per tree with its shape."""
    model, _, _ = trained_forest(spark, data_dir)
    return spark.createDataFrame(models.tree_summary(model), "tree_id int, depth int, num_nodes int")


def tune_forest(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Three-fold cross-validation of forest size and depth by AUPR; saves the best one fitted on all training rows."""
    train = weighted_training_rows(placed(modelling_features(spark, data_dir)))
    model, rows = models.tune_forest(train.withColumn("fold", sampling.fold_column("txn_id", 3)))
    models.save_model(model, model_path or join_path(work_dir(spark, "models"), "forest_tuned"))
    return spark.createDataFrame(rows, "numTrees int, maxDepth int, avg_aupr double, chosen boolean")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained forest's feature importances, most important first."""
    model, _, _ = trained_forest(spark, data_dir)
    return spark.createDataFrame(models.importances(model), "rank int, feature string, importance double")


def prediction_records(scored: DataFrame, model: str) -> DataFrame:
    """Scored feature rows in the form of the stored prediction table, stamped with the current time."""
    copied = ["step", "typeIndex", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
    return scored.select(
        "txn_id", F.lit(model).alias("model"), "split", *copied,
        F.col("label").cast("int").alias("actual_isFraud"), F.col("prediction").alias("predicted_isFraud"), "probability",
        F.current_timestamp().alias("scored_at"),
    )


def write_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Replace the stored prediction table with the forest's test predictions and read it back."""
    model, _, ft = trained_forest(spark, data_dir)
    table = output or join_path(work_dir(spark, "tables"), "predictions.parquet")
    prediction_records(models.score(model, ft.where(F.col("split") == "test")), "forest").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted class of the held-out test rows under the trained forest."""
    model, _, ft = trained_forest(spark, data_dir)
    scored = models.score(model, ft.where(F.col("split") == "test"))
    return scored.select("txn_id", "label", "raw_fraud", "probability", "prediction")


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered the fraud probability of the forest's test alerts."""
    model, path, ft = trained_forest(spark, data_dir)
    alerts = checkpointed(models.score(model, ft.where(F.col("split") == "test")).where("prediction = 1"))
    found = explain.contributions(model, path, alerts.select("txn_id", *FEATURE_COLUMNS))
    return found.join(alerts.select("txn_id", "fraud_probability"), "txn_id")


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forest with overwrite, load it back and score the test rows with both."""
    model, _, ft = trained_forest(spark, data_dir)
    path = join_path(work_dir(spark, "models"), "forest_roundtrip")
    models.save_model(model, path)
    models.save_model(model, path)  # a second save over the first must succeed
    loaded = models.load_model(path)
    test = ft.where(F.col("split") == "test")
    before = models.score(model, test).select("txn_id", F.col("fraud_probability").alias("p_fraud_before"))
    after = models.score(loaded, test).select("txn_id", F.col("fraud_probability").alias("p_fraud_after"))
    return before.join(after, "txn_id")


# Defaults of the ad-hoc scoring form for fields left empty.
REQUEST_DEFAULTS = {
    "type": "CASH_OUT",
    "amount": 1000.0,
    "oldbalanceOrg": 1000.0,
    "newbalanceOrig": 0.0,
    "oldbalanceDest": 0.0,
    "newbalanceDest": 1000.0,
    "isFlaggedFraud": 0,
}


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score analysts' what-if transactions; verdict and fraud percentage per request."""
    model, _, _ = trained_forest(spark, data_dir)
    req = read_score_requests(spark, data_dir)
    filled = req.select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in REQUEST_DEFAULTS.items()],
    ).withColumn("step", F.lit(1))
    derived = features.derive_features(filled)
    scored = models.score(model, derived)
    return scored.select(
        "request_id", *REQUEST_DEFAULTS.keys(), "fraud_probability",
        F.when(F.col("fraud_probability") > 0.5, F.lit("fraud")).otherwise(F.lit("normal")).alias("verdict"),
        (F.col("fraud_probability") * 100.0).alias("fraud_pct"),
    )


# Logistic baseline over stored predictions ----------------------------------------


def logistic_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled features of the logistic model's training transactions."""
    p = read_predictions(spark, data_dir).where((F.col("model") == "logistic") & (F.col("split") == "train"))
    p = p.select("txn_id", F.col("actual_isFraud").alias("label_p"))
    ft = features.fill_features(features.feature_table(transactions(spark, data_dir, MODEL_INPUT_COLUMNS)))
    return p.join(ft.drop("label"), "txn_id").withColumnRenamed("label_p", "label")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training means and population deviations of the eleven features."""
    stats = models.standardization_stats(logistic_training_rows(spark, data_dir))
    return spark.createDataFrame(stats, "position int, feature string, mean double, scale double")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression on standardised training features; one row per coefficient."""
    # The statistics, the weights and the fit each read the rows, so they are joined and de-duplicated once.
    rows = checkpointed(logistic_training_rows(spark, data_dir))
    stats = models.standardization_stats(rows)
    train = sampling.class_weights(models.standardize(rows, stats), "label")
    model = models.fit_logistic(train)
    return spark.createDataFrame(models.logistic_coefficients(model), "position int, feature string, coefficient double")


def _logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_predictions(spark, data_dir).where(F.col("model") == "logistic")
    return p.select("txn_id", "split", F.col("actual_isFraud").alias("label"), fraud_probability("probability").alias("score"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt-scale the logistic model's scores: fit on validation, apply to test."""
    s = _logistic_scores(spark, data_dir)
    a, b = models.fit_platt(s.where(F.col("split") == "validation"))
    test = s.where(F.col("split") == "test")
    return test.select("txn_id", "score", models.calibrated(a, b).alias("calibrated"), F.lit(a).alias("a"), F.lit(b).alias("b"))


def variant_report(validation: DataFrame, test: DataFrame, spark: SparkSession) -> DataFrame:
    """Per-class test report for the default, tuned, calibrated_default and calibrated_tuned variants.

    Thresholds are tuned on validation scores (raw, and calibrated for the calibrated
    variants); the calibrator is fitted on validation too.
    """
    a, b = models.fit_platt(validation)
    val = validation.withColumn("cal", models.calibrated(a, b))
    tst = test.withColumn("cal", models.calibrated(a, b))
    one = val.select(F.lit(1).alias("g"))
    groups = one.limit(1)
    raw_t = curves.best_threshold(curves.curve_points(val.withColumn("g", F.lit(1)), ["g"], "label", "score"), groups, ["g"]).first()["threshold"]
    cal_t = curves.best_threshold(curves.curve_points(val.withColumn("g", F.lit(1)).drop("score").withColumnRenamed("cal", "score"), ["g"], "label", "score"), groups, ["g"]).first()["threshold"]
    variants = [("default", "score", 0.5), ("tuned", "score", raw_t), ("calibrated_default", "cal", 0.5), ("calibrated_tuned", "cal", cal_t)]
    long = tst.select(
        "label",
        F.inline(F.array(*[F.struct(F.lit(v).alias("variant"), F.lit(float(t)).alias("threshold"), F.col(c).alias("s")) for v, c, t in variants])),
    )
    preds = long.select("variant", "threshold", "label", ev.threshold_predictions("s", F.col("threshold")))
    m = ev.with_metrics(ev.confusion_counts(preds, ["variant", "threshold"]))
    return ev.per_class_rows(m, ["variant", "threshold"]).select("variant", "class", "threshold", "precision", "recall", "f1", "support")


def compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model on test at default and validation-tuned thresholds, raw and calibrated."""
    s = _logistic_scores(spark, data_dir)
    return variant_report(s.where(F.col("split") == "validation"), s.where(F.col("split") == "test"), spark)
