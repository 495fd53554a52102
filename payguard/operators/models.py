"""Model training, scoring, persistence, standardisation and calibration (MLlib).

Training data stays distributed: MLlib's random forest and logistic regression fit
from aggregated statistics computed by tasks; only the model (a few trees or
coefficients) lives on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.operators import features as feat
from payguard.schema import FEATURE_COLUMNS

# The forest configuration the training job settled on (20 trees of depth 7).
FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 7,
    "impurity": "gini",
    "maxBins": 32,
    "bootstrap": True,
    "featureSubsetStrategy": "sqrt",
    "seed": 42,
}
# The cross-validation grid, in grid order (ties go to the earlier entry).
TUNING_GRID = [(20, 5), (20, 7), (50, 5), (50, 7)]
MARGIN_CLIP = 36.0
# A regression makes hundreds of passes over its rows. With fewer rows than this in a task, starting the task takes longer than its work.
ROWS_PER_TASK = 100_000


def in_few_tasks(train: DataFrame, rows: float) -> DataFrame:
    """Merge partitions that are too small for an iterative fit; large tables keep theirs."""
    return train.coalesce(max(1, int(rows // ROWS_PER_TASK)))


class OneClassError(ValueError):
    """Training input holds a single class, so no classifier can be fitted."""


class ModelNotFoundError(FileNotFoundError):
    """No saved model exists at the given path."""


def require_two_classes(df: DataFrame, label: str = "label") -> DataFrame:
    """Fail clearly when the training rows do not hold both classes (one tiny aggregate).

    Returns the rows with the number of classes noted on the label, which saves a classifier from
    reading all rows to find it.
    """
    row = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"), F.max(label).alias("top")).first()
    if row is None or row["n0"] == 0 or row["n1"] == 0:
        raise OneClassError(f"training input needs both classes; got {row['n0'] if row else 0} normal and {row['n1'] if row else 0} fraud rows")
    return df.withMetadata(label, {"ml_attr": {"type": "nominal", "num_vals": int(row["top"]) + 1}})


def forest(params: dict | None = None, weight_col: str | None = "classWeight") -> RandomForestClassifier:
    p = {**FOREST_PARAMS, **(params or {})}
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", **p)
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf


def fit_forest(train: DataFrame, params: dict | None = None, weight_col: str | None = "classWeight") -> PipelineModel:
    """Fit assembler + class-weighted forest on rows whose features are all valid.

    The saved pipeline carries its own assembler (``keep`` mode), so batch, stream and
    ad-hoc scoring feed it the same feature columns.
    """
    pipe = Pipeline(stages=[feat.assembler("keep"), forest(params, weight_col)])
    return pipe.fit(require_two_classes(train))


def tune_forest(train: DataFrame, folds: int = 3, fold_col: str = "fold", parallelism: int = 4) -> tuple[PipelineModel, list[tuple]]:
    """Cross-validate the grid on ``fold_col`` folds, maximising unweighted exact AUPR.

    Returns the best combination fitted on all rows, as a pipeline that scores plain features, and
    rows of (numTrees, maxDepth, avg_aupr, chosen) in grid order. Ties go to the earlier entry.
    """
    train = require_two_classes(train)
    assembler, rf = feat.assembler("keep"), forest()
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderPR", numBins=0)
    cv = CrossValidator(
        estimator=rf, estimatorParamMaps=[{rf.numTrees: t, rf.maxDepth: d} for t, d in TUNING_GRID], evaluator=evaluator,
        numFolds=folds, foldCol=fold_col, parallelism=parallelism, seed=FOREST_PARAMS["seed"],
    )
    found = cv.fit(assembler.transform(train))
    best = found.avgMetrics.index(max(found.avgMetrics))
    rows = [(t, d, float(metric), i == best) for i, ((t, d), metric) in enumerate(zip(TUNING_GRID, found.avgMetrics))]
    return PipelineModel(stages=[assembler, found.bestModel]), rows


def tree_summary(model: PipelineModel):
    """(tree_id, depth, num_nodes) of each tree of a fitted forest pipeline."""
    rf = model.stages[-1]
    return [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(rf.trees)]


def importances(model: PipelineModel):
    """(rank, feature, importance) sorted by importance descending, ties by model order."""
    vec = model.stages[-1].featureImportances.toArray()
    pairs = sorted(enumerate(vec), key=lambda p: (-p[1], p[0]))
    return [(r + 1, FEATURE_COLUMNS[i], float(v)) for r, (i, v) in enumerate(pairs)]


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (plain array [p(normal), p(fraud)]), ``raw_fraud``, ``fraud_probability``
    and ``prediction`` (1.0 only when p(fraud) > 0.5)."""
    out = model.transform(df)
    prob = vector_to_array("probability")
    out = out.withColumns(
        {
            "raw_fraud": vector_to_array("rawPrediction").getItem(1),
            "probability": prob,
        }
    )
    out = out.withColumn("fraud_probability", F.col("probability").getItem(1))
    return out.withColumn("prediction", F.when(F.col("fraud_probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))).drop("rawPrediction", "features")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline, or raise :class:`ModelNotFoundError` naming the path."""
    try:
        return PipelineModel.load(path)
    except Exception as e:
        msg = str(e)
        if "does not exist" in msg or "PATH_NOT_FOUND" in msg or "FileNotFound" in msg or "No such file" in msg:
            raise ModelNotFoundError(f"no saved model at {path}") from e
        raise


# Standardisation -----------------------------------------------------------------


def standardization_stats(train: DataFrame, columns: list[str] = FEATURE_COLUMNS):
    """(position, feature, mean, scale) with population deviation; a constant feature scales by 1.

    One aggregate over the training rows; 11 pairs of numbers come back.
    """
    row = train.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = []
    for i, c in enumerate(columns):
        m = row[f"m_{c}"]
        s = row[f"s_{c}"]
        out.append((i + 1, c, float(m) if m is not None else 0.0, float(s) if s not in (None, 0.0) else 1.0))
    return out


def standardize(df: DataFrame, stats) -> DataFrame:
    """Replace each feature by (x - mean) / scale, as a narrow projection."""
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for _, c, m, s in stats})


def standardizer(stats) -> SQLTransformer:
    """Pipeline stage that adds each feature's standardised copy, ``z_<feature>``."""
    scaled = ", ".join(f"(CAST(`{c}` AS DOUBLE) - CAST('{m!r}' AS DOUBLE)) / CAST('{s!r}' AS DOUBLE) AS `z_{c}`" for _, c, m, s in stats)
    return SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__")


def fit_logistic(train: DataFrame, weight_col: str = "classWeight", max_iter: int = 1000, tol: float = 1e-10, stats=None):
    """Balanced L2 logistic regression with C = 1 on standardised features.

    ``train`` holds standardised features already, unless ``stats`` (means and scales) are given;
    then they are part of the fitted pipeline, which takes and scores plain features.

    The objective sum_i w_i * logloss_i + |b|^2 / 2 equals MLlib's
    (1 / sum w) * sum_i w_i * logloss_i + regParam / 2 * |b|^2 with regParam = 1 / sum w.
    """
    require_two_classes(train)
    total_w = train.agg(F.sum(weight_col)).first()[0]
    lr = LogisticRegression(
        labelCol="label", featuresCol="features", weightCol=weight_col, regParam=1.0 / float(total_w),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    if stats is None:
        stages = [feat.assembler("keep"), lr]
    else:
        columns = [f"z_{c}" for _, c, _, _ in stats]
        stages = [standardizer(stats), VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep"), lr]
    # Balanced weights add up to the number of rows.
    return Pipeline(stages=stages).fit(in_few_tasks(train, total_w))


def logistic_coefficients(model: PipelineModel):
    lr = model.stages[-1]
    rows = [(0, "intercept", float(lr.intercept))]
    rows += [(i + 1, c, float(v)) for i, (c, v) in enumerate(zip(FEATURE_COLUMNS, lr.coefficients.toArray()))]
    return rows


# Calibration ---------------------------------------------------------------------


def margin(score_col: str = "score"):
    """Log-odds of a probability, clipped to [-36, 36]."""
    s = F.col(score_col)
    raw = F.log(s / (F.lit(1.0) - s))
    return (
        F.when(s >= 1.0, F.lit(MARGIN_CLIP))
        .when(s <= 0.0, F.lit(-MARGIN_CLIP))
        .otherwise(F.greatest(F.lit(-MARGIN_CLIP), F.least(F.lit(MARGIN_CLIP), raw)))
    )


def fit_platt(scored: DataFrame, label: str = "label", score_col: str = "score"):
    """Platt scaling: (a, b) minimising cross-entropy of sigmoid(a m + b) against smoothed targets.

    Targets are (n1 + 1) / (n1 + 2) for positives and 1 / (n0 + 2) for negatives. Each row
    enters the weighted logistic fit twice, as label 1 with weight t and label 0 with
    weight 1 - t, which is exactly that cross-entropy.
    """
    rows = scored.where(F.col(score_col).isNotNull() & ~F.isnan(score_col) & F.col(label).isNotNull())
    counts = rows.agg(F.count_if(F.col(label) == 1).alias("n1"), F.count_if(F.col(label) != 1).alias("n0")).first()
    n1, n0 = counts["n1"], counts["n0"]
    t_pos = (n1 + 1.0) / (n1 + 2.0)
    t_neg = 1.0 / (n0 + 2.0)
    base = rows.select(margin(score_col).alias("m"), F.when(F.col(label) == 1, F.lit(t_pos)).otherwise(F.lit(t_neg)).alias("t"))
    doubled = base.select(
        "m", F.inline(F.array(F.struct(F.lit(1.0).alias("y"), F.col("t").alias("w")), F.struct(F.lit(0.0).alias("y"), (1 - F.col("t")).alias("w"))))
    ).where(F.col("w") > 0)
    assembled = VectorAssembler(inputCols=["m"], outputCol="mv").transform(doubled)
    lr = LogisticRegression(labelCol="y", featuresCol="mv", weightCol="w", regParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)
    fitted = lr.fit(in_few_tasks(assembled, 2 * (n0 + n1)))
    return float(fitted.coefficients[0]), float(fitted.intercept)


def calibrated(a: float, b: float, score_col: str = "score"):
    """sigmoid(a * margin + b) as a Column."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * margin(score_col) + F.lit(b))))
