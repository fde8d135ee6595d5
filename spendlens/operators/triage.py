"""Learned triage of flagged connector-days from reviewer verdicts.

Reviewers label connector-days: ``confirmed_waste`` is positive,
``expected_growth`` and ``false_alarm`` negative, ``needs_info`` and blanks
unlabelled.  Features describe a connector-day using only its own and earlier
data: the day's worst score, excess and cost, cost against its baseline and
against the catalog's typical cost, weekend, and how often the connector was
flagged before.  A Spark ML pipeline (assembler, scaler, logistic regression)
is fitted with 5-fold cross-validation that chooses between the full feature
set and the score alone and picks the regularisation, all by area under the
ROC curve.  The full feature set must beat the score alone by a clear margin
in the folds before it is used, because with a few hundred labels a small
fold-average gain is mostly noise and a noisy model ranks worse on new days.  Fitting is distributed; the labelled set grows with feedback
volume, never with billing volume.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.session import checkpoint_dir

POSITIVE = ("confirmed_waste",)
NEGATIVE = ("expected_growth", "false_alarm")
FULL_FEATURES = (
    "score",
    "excess_ratio",
    "cost_ratio",
    "log_cost",
    "catalog_ratio",
    "is_weekend",
    "prior_flags",
    "log_excess",
)
SCORE_ONLY = ("score",)
SEED = 42
FOLDS = 5
# Fold-average AUC gain the full feature set needs over the score alone.
FULL_MARGIN = 0.01


def day_features(scored: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """One row of features per scored connector-day (connector, usage_date)."""
    per_day = scored.groupBy("connector", "usage_date").agg(
        F.max("anomaly_score").alias("score"),
        F.sum("excess_cost_usd").alias("excess"),
        F.sum("total_cost_usd").alias("total"),
        F.sum("baseline_cost_usd").alias("baseline"),
        F.max(F.col("is_anomaly").cast("int")).alias("flagged"),
    )
    if catalog is not None:
        per_day = per_day.join(
            catalog.select("connector", F.col("base_cost_usd").alias("_base")), "connector", "left"
        )
    else:
        per_day = per_day.withColumn("_base", F.lit(None).cast("double"))
    history = Window.partitionBy("connector").orderBy("usage_date").rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.col("total"), F.lit(0.0))
    return per_day.select(
        "connector",
        "usage_date",
        F.col("flagged").cast("boolean").alias("flagged"),
        F.col("score").cast("double").alias("score"),
        F.coalesce(F.try_divide(F.col("excess"), F.nullif(total, F.lit(0.0))), F.lit(0.0)).alias("excess_ratio"),
        F.coalesce(F.try_divide(total, F.nullif(F.col("baseline"), F.lit(0.0))), F.lit(1.0)).alias("cost_ratio"),
        F.log1p(F.greatest(total, F.lit(0.0))).alias("log_cost"),
        F.coalesce(F.try_divide(total, F.nullif(F.col("_base"), F.lit(0.0))), F.lit(1.0)).alias("catalog_ratio"),
        (F.weekday("usage_date") >= 5).cast("double").alias("is_weekend"),
        F.coalesce(F.sum("flagged").over(history), F.lit(0)).cast("double").alias("prior_flags"),
        F.log1p(F.greatest(F.coalesce(F.col("excess"), F.lit(0.0)), F.lit(0.0))).alias("log_excess"),
    )


def labelled_days(features: DataFrame, latest_verdicts: DataFrame) -> DataFrame:
    """Feature rows with a 0/1 label from the current verdict, labelled days only."""
    label = (
        F.when(F.col("verdict").isin(*POSITIVE), F.lit(1.0))
        .when(F.col("verdict").isin(*NEGATIVE), F.lit(0.0))
    )
    joined = features.join(latest_verdicts.select("connector", "usage_date", "verdict"), ["connector", "usage_date"])
    return joined.select("*", label.alias("label")).where(F.col("label").isNotNull()).drop("verdict")


def _pipeline(features=FULL_FEATURES):
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, scaler, model]), assembler, model


def prior_days(spark: SparkSession) -> DataFrame:
    """Six made-up labelled days that hold before any verdict: high scores are waste, low ones are not.

    They let the same fit run on any number of verdicts, none or one kind included.
    """
    neutral = {"cost_ratio": 1.0, "catalog_ratio": 1.0}
    score = F.col("id") * 2.0
    return spark.range(6).select(
        *[(score if c == "score" else F.lit(neutral.get(c, 0.0))).alias(c) for c in FULL_FEATURES],
        (score > 4.0).cast("double").alias("label"),
    )


def fit_triage(labelled: DataFrame, folds: int = FOLDS, seed: int = SEED):
    """Cross-validated choice of feature set and regularisation; None if the score alone ranks best."""
    pipeline, assembler, model = _pipeline()
    full = [{assembler.inputCols: list(FULL_FEATURES), model.regParam: r} for r in (0.01, 0.1, 1.0)]
    grid = [*full, {assembler.inputCols: list(SCORE_ONLY), model.regParam: 0.1}]
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        seed=seed, parallelism=4)
    rows = labelled.select(*FULL_FEATURES, "label").unionByName(prior_days(labelled.sparkSession))
    fitted = cv.fit(rows)
    *with_all, score_alone = fitted.avgMetrics
    return fitted.bestModel if max(with_all) >= score_alone + FULL_MARGIN else None


def score_days(model, features: DataFrame) -> DataFrame:
    """``p_waste`` for feature rows: the model's probability, or a fixed logistic
    curve of the robust score where the score alone ranks best."""
    if model is None:
        return features.withColumn("p_waste", F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("score") - F.lit(4.0)))))
    scored = model.transform(features)
    return scored.withColumn("p_waste", vector_to_array("probability")[1]).drop(
        "raw_features", "features", "rawPrediction", "probability", "prediction"
    )


def _materialised_features(scored: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Day features written to the reliable checkpoint folder, so the many
    passes of model fitting read a short plan instead of re-scoring billing."""
    checkpoint_dir(scored.sparkSession)
    return day_features(scored, catalog).checkpoint(eager=True)


def anomaly_triage(scored: DataFrame, latest_verdicts: DataFrame, catalog: DataFrame | None = None,
                   seed: int = SEED) -> DataFrame:
    """``p_waste`` for every flagged connector-day that has no label yet."""
    features = _materialised_features(scored, catalog)
    labelled = labelled_days(features, latest_verdicts).checkpoint(eager=True)
    model = fit_triage(labelled, seed=seed)
    unlabelled = features.where("flagged").join(
        labelled.select("connector", "usage_date"), ["connector", "usage_date"], "left_anti"
    )
    return score_days(model, unlabelled).select("connector", "usage_date", "p_waste")


def cross_validated_auc(scored: DataFrame, latest_verdicts: DataFrame, catalog: DataFrame | None = None,
                        folds: int = FOLDS, seed: int = SEED) -> tuple[float, float]:
    """Held-out check: pooled out-of-fold AUC of ``p_waste`` and AUC of the score alone,
    over the labelled days.  Each fold's model is fitted (with its own inner
    selection) on the other folds only."""
    features = _materialised_features(scored, catalog)
    labelled = (
        labelled_days(features, latest_verdicts)
        .withColumn("_fold", (F.rand(seed) * folds).cast("int"))
        .checkpoint(eager=True)
    )
    parts = []
    for k in range(folds):
        train = labelled.where(F.col("_fold") != k).drop("_fold")
        test = labelled.where(F.col("_fold") == k).drop("_fold")
        parts.append(score_days(fit_triage(train, folds=3, seed=seed), test).select("label", "p_waste", "score"))
    pooled = parts[0]
    for p in parts[1:]:
        pooled = pooled.unionByName(p)
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    model_auc = evaluator.setRawPredictionCol("p_waste").evaluate(pooled)
    score_auc = evaluator.setRawPredictionCol("score").evaluate(pooled)
    return model_auc, score_auc
