"""Choice among kinds of classifier for credit applications, by cross-validation."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.operators.metrics import exact_auc
from flowmill.plans.learning import CREDIT_FEATURES, assemble, credit
from flowmill.session import cut_lineage, run_dir


def classifiers(seed: int) -> dict:
    """Each kind of model by name, with the column that ranks rows for class 1."""
    return {"forest": (RandomForestClassifier(numTrees=20, impurity="gini", maxDepth=3, seed=seed), "probability"),
            "logistic": (LogisticRegression(regParam=0.0), "probability"),
            "svm": (LinearSVC(regParam=0.0), "rawPrediction"),
            "tree": (DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=seed), "probability")}


def credit_model_choice(spark: SparkSession, folder: str, seed: int = 5043, out: str | None = None) -> DataFrame:
    """One row per kind of model: area under the ROC curve in 2-fold cross-validation and on unseen applications.

    Applications are dealt to the test part and the two folds once, at random, and written, so that all models see
    the same ones. The model with the best cross-validation is saved in ``out`` (by default a new shared folder).
    """
    data = assemble(credit(spark, folder), CREDIT_FEATURES).select(
        (F.col("creditability") == 1).cast("double").alias("label"), "features",
        (F.rand(seed) < 0.3).alias("test"), (F.rand(seed + 1) < 0.5).cast("int").alias("fold"))
    data = cut_lineage(data, "credit-parts")
    train, test = data.where("not test").cache(), data.where("test")
    rows, models = [], {}
    for name, (kind, ranking) in classifiers(seed).items():
        area = BinaryClassificationEvaluator(rawPredictionCol=ranking, numBins=0)
        fitted = CrossValidator(estimator=kind, estimatorParamMaps=[{}], evaluator=area, numFolds=2, foldCol="fold").fit(train)
        models[name] = fitted.bestModel
        scored = models[name].transform(test).withColumn("score", vector_to_array(ranking)[1])
        found = exact_auc(scored, "score", F.col("label") == 1).first()
        rows.append((name, float(fitted.avgMetrics[0]), found["auc"], found["positives"] + found["negatives"]))
    train.unpersist()
    chosen = min(rows, key=lambda r: (-r[1], r[0]))[0]
    models[chosen].write().save(out or run_dir(spark, "credit-model"))
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows],
                                 "model string, cv_auc double, test_auc double, test_rows bigint, chosen boolean")
