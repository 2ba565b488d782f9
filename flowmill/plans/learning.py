"""Model-training workloads: credit risk, rental demand, a marital survey, and
small vector sets (points, labelled trees, dirty TSV rows).

Features and metrics are DataFrame operations; models come from
``pyspark.ml``. Every job reads its raw lines, parses them with column
expressions, and returns a DataFrame of results.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier, LinearSVC,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.functions.numbers import strict_number
from flowmill.operators.ingest import (CREDIT_COLUMNS, DEMAND_COLUMNS, VALID, parse_credit, parse_demand,
                                       parse_dirty_tsv, parse_vector_lines, write_with_quarantine)
from flowmill.operators.metrics import error_rate, exact_auc, regression_metrics
from flowmill.plans.text_files import lines
from flowmill.session import read_table, run_dir

CREDIT_FEATURES = CREDIT_COLUMNS[1:]

# ---------------------------------------------------------------- credit

_CREDIT_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'"
_CREDIT_SHIFTED = {1, 6, 7, 9, 10, 11, 12, 14, 15, 16, 17, 18, 19, 20}
CREDIT_ROWS_SQL = (
    "SELECT " + ", ".join(
        f"CAST(f[{i + 1}] AS DOUBLE){' - 1' if i in _CREDIT_SHIFTED else ''} AS \"{c}\""
        for i, c in enumerate(CREDIT_COLUMNS))
    + " FROM (SELECT string_split(line, ',') AS f FROM credit_lines) WHERE len(f) = 21 AND "
    + " AND ".join(f"regexp_matches(f[{i + 1}], {_CREDIT_NUMBER})" for i in range(21)))


def with_credit(select: str) -> str:
    return f"WITH credit AS ({CREDIT_ROWS_SQL})\n{select}"


def parsed_credit(spark: SparkSession, folder: str) -> DataFrame:
    return parse_credit(read_table(spark, folder, "credit_lines"))


def credit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid credit applications: 21 doubles, coded fields shifted to start at 0."""
    return parsed_credit(spark, folder).where(F.col(VALID)).select(*CREDIT_COLUMNS)


CREDIT_INGEST_SQL = with_credit("SELECT * FROM credit")


def credit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse credit lines once, writing applications and the quarantine (raw lines)."""
    out = run_dir(spark, "credit")
    good, _ = write_with_quarantine(parsed_credit(spark, folder), out, CREDIT_COLUMNS, ["line"])
    return good.select(*CREDIT_COLUMNS)


CREDIT_CLASS_SUMMARY_SQL = with_credit("""
SELECT creditability, avg(balance) AS avgbalance, avg(amount) AS avgamt, avg(duration) AS avgdur
FROM credit GROUP BY creditability
""")

CREDIT_CLASS_SUMMARY_QUERY = """
SELECT creditability, avg(balance) AS avgbalance, avg(amount) AS avgamt, avg(duration) AS avgdur
FROM credit GROUP BY creditability
"""


def credit_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean balance, amount and duration per class, in SQL over a view named ``credit``."""
    credit(spark, folder).createOrReplaceTempView("credit")
    return spark.sql(CREDIT_CLASS_SUMMARY_QUERY)


CREDIT_BALANCE_DESCRIBE_SQL = with_credit("""
SELECT count(*) AS n, avg(balance) AS mean, stddev_samp(balance) AS stddev, min(balance) AS min, max(balance) AS max
FROM credit
""")


def credit_balance_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the balance."""
    c = F.col("balance")
    return credit(spark, folder).agg(F.count(F.lit(1)).alias("n"), F.avg(c).alias("mean"),
                                     F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"), F.max(c).alias("max"))


CREDIT_FEATURES_ASSEMBLE_SQL = with_credit(
    "SELECT creditability, [" + ", ".join(f'"{c}"' for c in CREDIT_FEATURES) + "] AS features FROM credit")


def assemble(df: DataFrame, columns: list[str], name: str = "features") -> DataFrame:
    """Pack numeric ``columns`` into one ML vector column."""
    return VectorAssembler(inputCols=columns, outputCol=name, handleInvalid="keep").transform(df)


def credit_features_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 credit features packed into one vector per application (returned as an array)."""
    packed = assemble(credit(spark, folder), CREDIT_FEATURES)
    return packed.select("creditability", vector_to_array("features").alias("features"))


def credit_split(spark: SparkSession, folder: str, weights: tuple[float, float] = (0.7, 0.3),
                 seed: int = 5043) -> DataFrame:
    """Split applications at random into disjoint ``train`` and ``test`` parts (seeded, repeatable)."""
    train, test = credit(spark, folder).randomSplit(list(weights), seed)
    cols = ["creditability", "balance", "amount"]
    return (train.select(F.lit("train").alias("part"), *cols)
            .unionByName(test.select(F.lit("test").alias("part"), *cols)))


CREDIT_SCORE_AUC_SQL = with_credit("""
, pos AS (SELECT balance FROM credit WHERE creditability = 1), neg AS (SELECT balance FROM credit WHERE creditability <> 1)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
         (SELECT sum(CASE WHEN p.balance > n.balance THEN 1.0 WHEN p.balance = n.balance THEN 0.5 ELSE 0 END)
          FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
       (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives
""")


def credit_score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under ROC of the balance as a score for good credit (creditability 1)."""
    return exact_auc(credit(spark, folder), "balance", F.col("creditability") == 1)


def credit_model_data(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Features, the frequency-indexed label, and the label mapping (``creditability, label``)."""
    data = assemble(credit(spark, folder), CREDIT_FEATURES)
    indexer = StringIndexer(inputCol="creditability", outputCol="label", stringOrderType="frequencyDesc").fit(data)
    mapping = data.sparkSession.createDataFrame(
        [(float(v), float(i)) for i, v in enumerate(indexer.labels)], "creditability double, label double")
    return indexer.transform(data), mapping


def _positive_score(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("score", vector_to_array("probability")[1])


def credit_risk_forest(spark: SparkSession, folder: str, seed: int = 5043, out: str | None = None) -> DataFrame:
    """Random forest on credit risk: held-out AUC and error metrics of the predicted class.

    Registers the ``credit`` view and prints the class summary first, as
    the analysis does. The model and its label mapping are saved in ``out/model`` and ``out/labels``
    (by default in a new folder of the shared one).
    """
    credit_class_summary(spark, folder).show()
    data, mapping = credit_model_data(spark, folder)
    train, test = data.randomSplit([0.7, 0.3], seed)
    train, test = train.cache(), test.cache()
    model = RandomForestClassifier(numTrees=20, impurity="gini", maxDepth=3, maxBins=32,
                                   featureSubsetStrategy="auto", seed=seed).fit(train)
    base = out or run_dir(spark, "credit_forest")
    model.write().save(f"{base}/model")
    mapping.write.mode("error").parquet(f"{base}/labels")
    scored = _positive_score(model.transform(test))
    auc = exact_auc(scored, "score", F.col("label") == 1).collect()[0]["auc"]
    m = regression_metrics(scored, "prediction", "label").collect()[0]
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        [(auc, m["mse"], m["mae"], m["rmse"], m["r2"], m["explained_variance"], int(m["rows"]))],
        "auc double, mse double, mae double, rmse double, r2 double, explained_variance double, test_rows bigint")


def credit_forest_cv(spark: SparkSession, folder: str, seed: int = 5043) -> DataFrame:
    """Choose forest settings by 2-fold cross-validation (AUC) over 16 combinations.

    Every row keeps its place in each growing tree, so that a level costs one step and not a walk from the root.
    """
    data, _ = credit_model_data(spark, folder)
    train, test = data.randomSplit([0.7, 0.3], seed)
    train = train.cache()
    forest = RandomForestClassifier(featureSubsetStrategy="auto", seed=seed, cacheNodeIds=True, checkpointInterval=-1)
    grid = (ParamGridBuilder().addGrid(forest.maxBins, [25, 31]).addGrid(forest.maxDepth, [5, 10])
            .addGrid(forest.numTrees, [20, 60]).addGrid(forest.impurity, ["entropy", "gini"]).build())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=evaluator, numFolds=2, seed=seed,
                        parallelism=4).fit(train)
    best = max(range(len(grid)), key=lambda i: (cv.avgMetrics[i], -i))
    test_auc = exact_auc(_positive_score(cv.bestModel.transform(test)), "score",
                         F.col("label") == 1).collect()[0]["auc"]
    train.unpersist()
    rows = [(int(m[forest.maxBins]), int(m[forest.maxDepth]), int(m[forest.numTrees]), str(m[forest.impurity]),
             float(cv.avgMetrics[i]), i == best, test_auc) for i, m in enumerate(grid)]
    return spark.createDataFrame(rows, "max_bins int, max_depth int, num_trees int, impurity string, "
                                       "mean_auc double, chosen boolean, test_auc double")


# ---------------------------------------------------------------- demand

DEMAND_FEATURES = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]

DEMAND_ROWS_SQL = (
    "SELECT " + ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(DEMAND_COLUMNS[:-1]))
    + ", try_cast(f[17] AS DOUBLE) AS cnt FROM (SELECT string_split(line, ',') AS f FROM demand_lines) WHERE len(f) = 17")


def with_demand(select: str) -> str:
    return f"WITH demand AS ({DEMAND_ROWS_SQL})\n{select}"


def demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly demand rows: 16 text fields and ``cnt`` as a double (null when not a number)."""
    return parse_demand(read_table(spark, folder, "demand_lines")).where(F.col(VALID)).select(*DEMAND_COLUMNS)


DEMAND_INGEST_SQL = with_demand("SELECT * FROM demand")


def demand_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless demand CSV as named text columns with a numeric count."""
    return demand(spark, folder)


DEMAND_FEATURE_INDEX_SQL = with_demand("\n".join(
    ("UNION ALL " if i else "") + f"""
SELECT "column", value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx, n FROM (
  SELECT '{c}' AS "column", {c} AS value, count(*) AS n FROM demand WHERE cnt IS NOT NULL GROUP BY {c})"""
    for i, c in enumerate(DEMAND_FEATURES)))


def demand_feature_index(spark: SparkSession, folder: str) -> DataFrame:
    """Category numbers of the eight demand features by falling frequency (ties by value text).

    All eight columns are counted in one pass (one row per column and
    value), then numbered per column.
    """
    rows = demand(spark, folder).where(F.col("cnt").isNotNull())
    pairs = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                            for c in DEMAND_FEATURES])).alias("p")).select("p.*")
    counted = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counted.select("column", "value", (F.row_number().over(w) - 1).cast("double").alias("idx"), "n")


DEMAND_FIXED_REGRESSION_METRICS_SQL = with_demand("""
, scored AS (SELECT cnt AS y, CAST(registered AS DOUBLE) AS p FROM demand
             WHERE cnt IS NOT NULL AND try_cast(registered AS DOUBLE) IS NOT NULL)
, m AS (SELECT avg(y) AS mean FROM scored)
SELECT avg((p - y) ^ 2) AS mse, avg(abs(p - y)) AS mae, sqrt(avg((p - y) ^ 2)) AS rmse,
       1 - sum((p - y) ^ 2) / sum((y - m.mean) ^ 2) AS r2, avg((p - m.mean) ^ 2) AS explained_variance,
       count(*) AS rows
FROM scored, m GROUP BY m.mean
""")


def demand_fixed_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Regression metrics of registered riders as a fixed prediction of the hourly count."""
    rows = demand(spark, folder).select(F.col("cnt"), strict_number("registered").alias("pred"))
    return regression_metrics(rows, "pred", "cnt")


def demand_regression_tuned(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Linear regression of the hourly count on eight indexed categories, tuned on a validation split.

    One fitted pipeline chains the eight indexers, the assembler and the
    regression; 12 settings are compared by RMSE on a 0.8 train/validation
    split of the training part.
    """
    rows = demand(spark, folder).where(F.col("cnt").isNotNull())
    train, test = rows.randomSplit([0.8, 0.2], seed)
    train = train.cache()
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in DEMAND_FEATURES]
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in DEMAND_FEATURES], outputCol="features")
    lr = LinearRegression(labelCol="cnt", featuresCol="features")
    pipeline = Pipeline(stages=[*indexers, assembler, lr])
    grid = (ParamGridBuilder().addGrid(lr.fitIntercept, [True, False])
            .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).addGrid(lr.maxIter, [10, 100]).build())
    tvs = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, trainRatio=0.8, seed=seed,
                               evaluator=RegressionEvaluator(labelCol="cnt", metricName="rmse"), parallelism=4)
    model = tvs.fit(train)
    best = min(range(len(grid)), key=lambda i: (model.validationMetrics[i], i))
    rmse = RegressionEvaluator(labelCol="cnt", metricName="rmse").evaluate(model.bestModel.transform(test))
    mean = train.agg(F.avg("cnt")).collect()[0][0]
    train.unpersist()
    base = test.agg(F.sqrt(F.avg((F.col("cnt") - F.lit(mean)) ** 2)).alias("b"), F.count(F.lit(1)).alias("n")) \
        .collect()[0]
    chosen = grid[best]
    return spark.createDataFrame(
        [(float(rmse), float(base["b"]), bool(chosen[lr.fitIntercept]), float(chosen[lr.elasticNetParam]),
          int(chosen[lr.maxIter]), int(base["n"]))],
        "rmse double, baseline_rmse double, fit_intercept boolean, elastic_net double, max_iter int, "
        "test_rows bigint")


# ---------------------------------------------------------------- survey

SURVEY_RECODE_SQL = """
SELECT CAST(CASE WHEN affairs > 0 THEN 1 ELSE 0 END AS INTEGER) AS affairs,
       CAST(CASE WHEN gender = 'female' THEN 0 ELSE 1 END AS INTEGER) AS gender, age, yearsmarried,
       CAST(CASE WHEN children = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS children,
       religiousness, education, occupation, rating
FROM survey_rows
"""

SURVEY_FEATURES = ["gender", "age", "yearsmarried", "children", "religiousness", "education", "occupation", "rating"]


def recode_case(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """Replace columns by CASE-style 0/1 rules; a null takes the rule's ``otherwise`` branch."""
    return df.withColumns(rules)


def survey_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Survey answers recoded to 0/1: any affair, gender (female 0), children (yes 1)."""
    rows = read_table(spark, folder, "survey_rows")
    out = recode_case(rows, {
        "affairs": F.when(F.col("affairs") > 0, F.lit(1)).otherwise(F.lit(0)),
        "gender": F.when(F.col("gender") == "female", F.lit(0)).otherwise(F.lit(1)),
        "children": F.when(F.col("children") == "yes", F.lit(1)).otherwise(F.lit(0)),
    })
    return out.select("affairs", "gender", "age", "yearsmarried", "children", "religiousness", "education",
                      "occupation", "rating")


def fit_affairs_model(spark: SparkSession, folder: str, seed: int = 12345):
    """The logistic model of the survey and its held-out 10% of rows."""
    data = assemble(survey_recode(spark, folder), SURVEY_FEATURES).withColumn("label", F.col("affairs").cast("double"))
    train, test = data.randomSplit([0.9, 0.1], seed)
    model = LogisticRegression(featuresCol="features", labelCol="label").fit(train)
    return model, test


def affairs_logistic(spark: SparkSession, folder: str, seed: int = 12345) -> DataFrame:
    """Held-out rows scored by a logistic model: raw score, probability of 1 and class.

    The fitted coefficients, intercept and loss per iteration are printed.
    """
    model, test = fit_affairs_model(spark, folder, seed)
    print("coefficients:", dict(zip(SURVEY_FEATURES, model.coefficients.toArray().tolist())))
    print("intercept:", model.intercept)
    print("loss per iteration:", model.summary.objectiveHistory)
    scored = model.transform(test)
    return scored.select(vector_to_array("features").alias("features"), F.col("affairs").alias("label"),
                         vector_to_array("rawPrediction")[1].alias("raw_score"),
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """A fitted logistic model's coefficients, intercept, parameters and loss per iteration,
    and a fitted decision tree's rules, as ``model, item, value`` rows."""
    model, _ = fit_affairs_model(spark, folder)
    rows = [("logistic", f"coefficient:{name}", repr(float(c)))
            for name, c in zip(SURVEY_FEATURES, model.coefficients.toArray())]
    rows.append(("logistic", "intercept", repr(float(model.intercept))))
    rows += [("logistic", f"param:{p.name}", str(v)) for p, v in sorted(model.extractParamMap().items(),
                                                                          key=lambda kv: kv[0].name)]
    rows += [("logistic", f"loss:{i}", repr(float(v))) for i, v in enumerate(model.summary.objectiveHistory)]
    tree = fit_tree(spark, folder)
    rows += [("decision_tree", f"rule:{i}", line) for i, line in enumerate(tree.toDebugString.splitlines())]
    return spark.createDataFrame(rows, "model string, item string, value string")


# ---------------------------------------------------------------- vectors

VECTOR_LINES_INGEST_SQL = r"""
SELECT path, line_no, set, label, list_transform(parts, lambda x: CAST(x AS DOUBLE)) AS features FROM (
  SELECT path, line_no,
         CASE WHEN starts_with(path, 'points/') THEN 'points' WHEN starts_with(path, 'tree/train') THEN 'train'
              WHEN starts_with(path, 'tree/test') THEN 'test' END AS set,
         CASE WHEN starts_with(path, 'tree/') THEN split_part(line, ',', 1) END AS label_text,
         CASE WHEN starts_with(path, 'tree/') THEN try_cast(split_part(line, ',', 1) AS DOUBLE) END AS label,
         string_split(CASE WHEN starts_with(path, 'tree/') THEN substr(line, instr(line, ',') + 1) ELSE line END, ' ')
           AS parts,
         starts_with(path, 'tree/') AS labelled, instr(line, ',') AS comma
  FROM text_files WHERE starts_with(path, 'points/') OR starts_with(path, 'tree/'))
WHERE (NOT labelled OR (comma > 0 AND regexp_matches(label_text, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))
  AND list_bool_and(list_transform(parts, lambda x: regexp_matches(x, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))
"""


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Point and labelled tree lines: ``path, line_no, set, label, features``."""
    rows = read_table(spark, folder, "text_files").where(
        F.col("path").startswith("points/") | F.col("path").startswith("tree/"))
    parsed = parse_vector_lines(rows, F.col("path").startswith("tree/"))
    kind = (F.when(F.col("path").startswith("points/"), F.lit("points"))
            .when(F.col("path").startswith("tree/train"), F.lit("train"))
            .when(F.col("path").startswith("tree/test"), F.lit("test")))
    return parsed.where(F.col(VALID)).select("path", "line_no", kind.alias("set"), "label", "features")


def vector_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Point lines and labelled ``label,f1 f2 f3 f4`` lines as training tables."""
    return vectors(spark, folder)


SVM_TSV_INGEST_SQL = r"""
SELECT path, line_no, CAST(CAST(f[len(f)] AS BIGINT) AS DOUBLE) AS label,
       list_transform(f[5:len(f) - 1], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS features
FROM (SELECT path, line_no, string_split(replace(line, '"', ''), chr(9)) AS f
      FROM text_files WHERE starts_with(path, 'svm/'))
WHERE len(f) >= 6 AND regexp_matches(f[len(f)], '^[+-]?[0-9]+$')
  AND list_bool_and(list_transform(f[5:len(f) - 1],
      lambda x: x = '?' OR regexp_matches(x, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))
"""


def svm_rows(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_dirty_tsv(lines(spark, folder, "svm/"))
    return parsed.where(F.col(VALID)).select("path", "line_no", "label", "features")


def svm_tsv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted tab-separated rows as labelled features, ``?`` read as 0."""
    return svm_rows(spark, folder)


def svm_tsv_auc(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Linear SVM (10 iterations, no intercept) trained on 70%; AUC of raw margins on the other 30%."""
    data = svm_rows(spark, folder).withColumn("features", array_to_vector("features"))
    train, test = data.randomSplit([0.7, 0.3], seed)
    model = LinearSVC(maxIter=10, regParam=0.01, fitIntercept=False, standardization=False).fit(train)
    scored = model.transform(test).withColumn("margin", vector_to_array("rawPrediction")[1])
    auc = exact_auc(scored, "margin", F.col("label") == 1).collect()[0]["auc"]
    return spark.createDataFrame([(auc, train.count(), test.count())],
                                 "auc double, train_rows bigint, test_rows bigint")


KMEANS_CENTRES_SQL = f"""WITH v AS ({VECTOR_LINES_INGEST_SQL})
SELECT CAST(CASE WHEN features[1] < 4.5 THEN 0 ELSE 1 END AS INTEGER) AS cluster_rank,
       [avg(features[1]), avg(features[2]), avg(features[3])] AS centre, count(*) AS points
FROM v WHERE set = 'points' GROUP BY 1
"""


def fit_centres(points: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """``k`` centres of ``features`` (array column) numbered by their first coordinate.

    K-means finds the clusters; each centre is then recomputed exactly as the
    mean of the points nearest to it, with one aggregation.
    """
    data = points.withColumn("__v", array_to_vector("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="__v").fit(data)
    ranked = sorted((list(map(float, c)) for c in model.clusterCenters()), key=lambda c: c)
    assigned = nearest(points, ranked)
    dims = len(ranked[0])
    return (assigned.groupBy("cluster_rank")
            .agg(F.array(*[F.avg(F.col("features")[i]) for i in range(dims)]).alias("centre"),
                 F.count(F.lit(1)).alias("points")))


def nearest(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add ``cluster_rank``: the index of the nearest centre (ties to the lower index)."""
    def dist(c: list[float]) -> F.Column:
        return F.aggregate(F.zip_with("features", F.array(*[F.lit(x) for x in c]), lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, x: acc + x)
    best = F.lit(0)
    best_d = dist(centres[0])
    for i, c in enumerate(centres[1:], start=1):
        d = dist(c)
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return points.withColumn("cluster_rank", best.cast("int"))


def kmeans_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Two centres of the three-dimensional points, ranked by first coordinate, with their sizes."""
    return fit_centres(vectors(spark, folder).where(F.col("set") == "points"))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's nearest centre, also written as ``coordinates,cluster_rank`` text lines."""
    points = vectors(spark, folder).where(F.col("set") == "points")
    centres = [list(r["centre"]) for r in fit_centres(points).orderBy("cluster_rank").collect()]
    raw = read_table(spark, folder, "text_files").select("path", "line_no", F.col("line").alias("raw"))
    out = nearest(points, centres).join(raw, ["path", "line_no"]).select(
        "path", "line_no", "cluster_rank", F.concat_ws(",", "raw", F.col("cluster_rank").cast("string")).alias("line"))
    out.select("line").write.mode("error").text(run_dir(spark, "kmeans_assign"))
    return out


def fit_tree(spark: SparkSession, folder: str) -> DecisionTreeClassificationModel:
    train = vectors(spark, folder).where(F.col("set") == "train").withColumn("features", array_to_vector("features"))
    return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32).fit(train)


def tree_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Decision tree fitted on the training files, scoring the test files; the model is saved and reloaded."""
    model = fit_tree(spark, folder)
    print(model.toDebugString)
    path = run_dir(spark, "tree_model")
    model.write().save(path)
    reloaded = DecisionTreeClassificationModel.load(path)
    test = vectors(spark, folder).where(F.col("set") == "test").withColumn("features", array_to_vector("features"))
    return reloaded.transform(test).select("path", "line_no", "label", "prediction")


TREE_RULE_ERROR_RATE_SQL = f"""WITH v AS ({VECTOR_LINES_INGEST_SQL})
SELECT avg(CASE WHEN label <> CASE WHEN features[1] > 0 THEN 1.0 ELSE 0.0 END THEN 1.0 ELSE 0.0 END) AS error_rate,
       count(*) AS rows
FROM v WHERE set = 'test'
"""


def tree_rule_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate of the fixed rule ``first feature > 0`` on the test rows."""
    test = vectors(spark, folder).where(F.col("set") == "test")
    scored = test.withColumn("prediction", F.when(F.col("features")[0] > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return error_rate(scored, "label", "prediction")


LIBSVM_TRAINING_READ_SQL = SVM_TSV_INGEST_SQL.replace(
    "SELECT path, line_no, CAST(", "SELECT CAST(", 1)


def libsvm_training_read(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dirty-TSV training rows as LIBSVM text, then read them back with the LIBSVM source.

    Returns ``label, features`` (features as a dense array of the widest
    row's length; LIBSVM leaves zeros out, so they come back as zeros).
    """
    from flowmill.sources.connectors import read_libsvm, write_libsvm
    rows = svm_rows(spark, folder)
    width = rows.agg(F.max(F.size("features"))).collect()[0][0] or 0
    base = run_dir(spark, "libsvm")
    write_libsvm(rows.select("label", "features"), f"{base}/data")
    back = read_libsvm(spark, f"{base}/data", num_features=width)
    return back.select("label", vector_to_array("features").alias("features"))


KMEANS_ASSIGN_SQL = f"""
WITH v AS ({VECTOR_LINES_INGEST_SQL}),
c AS (SELECT CASE WHEN features[1] < 4.5 THEN 0 ELSE 1 END AS k,
             avg(features[1]) AS x, avg(features[2]) AS y, avg(features[3]) AS z
      FROM v WHERE set = 'points' GROUP BY 1),
d AS (SELECT v.path, v.line_no,
             (features[1] - c0.x) ^ 2 + (features[2] - c0.y) ^ 2 + (features[3] - c0.z) ^ 2 AS d0,
             (features[1] - c1.x) ^ 2 + (features[2] - c1.y) ^ 2 + (features[3] - c1.z) ^ 2 AS d1
      FROM v, (SELECT * FROM c WHERE k = 0) c0, (SELECT * FROM c WHERE k = 1) c1 WHERE v.set = 'points')
SELECT d.path, d.line_no, CAST(CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS INTEGER) AS cluster_rank,
       t.line || ',' || CAST(CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS VARCHAR) AS line
FROM d JOIN text_files t ON t.path = d.path AND t.line_no = d.line_no
"""
