"""Claims models: anomaly scoring with model selection, denial risk, regressions, metrics, JDBC.

The anomaly job labels claims (denied, or billed above the interpolated 99th
percentile), fits every candidate on the same seeded holdout with feature
transforms fitted on training rows only, keeps the supervised model with the
best holdout recall, saves it with its transforms, and scores every claim.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import global_row_number
from quarry.operators.stats import describe, exact_quantiles
from quarry.plans import claims as CL
from quarry.plans import isolation as ISO
from quarry.plans import ml as ML
from quarry.session import shared_dir
from quarry.sources.files import files_version, read_table, write_csv

NUMERIC_FEATURES = ["days_since_admission", "length_of_stay", "dx_count"]
CATEGORY_FEATURES = ["specialty", "provider_type"]
SUPERVISED = ["logistic_regression", "decision_tree", "random_forest", "gradient_boosted_trees"]


def claims_with_providers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    p = providers.select("provider_id", "specialty", "provider_type", F.col("state").alias("provider_state"))
    return claims.join(p, "provider_id", "left")


def model_frame(claims: DataFrame, providers: DataFrame, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled rows with leakage-free raw features and the seeded holdout flag."""
    labelled = CL.anomaly_label(claims).select("claim_id", "is_anomaly")
    base = claims_with_providers(claims, providers)
    df = (base.join(labelled, "claim_id")
          .withColumn("days_since_admission",
                      F.coalesce(F.datediff("claim_date", "admission_date"), F.lit(0)).cast("double"))
          .withColumn("length_of_stay", F.datediff("discharge_date", "admission_date").cast("double"))
          .withColumn("dx_count", (F.col("diagnosis_code_1").isNotNull().cast("int")
                                   + F.col("diagnosis_code_2").isNotNull().cast("int")
                                   + F.col("diagnosis_code_3").isNotNull().cast("int")).cast("double"))
          .withColumn("specialty", F.coalesce("specialty", F.lit("Unknown")))
          .withColumn("provider_type", F.coalesce("provider_type", F.lit("Unknown")))
          .withColumn("label", F.col("is_anomaly").cast("double")))
    return CL.hash_split(df, "claim_id", share, seed)


def feature_stages() -> list:
    """Transforms fitted on training rows: median imputation, sorted-label codes, assembly."""
    imputer = Imputer(strategy="median", inputCols=NUMERIC_FEATURES, outputCols=[f"{c}_f" for c in NUMERIC_FEATURES])
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_code", stringOrderType="alphabetAsc",
                              handleInvalid="keep") for c in CATEGORY_FEATURES]
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC_FEATURES] + [f"{c}_code" for c in CATEGORY_FEATURES],
                                outputCol="features")
    return [imputer, *indexers, assembler]


def candidates(seed: int = 42) -> dict:
    """Supervised candidates, all weighted so both classes count equally."""
    common = {"featuresCol": "features", "labelCol": "label"}
    return {
        "logistic_regression": LogisticRegression(weightCol="w", maxIter=100, **common),
        "decision_tree": DecisionTreeClassifier(weightCol="w", maxDepth=8, seed=seed, **common),
        "random_forest": RandomForestClassifier(weightCol="w", numTrees=100, maxDepth=8, seed=seed, **common),
        "gradient_boosted_trees": GBTClassifier(weightCol="w", maxIter=30, maxDepth=4, seed=seed, **common),
    }


def balance_weights(train: DataFrame) -> DataFrame:
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    n, p = row["n"], row["p"] or 0
    wp = n / (2.0 * p) if p else 1.0
    wn = n / (2.0 * (n - p)) if n - p else 1.0
    return train.withColumn("w", F.when(F.col("label") == 1, wp).otherwise(wn))


def compare_models(frame: DataFrame, seed: int = 42, contamination: float = 0.01):
    """Fit every candidate on the training rows; return (metrics rows, fitted models, holdout scores)."""
    train = balance_weights(frame.filter(F.col("split") == "train")).cache()
    test = frame.filter(F.col("split") == "test").cache()
    rows, models = [], {}
    for name, est in candidates(seed).items():
        model = Pipeline(stages=feature_stages() + [est]).fit(train)
        scored = model.transform(test).withColumn("score", ML.prob_of(1))
        m = ML.binary_metrics(scored, "is_anomaly", "prediction", "score")
        rows.append({"model_name": name, "supervised": True, **m})
        models[name] = model
    # Isolation forest: reported, never chosen.
    prep = Pipeline(stages=feature_stages()).fit(train)
    feats = [f"{c}_f" for c in NUMERIC_FEATURES] + [f"{c}_code" for c in CATEGORY_FEATURES]
    forest = ISO.fit(prep.transform(train), feats, seed=seed)
    train_scores = ISO.score(prep.transform(train).select(*feats), forest)
    cut = exact_quantiles(train_scores, "outlier_score", [1 - contamination])[0]
    iso_scored = (ISO.score(prep.transform(test), forest)
                  .withColumn("prediction", (F.col("outlier_score") > cut).cast("double"))
                  .withColumn("score", F.col("outlier_score")))
    rows.append({"model_name": "isolation_forest", "supervised": False,
                 **ML.binary_metrics(iso_scored, "is_anomaly", "prediction", "score")})
    sup = [r for r in rows if r["supervised"]]
    best = sorted(sup, key=lambda r: (-r["recall"], -r["f1"], r["model_name"]))[0]["model_name"]
    for r in rows:
        r["chosen"] = r["model_name"] == best
    train.unpersist()
    test.unpersist()
    return rows, models, best


METRIC_SCHEMA = ("model_name string, supervised boolean, tp bigint, fp bigint, tn bigint, fn bigint, "
                 "accuracy double, precision double, recall double, f1 double, roc_auc double, chosen boolean")


def metrics_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [(r["model_name"], r["supervised"], int(r["tp"]), int(r["fp"]), int(r["tn"]), int(r["fn"]),
             r["accuracy"], r["precision"], r["recall"], r["f1"], r["roc_auc"], r["chosen"]) for r in rows]
    return spark.createDataFrame(data, METRIC_SCHEMA)


def save_model(model: PipelineModel, name: str, path: str) -> str:
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(name,)], "model_name string").write.mode("overwrite").json(os.path.join(path, "meta"))
    return path


def batch_predict(df: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved pipeline (transforms + model) to a whole table: model name, label and score per row.

    The model is loaded once on the driver; its JVM transform runs inside
    each task, so nothing is loaded per row.
    """
    spark = df.sparkSession
    model = PipelineModel.load(os.path.join(model_path, "pipeline"))
    name = spark.read.json(os.path.join(model_path, "meta")).first()["model_name"]
    return (model.transform(df)
            .select("*", F.lit(name).alias("model_name"), F.col("prediction").cast("int").alias("predicted_label"),
                    ML.prob_of(1).alias("score")))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


_RISK_RUNS: dict[tuple, tuple[str, str, str]] = {}


class RiskJob:
    """Runs the anomaly job once per session and state of the input files and keeps its stored outputs.

    Later queries on the same inputs (model comparison, batch prediction)
    reuse the saved model and metrics table instead of training again.
    """

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str | None = None):
        claims = read_table(spark, base_dir, "claims")
        providers = read_table(spark, base_dir, "providers")
        self.spark = spark
        self.frame = model_frame(claims, providers)
        key = (spark.sparkContext.applicationId, *(files_version(table) for table in (claims, providers)))
        cached = _RISK_RUNS.get(key) if out_dir is None else None
        if cached and _exists(spark, os.path.join(cached[1], "pipeline")):
            self.out, self.model_path, self.best = cached
            self.metrics = spark.read.parquet(os.path.join(self.out, "metrics"))
            return
        self.out = out_dir or shared_dir(spark, "claims_risk")
        CL.class_shares(self.frame).write.mode("overwrite").parquet(os.path.join(self.out, "class_shares"))
        rows, models, best = compare_models(self.frame)
        self.best = best
        self.model_path = save_model(models[best], best, os.path.join(self.out, "model"))
        metrics_frame(spark, rows).write.mode("overwrite").parquet(os.path.join(self.out, "metrics"))
        self.metrics = spark.read.parquet(os.path.join(self.out, "metrics"))
        _RISK_RUNS[key] = (self.out, self.model_path, self.best)

    def scored(self) -> DataFrame:
        pred = batch_predict(self.frame, self.model_path)
        out = pred.select("claim_id", F.col("is_anomaly").cast("int"), "predicted_label",
                          F.col("score").alias("anomaly_score"), "model_name")
        path = os.path.join(self.out, "scored")
        out.write.mode("overwrite").parquet(path)
        final = self.spark.read.parquet(path)
        write_csv(final, os.path.join(self.out, "scored_csv"))
        return final


def claims_risk_scoring_job(spark, base_dir):
    return RiskJob(spark, base_dir).scored()


def model_comparison_job(spark, base_dir):
    return RiskJob(spark, base_dir).metrics


def batch_predict_job(spark, base_dir):
    job = RiskJob(spark, base_dir)
    return batch_predict(job.frame, job.model_path).select("claim_id", "model_name", "predicted_label", "score")


def claim_isolation_forest_job(spark, base_dir, contamination: float = 0.01):
    c, p = read_table(spark, base_dir, "claims"), read_table(spark, base_dir, "providers")
    feats = ["log_billed_amount", "days_since_admission", "length_of_stay", "is_high_value", "dx_count",
             "specialty_code", "provider_type_code", "claim_status_code"]
    df = CL.claim_features(c, p).select("claim_id", *[F.col(f).cast("double") for f in feats])
    df = CL.impute(df, feats, [], "median")
    forest = ISO.fit(df, feats)
    scored = ISO.score(df, forest)
    path = os.path.join(shared_dir(spark, "isolation_forest"), "scores")
    scored.select("claim_id", "outlier_score").write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    cut = exact_quantiles(scored, "outlier_score", [1 - contamination])[0]
    return scored.select("claim_id", "outlier_score", (F.col("outlier_score") > cut).cast("int").alias("is_outlier"))


def claims_denial_risk_job(spark, base_dir, seed: int = 42):
    """Denial classifier on amount, high-value flag and provider; every kept claim ranked by risk."""
    c = read_table(spark, base_dir, "claims")
    df = (c.filter(F.col("total_billed_amount").isNotNull() & (F.col("total_billed_amount") >= 0))
          .select("claim_id", "provider_id", F.col("total_billed_amount").alias("amount"), "claim_status")
          .withColumn("is_high_value", (F.col("amount") > 2000).cast("int"))
          .withColumn("log_amount", F.log1p(F.col("amount").cast("double")))
          .withColumn("is_denied", F.coalesce(F.col("claim_status") == "DENIED", F.lit(False)).cast("int"))
          .withColumn("label", F.col("is_denied").cast("double")))
    df = CL.hash_split(df, "claim_id", 0.3, seed)
    asm = VectorAssembler(inputCols=["amount_d", "is_high_value", "provider_d"], outputCol="features")
    df = df.withColumn("amount_d", F.col("amount").cast("double")).withColumn("provider_d", F.col("provider_id").cast("double"))
    model = Pipeline(stages=[asm, LogisticRegression(maxIter=100)]).fit(df.filter(F.col("split") == "train"))
    scored = model.transform(df).withColumn("risk_score", ML.prob_of(1))
    out_dir = shared_dir(spark, "denial_risk")
    scored.select("claim_id", "amount", "is_high_value", "log_amount", "is_denied", "risk_score", "split") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "scored"))
    scored = spark.read.parquet(os.path.join(out_dir, "scored"))
    report = describe(scored, ["amount"]).withColumn(
        "outliers", F.lit(CL.claim_amount_outliers(c).count())).withColumn(
        "holdout_accuracy", F.lit(scored.filter(F.col("split") == "test")
                                  .agg(F.avg(((F.col("risk_score") > 0.5).cast("int") == F.col("is_denied"))
                                             .cast("double"))).first()[0]))
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    scored.orderBy(F.desc("risk_score"), "claim_id").limit(5).write.parquet(os.path.join(out_dir, "highest_risk"))
    ranked = global_row_number(scored, [F.col("risk_score").desc(), F.col("claim_id")], "risk_rank")
    return ranked.select("claim_id", "amount", "is_high_value", "log_amount", "is_denied", "risk_score", F.col("risk_rank").cast("int"))


# ---------------------------------------------------------------- regressions

def _regression_rows(c: DataFrame) -> DataFrame:
    return (c.filter(F.col("total_billed_amount").isNotNull() & F.col("total_allowed_amount").isNotNull()
                     & F.col("total_paid_amount").isNotNull())
            .withColumn("dx_count", (F.col("diagnosis_code_1").isNotNull().cast("int")
                                     + F.col("diagnosis_code_2").isNotNull().cast("int")
                                     + F.col("diagnosis_code_3").isNotNull().cast("int")).cast("double"))
            .withColumn("label", F.col("total_paid_amount").cast("double"))
            .withColumn("total_allowed_amount", F.col("total_allowed_amount").cast("double"))
            .withColumn("total_billed_amount", F.col("total_billed_amount").cast("double")))


def ols_terms(df: DataFrame, inputs: list[str], names: list[str]) -> DataFrame:
    """Unregularised least squares with intercept; one row per term plus the training r2."""
    data = VectorAssembler(inputCols=inputs, outputCol="features").transform(df)
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                             fitIntercept=True).fit(data)
    rows = [("intercept", float(model.intercept))] + [(n, float(v)) for n, v in zip(names, model.coefficients)]
    rows.append(("r2", float(model.summary.r2)))
    return df.sparkSession.createDataFrame(rows, "term string, value double")


def linear_regression_job(spark, base_dir):
    df = _regression_rows(read_table(spark, base_dir, "claims"))
    cols = ["total_allowed_amount", "total_billed_amount", "dx_count"]
    return ols_terms(df, cols, cols)


def polynomial_regression_job(spark, base_dir, degree: int = 4):
    c = read_table(spark, base_dir, "claims")
    df = (c.filter(F.col("total_allowed_amount").isNotNull() & F.col("total_paid_amount").isNotNull())
          .withColumn("x", F.log1p(F.col("total_allowed_amount").cast("double")))
          .withColumn("label", F.log1p(F.col("total_paid_amount").cast("double"))))
    names = [f"x{i}" for i in range(1, degree + 1)]
    for i, n in enumerate(names, start=1):
        df = df.withColumn(n, F.pow("x", i))
    return ols_terms(df, names, names)


def _tree_rows(spark, base_dir) -> DataFrame:
    c, p = read_table(spark, base_dir, "claims"), read_table(spark, base_dir, "providers")
    feats = CL.claim_features(c, p).select("claim_id", "length_of_stay", "specialty_code")
    df = _regression_rows(c).join(feats, "claim_id")
    df = df.withColumn("length_of_stay", F.coalesce("length_of_stay", F.lit(0)).cast("double"))
    cols = ["total_allowed_amount", "total_billed_amount", "dx_count", "length_of_stay", "specialty_code"]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


def tree_regression_job(spark, base_dir):
    df = _tree_rows(spark, base_dir)
    model = DecisionTreeRegressor(maxDepth=20, maxBins=256, minInstancesPerNode=1).fit(df)
    return model.transform(df).select("claim_id", "prediction")


def forest_regression_job(spark, base_dir, trees: int = 10, seed: int = 42):
    df = _tree_rows(spark, base_dir)
    model = RandomForestRegressor(numTrees=trees, maxDepth=12, maxBins=128, seed=seed,
                                  subsamplingRate=1.0).fit(df.filter(F.col("claim_id") % 5 != 0))
    return model.transform(df).select("claim_id", "prediction")


def kernel_regression_job(spark, base_dir, gamma: float = 1.0, n_features: int = 200):
    """Standardised log amounts, random Fourier features, least squares; predictions in y's scale."""
    c = read_table(spark, base_dir, "claims")
    df = (c.filter(F.col("total_allowed_amount").isNotNull() & F.col("total_paid_amount").isNotNull())
          .select("claim_id", F.log1p(F.col("total_allowed_amount").cast("double")).alias("x"),
                  F.log1p(F.col("total_paid_amount").cast("double")).alias("y")))
    train = df.filter(F.col("claim_id") % 5 != 0)
    scaled, params = CL.standard_scale(train, df, {"x": "xs", "y": "ys"})
    my, sy = params["y"]
    feats = ML.as_vector(ML.rff(scaled.withColumn("xa", F.array("xs")), "xa", gamma, n_features), "rff")
    model = LinearRegression(featuresCol="features", labelCol="ys", regParam=1e-4, elasticNetParam=0.0).fit(
        feats.filter(F.col("claim_id") % 5 != 0))
    return model.transform(feats).select("claim_id", (F.col("prediction") * sy + my).alias("prediction"))


# ---------------------------------------------------------------- metrics and JDBC

def classification_metrics_job(spark, base_dir):
    c = read_table(spark, base_dir, "claims")
    lab = CL.anomaly_label(c).select("claim_id", "is_anomaly", "total_billed_amount")
    scored = lab.select(F.col("is_anomaly").alias("label"),
                        F.when(F.col("total_billed_amount") > 2000, 1).otherwise(0).alias("prediction"),
                        F.coalesce(F.col("total_billed_amount").cast("double"), F.lit(0.0)).alias("score"))
    return ML.metrics_table(spark, ML.binary_metrics(scored))


JDBC_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
# Spark creates the tables with quoted lower-case column names, so the query quotes them too.
ROUNDTRIP_QUERY = ('SELECT c."claim_id", c."member_id", c."provider_id", c."claim_date", c."claim_status", '
                   'c."total_billed_amount", c."total_allowed_amount", c."total_paid_amount", p."specialty", '
                   'p."provider_type", p."state" AS "provider_state" FROM claims c LEFT JOIN providers p '
                   'ON c."provider_id" = p."provider_id"')


def write_jdbc(df: DataFrame, url: str, table: str, driver: str = JDBC_DRIVER, mode: str = "overwrite") -> None:
    df.write.format("jdbc").option("url", url).option("dbtable", table).option("driver", driver) \
        .option("batchsize", 10000).mode(mode).save()


def read_jdbc(spark: SparkSession, url: str, query: str, partition_col: str, lower: int, upper: int,
              partitions: int = 8, driver: str = JDBC_DRIVER) -> DataFrame:
    """Result of a SQL query read in ``partitions`` ranges of ``partition_col``."""
    return (spark.read.format("jdbc").option("url", url).option("driver", driver)
            .option("dbtable", f"({query}) q").option("partitionColumn", partition_col)
            .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions).load())


def claims_db_roundtrip_job(spark, base_dir, url: str | None = None):
    """Bulk-load claims, providers and members, then read the modelling join back in id ranges."""
    url = url or f"jdbc:derby:memory:claims_{os.getpid()}_{abs(hash(base_dir)) % 10_000};create=true"
    for name in ("claims", "providers", "members"):
        write_jdbc(read_table(spark, base_dir, name), url, name)
    bounds = read_table(spark, base_dir, "claims").agg(F.min("claim_id"), F.max("claim_id")).first()
    df = read_jdbc(spark, url, ROUNDTRIP_QUERY, "claim_id", int(bounds[0]), int(bounds[1]) + 1)
    return df.select([F.col(c).alias(c.lower()) for c in df.columns])
