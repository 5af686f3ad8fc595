"""Machine learning on Spark MLlib: classifiers, regressors, clustering, projections, metrics.

Fitting and scoring run distributed; only model-sized values (coefficients,
random projection matrices, per-class statistics) reach the driver.
Estimators Spark lacks are approximated at scale: radial-basis kernels by
random Fourier features (Rahimi and Recht, 2007).
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.operators.ranking import top_k_per_group
from quarry.operators.stats import global_cumsum
from quarry.session import ship_package


def as_vector(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col).cast("array<double>")))


def valid_vectors(df: DataFrame, col: str, dim: int) -> DataFrame:
    """Rows whose vector is present and has ``dim`` entries."""
    return df.filter(F.col(col).isNotNull() & (F.size(col) == dim))


def max_prob(col: str = "probability") -> Column:
    return F.array_max(vector_to_array(F.col(col)))


def prob_of(index: int, col: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(col)), index)


# ---------------------------------------------------------------- classifiers

def logistic(train: DataFrame, c: float = 1.0, family: str = "multinomial"):
    n = train.count()
    return LogisticRegression(featuresCol="features", labelCol="label", family=family, regParam=1.0 / (c * n),
                              elasticNetParam=0.0, standardization=False, maxIter=200).fit(train)


def linear_svm(train: DataFrame, reg: float = 0.01, max_iter: int = 50, parallelism: int = 8):
    """One-versus-rest linear SVMs; the per-class fits run concurrently."""
    return OneVsRest(classifier=LinearSVC(regParam=reg, maxIter=max_iter), featuresCol="features",
                     labelCol="label", parallelism=parallelism).fit(train)


def naive_bayes(train: DataFrame):
    return NaiveBayes(modelType="gaussian", featuresCol="features", labelCol="label").fit(train)


def tree(train: DataFrame, depth: int = 20):
    return DecisionTreeClassifier(impurity="entropy", maxDepth=depth, maxBins=64, minInstancesPerNode=1,
                                  featuresCol="features", labelCol="label").fit(train)


def forest(train: DataFrame, trees: int = 100, seed: int = 42):
    return RandomForestClassifier(numTrees=trees, maxDepth=12, seed=seed, featuresCol="features",
                                  labelCol="label").fit(train)


def boosted(train: DataFrame, seed: int = 42):
    return GBTClassifier(maxIter=40, maxDepth=4, seed=seed, featuresCol="features", labelCol="label").fit(train)


def mlp(train: DataFrame, n_inputs: int, hidden=(6, 6), seed: int = 42, key: str = "vec_id", step: int = 5, patience: int = 4):
    """Two hidden layers; inputs standardised on the training rows (sigmoid layers, L-BFGS).

    Trained a few iterations at a time on four fifths of the rows. It stops when the other fifth has seen
    no clear gain, more than one standard error of its accuracy, for ``patience`` turns; the last model with
    a clear gain is returned.
    """
    scaler = StandardScaler(inputCol="features", outputCol="_scaled", withMean=True, withStd=True).fit(train)
    scaled = scaler.transform(train).withColumn("_held", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(5)) == 0).cache()
    held, rest = scaled.where("_held"), scaled.where("not _held")
    best, reached, since, weights = None, -1.0, 0, None
    while since < patience:
        net = MultilayerPerceptronClassifier(featuresCol="_scaled", labelCol="label", layers=[n_inputs, *hidden, 2], seed=seed, maxIter=step)
        model = (net.setInitialWeights(weights) if weights is not None else net).fit(rest)
        weights = model.weights
        seen, right = model.transform(held).agg(F.count("*"), F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
        right = right or 0.0
        if best is None or right > reached + (reached * (1 - reached) / max(seen, 1)) ** 0.5:
            best, reached, since = model, right, 0
        else:
            since += 1
    scaled.unpersist()
    return PipelineModel(stages=[scaler, best])


# ---------------------------------------------------------------- random Fourier features

def rff_matrix(dim: int, gamma: float, n_features: int = 256, seed: int = 7):
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, n_features))
    b = rng.uniform(0.0, 2 * np.pi, size=n_features)
    return w, b


def rff(df: DataFrame, array_col: str, gamma: float, n_features: int = 256, seed: int = 7,
        out: str = "rff") -> DataFrame:
    """Random Fourier features approximating an RBF kernel: sqrt(2/D) cos(xW + b), Arrow-batched."""
    ship_package(df.sparkSession)
    dim = df.select(F.max(F.size(array_col))).first()[0]
    w, b = rff_matrix(int(dim), gamma, n_features, seed)
    scale = np.sqrt(2.0 / n_features)

    @F.pandas_udf(ArrayType(DoubleType()))
    def project(col: pd.Series) -> pd.Series:
        x = np.vstack(col.map(lambda v: np.asarray(v, dtype=float)).to_numpy())
        z = scale * np.cos(x @ w + b)
        return pd.Series(list(z))

    return df.withColumn(out, project(F.col(array_col)))


def kernel_svm(train: DataFrame, reg: float = 0.001, max_iter: int = 50, parallelism: int = 8):
    return OneVsRest(classifier=LinearSVC(regParam=reg, maxIter=max_iter), featuresCol="features",
                     labelCol="label", parallelism=parallelism).fit(train)


# ---------------------------------------------------------------- clustering and projections

def kmeans_elbow(points: DataFrame, ks=range(1, 11), seed: int = 1) -> DataFrame:
    rows = []
    for k in ks:
        if k == 1:
            rows.append((1, exact_wss_one(points)))
            continue
        model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(points)
        rows.append((int(k), float(model.summary.trainingCost)))
    return points.sparkSession.createDataFrame(rows, "k int, wss double")


def exact_wss_one(points: DataFrame, col: str = "features") -> float:
    """Sum of squared distances to the overall mean: sum of squared norms minus n times the mean's."""
    from pyspark.ml.stat import Summarizer

    row = points.select(Summarizer.metrics("mean", "count").summary(F.col(col)).alias("s"),
                        F.sum(F.aggregate(vector_to_array(col), F.lit(0.0), lambda a, x: a + x * x)).alias("sq")
                        ).first()
    mean = np.asarray(row["s"]["mean"].toArray())
    return float(row["sq"] - row["s"]["count"] * float(mean @ mean))


def bisecting_clusters(points: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    return model.transform(points)


def kernel_pca(df: DataFrame, array_col: str, k: int = 2, gamma: float = 1 / 64, n_features: int = 256) -> DataFrame:
    """RBF kernel principal components via centred random Fourier features and PCA."""
    feats = as_vector(rff(df, array_col, gamma, n_features), "rff", "_z")
    centred = StandardScaler(inputCol="_z", outputCol="_c", withMean=True, withStd=False).fit(feats).transform(feats)
    pca = PCA(k=k, inputCol="_c", outputCol="_pc").fit(centred)
    return pca.transform(centred).withColumn("_a", vector_to_array("_pc"))


# ---------------------------------------------------------------- metrics

def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   score: str = "score") -> dict:
    """Confusion counts, accuracy, precision, recall, F1 (0 on a zero divisor) and rank-sum ROC AUC.

    The AUC groups rows by distinct score, counts positives and negatives per
    score, and takes the number of rows below each score from a distributed
    cumulative sum, so tied scores share their average rank.
    """
    c = scored.agg(
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 1)).alias("fp"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 0)).alias("fn")).first().asDict()
    tp, fp, tn, fn = (int(c[k]) for k in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn

    def div(a, b):
        return a / b if b else 0.0
    precision, recall = div(tp, tp + fp), div(tp, tp + fn)
    out = {"tp": float(tp), "fp": float(fp), "tn": float(tn), "fn": float(fn), "accuracy": div(tp + tn, total),
           "precision": precision, "recall": recall, "f1": div(2 * precision * recall, precision + recall),
           "roc_auc": roc_auc(scored, label, score)}
    return out


def class_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, and their plain and weighted means (0 on a zero divisor)."""
    def ratio(a, b):
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    pairs = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(F.count(F.lit(1)).alias("n"))
    side = F.explode(F.array(F.struct(F.col("label").alias("class"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted")),
                             F.struct(F.col("prediction").alias("class"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted"))))
    correct = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    per = pairs.select(correct.alias("correct"), side.alias("side")).groupBy("side.class").agg(
        (F.sum("correct") / 2).alias("correct"), F.sum("side.support").alias("support"), F.sum("side.predicted").alias("predicted"))
    per = (per.withColumn("precision", ratio(F.col("correct"), F.col("predicted"))).withColumn("recall", ratio(F.col("correct"), F.col("support")))
           .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))
    scores = ["precision", "recall", "f1"]
    total = [F.coalesce(F.sum("support"), F.lit(0)).alias(c) for c in ("support", "predicted")]
    plain = per.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in scores], *total)
    weighted = per.agg(*[F.coalesce(F.sum(F.col(c) * F.col("support")) / F.sum("support"), F.lit(0.0)).alias(c) for c in scores], *total)
    columns = [*scores, "support", "predicted"]
    return (per.select(F.col("class").cast("string").alias("class"), *columns)
            .union(plain.select(F.lit("macro avg"), *columns)).union(weighted.select(F.lit("weighted avg"), *columns)))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float | None:
    groups = scored.groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    groups = groups.withColumn("_n", F.col("_pos") + F.col("_neg"))
    below = global_cumsum(groups, [F.col("_s")], "_n", "_below", inclusive=False)
    agg = below.agg(F.sum(F.col("_pos") * (F.col("_below") + (F.col("_n") + 1) / 2)).alias("rs"),
                    F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).first()
    p, n = agg["p"] or 0, agg["n"] or 0
    if p == 0 or n == 0:
        return None
    return float((agg["rs"] - p * (p + 1) / 2) / (p * n))


def metrics_table(spark, metrics: dict) -> DataFrame:
    order = ["tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "roc_auc"]
    return spark.createDataFrame([(k, None if metrics[k] is None else float(metrics[k])) for k in order],
                                 "metric string, value double")


# ---------------------------------------------------------------- neighbours

#: Mean rows of a block of queries and of a block of the vectors they search, and how many queries are compared at a time.
ASKED_ROWS, HELD_ROWS, AT_ONCE = 4096, 16384, 256


def _sums(left: np.ndarray, right: np.ndarray, term: Callable[[np.ndarray, np.ndarray], np.ndarray],
          pairs: tuple | None = None) -> np.ndarray:
    """Sums over the components in their order; ``pairs`` picks the rows that are compared."""
    total = np.zeros(len(left if pairs is None else pairs[0]))
    for x, y in zip(left.T, right.T, strict=True):
        total += term(x, y) if pairs is None else term(x[pairs[0]], y[pairs[1]])
    return total


def _four_places(x: np.ndarray) -> np.ndarray:
    """Rounded half up by their decimal digits."""
    scaled = np.abs(x) * 1e4
    whole = np.floor(scaled + 0.5)
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-7):
        whole[i] = int(Decimal(repr(float(abs(x[i])))).scaleb(4).quantize(Decimal(1), ROUND_HALF_UP))
    return np.where(x < 0, -whole, whole) / 1e4 + 0.0


def _closest(asked: np.ndarray, held: np.ndarray, ids: np.ndarray, own: np.ndarray | None, k: int) -> tuple[np.ndarray, ...]:
    """Query rows, held rows and values of each query's first ``k``: by cosine if ``own`` gives the queries' ids, else by squared distance.

    Matrix products find all that can be among them; these are then measured exactly.
    """
    squares = [_sums(side, side, np.multiply) for side in (asked, held)]
    near = asked @ held.T
    if own is None:
        near = squares[0][:, None] + squares[1] - 2 * near
        slack = 1e-9 * (squares[0] + np.max(squares[1], where=np.isfinite(squares[1]), initial=0))[:, None]
    else:
        norms = [np.sqrt(side) for side in squares]
        sizes = np.outer(*norms)
        near = -np.divide(near, sizes, out=np.zeros_like(near), where=sizes > 0)
        slack = 1.001e-4
    near[~np.isfinite(near)] = np.finfo(float).max
    if own is not None:
        near[own[:, None] == ids] = np.inf
    place = min(k, len(held)) - 1
    rows, found = np.nonzero((near <= np.partition(near, place, axis=1)[:, [place]] + slack) & (near < np.inf))
    if own is None:
        value = sign = _sums(asked, held, lambda x, y: (x - y) * (x - y), (rows, found))
    else:
        sizes = norms[0][rows] * norms[1][found]
        value = _sums(asked, held, np.multiply, (rows, found))
        value = _four_places(np.divide(value, sizes, out=np.zeros_like(value), where=sizes > 0))
        sign = -value
    order = np.lexsort((ids[found], sign, rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows, rows) < k]
    return rows[order], found[order], value[order]


def _near(queries: DataFrame, corpus: DataFrame, vec: str, k: int, value: str, cosine: bool) -> DataFrame:
    """``query_id``, the corpus' other columns and the value of pairs, among them each query's first ``k``.

    Blocks of queries meet blocks of the corpus, so neither side has to fit anywhere as a whole.
    """
    ship_package(corpus.sparkSession)
    corpus = corpus.where("vec_id is not null")
    asked_blocks, held_blocks = -(-queries.count() // ASKED_ROWS) or 1, -(-corpus.count() // HELD_ROWS) or 1
    kept = [c for c in corpus.columns if c != vec]
    types = ", ".join(f"{c} {corpus.schema[c].dataType.simpleString()}" for c in kept)

    def dealt(side: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found, kind = [], asked.schema.field("query_id").type
        if len(asked) and len(held):
            left, right = (side["_v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(side), -1).astype(float)
                           for side in (asked, held))
            own, ids = asked["query_id"].to_numpy(), held["vec_id"].to_numpy()
            for start in range(0, len(asked), AT_ONCE):
                part = slice(start, start + AT_ONCE)
                rows, at, values = _closest(left[part], right, ids, own[part] if cosine else None, k)
                found.append(held.select(kept).take(pa.array(at)).add_column(0, "query_id", pa.array(own[part][rows], kind))
                             .append_column(value, pa.array(values)))
        empty = held.select(kept).slice(0, 0).add_column(0, "query_id", pa.array([], kind)).append_column(value, pa.array([], pa.float64()))
        return pa.concat_tables(found) if found else empty

    blocks = "_asked", "_held"
    left = dealt(queries.select(F.col("vec_id").alias("query_id"), F.col(vec).alias("_v")), "query_id", "_asked", asked_blocks, "_held", held_blocks)
    right = dealt(corpus.select(*[F.col(c).alias(c) for c in kept], F.col(vec).alias("_v")), "vec_id", "_held", held_blocks, "_asked", asked_blocks)
    return left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(
        compare, f"query_id {queries.schema['vec_id'].dataType.simpleString()}, {types}, {value} double")


def knn(train: DataFrame, test: DataFrame, k: int = 5, vec: str = "v") -> DataFrame:
    """For each test row, its ``k`` nearest training rows (Euclidean, ties by smaller id)."""
    pairs = _near(test, train.select("vec_id", "label", vec), vec, k, "dist", False).withColumnRenamed("query_id", "test_id")
    return top_k_per_group(pairs, ["test_id"], [F.col("dist"), F.col("vec_id")], k, "nn_rank")


def knn_vote(neighbours: DataFrame) -> DataFrame:
    """Majority label; a tie goes to the tied label whose nearest member is closest."""
    per = neighbours.groupBy("test_id", "label").agg(F.count(F.lit(1)).alias("votes"), F.min("nn_rank").alias("best"))
    pick = per.groupBy("test_id").agg(F.min_by("label", F.struct(-F.col("votes"), F.col("best"))).alias("prediction"))
    ids = neighbours.groupBy("test_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("nn_rank", "vec_id"))), lambda s: s["vec_id"])
        .alias("nearest_ids"))
    return pick.join(ids, "test_id")


def cosine_top_k(queries: DataFrame, corpus: DataFrame, k: int = 5, vec: str = "v") -> DataFrame:
    """Exact nearest corpus vectors per query by cosine rounded to four places (half up)."""
    scored = _near(queries, corpus.select("vec_id", vec), vec, k, "similarity", True)
    top = top_k_per_group(scored, ["query_id"], [F.col("similarity").desc(), F.col("vec_id")], k, "rank")
    return top.select("query_id", F.col("rank").cast("int"), "vec_id", "similarity")


def cumulative_share(df: DataFrame, col: str) -> DataFrame:
    w = Window.partitionBy()
    return df.withColumn("share", F.col(col) / F.sum(col).over(w))
