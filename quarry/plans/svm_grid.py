"""Cross-validated grid search for support vector classifiers, trained jointly on Spark.

Every combination of kernel (linear, or radial basis approximated by random
Fourier features per gamma), C, held-out fold and class (one versus the rest)
is a linear SVM.  All of them are trained together by full-batch Pegasos
steps (Shalev-Shwartz et al., 2007): each iteration is one pass over the
rows in which every partition finds the hinge sub-gradients of all models.
Tasks add them up slice by slice, so one array the size of the models reaches
the driver, not one per partition.  A last pass scores each held-out fold.
Rows never leave their partitions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from quarry.plans.ml import rff_matrix
from quarry.session import ship_package

LINEAR = "linear"
RBF = "rbf"


def _spaces(dim: int, gammas, n_features: int, seed: int):
    """Feature maps: the raw vector, then one random Fourier map per gamma."""
    spaces = [(LINEAR, None, None, None)]
    for i, g in enumerate(gammas):
        w, b = rff_matrix(dim, g, n_features, seed + i)
        spaces.append((RBF, g, w, b))
    return spaces


def _features(x: np.ndarray, space) -> np.ndarray:
    kind, _, w, b = space
    phi = x if kind == LINEAR else np.sqrt(2.0 / w.shape[1]) * np.cos(x @ w + b)
    return np.hstack([phi, np.ones((len(x), 1))])


def _sliced(arrays: list[np.ndarray], slices: int) -> pd.DataFrame:
    """The arrays of this partition end to end, cut into slices."""
    cut = np.array_split(np.concatenate([a.ravel() for a in arrays]), slices)
    return pd.DataFrame({"part": TaskContext.get().partitionId(), "slice": range(slices), "g": [piece.tobytes() for piece in cut]})


def _total(sliced: DataFrame) -> np.ndarray:
    """Sum over the partitions, always added in the same order."""
    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        ordered = pieces.sort_values("part")
        summed = np.sum([np.frombuffer(g, dtype=float) for g in ordered["g"]], axis=0)
        return pd.DataFrame({"slice": ordered["slice"].iloc[:1].to_numpy(), "g": [summed.tobytes()]})

    rows = sliced.groupBy("slice").applyInPandas(add, "slice int, g binary").collect()
    return np.concatenate([np.frombuffer(r["g"], dtype=float) for r in sorted(rows, key=lambda r: r["slice"])])


def grid_search(df: DataFrame, cs=(0.25, 0.5, 0.75, 1.0), gammas=tuple(round(0.1 * i, 1) for i in range(1, 10)),
                folds: int = 10, iterations: int = 60, n_features: int = 64, seed: int = 42) -> DataFrame:
    """One row per (kernel, C, gamma) with mean accuracy over stratified folds and the best flagged.

    ``df`` has ``vec_id``, ``v`` (array of doubles) and integer ``label``.
    """
    spark = df.sparkSession
    ship_package(spark)
    w_fold = Window.partitionBy("label").orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id")
    parts = max(1, spark.sparkContext.defaultParallelism)
    data = (df.select("vec_id", "v", "label").withColumn("fold", (F.row_number().over(w_fold) - 1) % folds)
            .repartition(parts).cache())
    classes = sorted(r["label"] for r in data.select("label").distinct().collect())
    dim = int(data.select(F.max(F.size("v"))).first()[0])
    per_fold = {r["fold"]: r["n"] for r in data.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(per_fold.values())
    spaces = _spaces(dim, gammas, n_features, seed)
    cs = np.asarray(cs, dtype=float)
    n_train = np.array([total - per_fold.get(f, 0) for f in range(folds)], dtype=float)
    # lambda per (C, fold): the Pegasos form of C * sum(hinge) + |w|^2 / 2.
    lam = 1.0 / (cs[:, None] * n_train[None, :])
    shapes = [(len(cs), folds, len(classes), (dim if s[0] == LINEAR else n_features) + 1) for s in spaces]
    weights = [np.zeros(shape) for shape in shapes]
    cls = np.asarray(classes)
    schema = StructType([StructField("g", BinaryType())])

    for t in range(1, iterations + 1):
        current = [w.copy() for w in weights]

        def grads(batches, current=current):
            acc = [np.zeros_like(w) for w in current]
            for pdf in batches:
                if pdf.empty:
                    continue
                x = np.vstack(pdf["v"].map(lambda v: np.asarray(v, dtype=float)).to_numpy())
                y = np.where(pdf["label"].to_numpy()[:, None] == cls[None, :], 1.0, -1.0)      # n x K
                train = pdf["fold"].to_numpy()[:, None] != np.arange(folds)[None, :]          # n x F
                for s, space in enumerate(spaces):
                    phi = _features(x, space)                                               # n x d
                    margins = np.einsum("nd,cfkd->ncfk", phi, current[s])
                    active = (y[:, None, None, :] * margins < 1) & train[:, None, :, None]
                    coef = np.where(active, y[:, None, None, :], 0.0)                        # n x C x F x K
                    acc[s] += np.einsum("ncfk,nd->cfkd", coef, phi)
            yield _sliced(acc, parts)

        summed = _total(data.mapInPandas(grads, "part int, slice int, g binary"))
        offset = 0
        for s, shape in enumerate(shapes):
            size = int(np.prod(shape))
            g = summed[offset:offset + size].reshape(shape)
            offset += size
            eta = 1.0 / (lam * t)                                                            # C x F
            l_ = lam[:, :, None, None]
            n_ = n_train[None, :, None, None]
            weights[s] = (1 - eta[:, :, None, None] * l_) * weights[s] + eta[:, :, None, None] * g / n_

    final = [w.copy() for w in weights]

    def score(batches, final=final):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["v"].map(lambda v: np.asarray(v, dtype=float)).to_numpy())
            fold = pdf["fold"].to_numpy()
            label = pdf["label"].to_numpy()
            hits = np.zeros((len(spaces), len(cs), folds))
            for s, space in enumerate(spaces):
                phi = _features(x, space)
                margins = np.einsum("nd,cfkd->ncfk", phi, final[s])
                own = margins[np.arange(len(x)), :, fold, :]                                 # n x C x K
                pred = cls[np.argmax(own, axis=2)]                                           # n x C
                for c in range(len(cs)):
                    np.add.at(hits[s, c], fold, (pred[:, c] == label).astype(float))
            yield pd.DataFrame({"g": [hits.ravel().tobytes()]})

    hits = np.sum([np.frombuffer(r["g"], dtype=float) for r in data.mapInPandas(score, schema).collect()], axis=0)
    hits = hits.reshape(len(spaces), len(cs), folds)
    sizes = np.array([per_fold.get(f, 0) for f in range(folds)], dtype=float)
    acc = np.where(sizes > 0, hits / np.where(sizes > 0, sizes, 1), 0.0).mean(axis=2)          # spaces x C
    # Grid order: the linear settings by C, then the radial ones by C and, within C, by gamma.
    rows = [(LINEAR, float(c), None, float(acc[0, c_i])) for c_i, c in enumerate(cs)]
    for c_i, c in enumerate(cs):
        for s, (kind, gamma, _, _) in enumerate(spaces):
            if kind == RBF:
                rows.append((kind, float(c), float(gamma), float(acc[s, c_i])))
    data.unpersist()
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    out = [(k, c, g, a, i == best) for i, (k, c, g, a) in enumerate(rows)]
    return spark.createDataFrame(out, "kernel string, c double, gamma double, mean_accuracy double, is_best boolean")
