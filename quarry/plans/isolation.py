"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Training: every row joins the sample of each tree with probability
``sample_size / n`` (so each tree sees about ``sample_size`` rows); rows are
exploded to (tree, row) and each tree is grown in one ``applyInPandas`` group,
whose size is bounded by the sample size, not by the data.  The trees (a few
kilobytes) are collected and scoring runs in ``mapInPandas`` with the forest
captured in the task closure.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quarry.session import ship_package

EULER = 0.5772156649


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n nodes."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict:
    """Array-encoded isolation tree: feature, threshold, left, right, size per node (-1 = leaf)."""
    feat, thr, left, right, size = [], [], [], [], []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), size.append(int(len(idx)))
        if depth >= max_depth or len(idx) <= 1:
            return node
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        mask = sub[:, f] < t
        feat[node], thr[node] = f, t
        left[node] = build(idx[mask], depth + 1)
        right[node] = build(idx[~mask], depth + 1)
        return node

    build(np.arange(len(x)), 0)
    return {"f": feat, "t": thr, "l": left, "r": right, "s": size}


def path_lengths(tree: dict, x: np.ndarray) -> np.ndarray:
    f, t, l, r, s = (np.asarray(tree[k]) for k in ("f", "t", "l", "r", "s"))
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x), dtype=float)
    active = f[node] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        go_left = x[idx, f[node[idx]]] < t[node[idx]]
        node[idx] = np.where(go_left, l[node[idx]], r[node[idx]])
        depth[idx] += 1
        active = f[node] >= 0
    return depth + np.array([c_factor(v) for v in s])[node]


def sampled(code: Column, share: float) -> Column:
    """True for about ``share`` of all 64-bit hashes, however small the share is."""
    return code / F.lit(2.0**64) + 0.5 < F.lit(share)


def fit(df: DataFrame, features: list[str], trees: int = 100, sample_size: int = 256, seed: int = 42) -> dict:
    ship_package(df.sparkSession)
    n = df.count()
    psi = min(sample_size, n)
    p = psi / max(n, 1)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    member = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda i: sampled(F.xxhash64(F.col("_rid"), i, F.lit(seed)), p))
    rows = (df.select(F.monotonically_increasing_id().alias("_rid"), *[F.col(c).cast("double") for c in features])
            .select(F.explode(member).alias("tree"), *features))
    schema = StructType([StructField("tree", LongType()), StructField("model", StringType())])

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1000 + t)
        x = pdf[features].to_numpy(dtype=float)
        return pd.DataFrame({"tree": [t], "model": [json.dumps(grow_tree(x, rng, max_depth))]})

    built = rows.groupBy("tree").applyInPandas(build, schema).collect()
    return {"features": features, "psi": psi, "trees": [json.loads(r["model"]) for r in built]}


def score(df: DataFrame, forest: dict, out: str = "outlier_score") -> DataFrame:
    """Anomaly score in [0, 1]: 2 ** (-mean path length / c(psi)); higher is more isolated."""
    ship_package(df.sparkSession)
    features = forest["features"]
    trees = forest["trees"]
    norm = c_factor(forest["psi"])
    schema = StructType(list(df.schema.fields) + [StructField(out, DoubleType())])

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=float)
            mean_path = np.mean([path_lengths(tr, x) for tr in trees], axis=0)
            pdf[out] = np.power(2.0, -mean_path / norm) if norm > 0 else 0.5
            yield pdf

    return df.mapInPandas(run, schema)
