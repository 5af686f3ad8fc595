"""Approximate nearest neighbours from balanced posting lists.

Centroids come from a bounded sample, halved again and again along the direction between two centres,
so every list gets about as many vectors. Every vector goes to the list of its nearest centroid, and a
boundary vector also to others that are nearly as close. Centroids are searched over an in-memory graph
of their neighbours. A query visits the lists whose centroid is at most a certain ratio farther than its
nearest; the ratio is set on the sample, where brute force tells the recall. In the visited lists all
distances are exact.

Lists longer than a block are dealt to several tasks, so vectors that repeat often don't pile up. Ties go
to the smaller id. Vectors that share an id count once, at the smallest distance. Vectors that are null,
empty, zero or hold null or non-finite components take no part, nor do those of another length than most.
An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.common import arrow_map, slices
from quarry.llm.exact_top_k import as_matrix, usable
from quarry.session import cut_lineage


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum((left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Means of equal parts of the sample, each made by halving a larger one."""
    if lists <= 1 or len(sample) < 2:
        return sample.mean(0, keepdims=True)
    centres = sample[rng.choice(len(sample), 2, replace=False)]
    for _ in range(8):
        nearer = squared_distances(sample, centres).argmin(1) == 0
        if nearer.all() or not nearer.any():
            break
        centres = np.stack([sample[nearer].mean(0), sample[~nearer].mean(0)])
    order = np.argsort(sample @ (centres[0] - centres[1]), kind="stable")
    half = len(sample) // 2
    return np.concatenate([balanced_centroids(sample[order[:half]], lists // 2, rng),
                           balanced_centroids(sample[order[half:]], lists - lists // 2, rng)])


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest others."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, links: int = 16) -> CentroidGraph:
        distances = squared_distances(centroids, centroids)
        np.fill_diagonal(distances, -1)
        return cls(centroids, np.argsort(distances, axis=1)[:, 1:links + 1])

    def search(self, vectors: np.ndarray, ratio: float, rows: int = 64) -> np.ndarray:
        """Distances to the centroids at most 1 + ``ratio`` times as far as the nearest; infinite for others.

        ``rows`` vectors are searched at a time, which bounds the memory.
        """
        found = np.empty((len(vectors), len(self.centroids)))
        for i in range(0, len(vectors), rows):
            found[i:i + rows] = self._walk(vectors[i:i + rows], ratio)
        return found

    def _walk(self, vectors: np.ndarray, ratio: float, slack: float = 0.1, entries: int = 8) -> np.ndarray:
        """Goes from a few entry points to neighbours of whatever lies within the ratio, and a ``slack``
        beyond it, of the nearest centroid found so far."""
        size, width = len(self.centroids), 1 + ratio + slack
        found = np.full((len(vectors), size), np.inf)
        start = np.unique(np.linspace(0, size - 1, min(entries, size)).astype(int))
        new = (np.arange(len(vectors))[:, None] * size + start).ravel()
        while len(new):
            row, node = np.divmod(new, size)
            found[row, node] = np.sqrt(((vectors[row] - self.centroids[node])**2).sum(1))
            near = found[row, node] <= width * found.min(1)[row]
            reached = np.unique((row[near, None] * size + self.neighbours[node[near]]).ravel())
            new = reached[np.isinf(found.ravel()[reached])]
        return np.where(found <= (1 + ratio) * found.min(1, keepdims=True), found, np.inf)


def _nearest_lists(found: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) of each row's nearest ``copies`` lists among the finite ones."""
    order = np.argsort(found, axis=1, kind="stable")[:, :copies]
    row, at = np.nonzero(np.isfinite(np.take_along_axis(found, order, axis=1)))
    return row, order[row, at]


def calibrate(graph: CentroidGraph, sample: np.ndarray, boundary: float, copies: int, k: int, recall: float,
              queries: int = 200, rows: int = 512) -> float:
    """The smallest ratio whose lists hold ``recall`` of the k nearest neighbours of some sampled vectors."""
    held = np.zeros((len(sample), len(graph.centroids)), bool)
    for i in range(0, len(sample), rows):
        row, at = _nearest_lists(graph.search(sample[i:i + rows], boundary), copies)
        held[i + row, at] = True
    asked = sample[:queries]
    distances = squared_distances(asked, sample)
    distances[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    nearest = np.argsort(distances, axis=1)[:, :min(k, len(sample) - 1)]
    for ratio in np.arange(0.02, 1, 0.02):
        visited = np.isfinite(graph.search(asked, ratio))
        if (held[nearest] & visited[:, None, :]).any(2).mean() >= recall:
            return float(ratio)
    return math.inf


def _comparable(vector: str) -> Column:
    return usable(vector) & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96, sample_rows: int = 10_000,
           list_rows: int = 500, most_lists: int = 1024, boundary: float = 0.04, copies: int = 2,
           block_rows: int = 16384, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's k nearest found.

    ``sample_rows`` and ``most_lists`` bound what the driver and every task hold of the index; all
    vectors are indexed. ``recall`` is aimed at on the sample.
    """
    spark = vectors.sparkSession

    def whole(frame: DataFrame) -> DataFrame:
        return frame.where(_comparable(vector)).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))

    kind = "query_id {0}, rank int, vec_id {0}, score double".format(vectors.schema[key].dataType.simpleString())
    lengths = whole(vectors).groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], kind)
    rows, asked = (whole(frame).where(F.size("v") == lengths["size"]) for frame in (vectors, queries))
    total = lengths["count"]
    share = sample_rows / total
    drawn = rows.where(F.xxhash64("id") / F.lit(2.0**64) + 0.5 < share).select("v").toArrow()
    if not drawn.num_rows:
        drawn = rows.select("v").limit(1).toArrow()
    sample = as_matrix(drawn, "v")
    rng = np.random.default_rng(0)
    sample = sample[rng.permutation(len(sample))]
    lists = max(1, min(most_lists, total // list_rows, len(sample) // 10))
    graph = CentroidGraph.build(balanced_centroids(sample, lists, rng))
    ratio = calibrate(graph, sample, boundary, copies, k, recall)
    shared = spark.sparkContext.broadcast(graph)

    def to_lists(frame: DataFrame, within: float, most: int) -> DataFrame:
        """Each vector once for every list that it belongs to or visits."""
        def run(batches):
            for batch in slices(batches):
                found = shared.value.search(as_matrix(pa.Table.from_batches([batch]), "v"), within)
                row, at = _nearest_lists(found, most)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(at.astype(np.int32))], ["id", "v", "list"])

        return arrow_map(frame, run, f"id {frame.schema['id'].dataType.simpleString()}, v array<double>, list int")

    posted = cut_lineage(to_lists(rows, boundary, copies))
    sizes = {row["list"]: row["count"] for row in posted.groupBy("list").count().collect()}
    blocks = F.create_map(*[F.lit(x) for at, n in sizes.items() for x in (at, math.ceil(n / block_rows))])[F.col("list")]
    posted = posted.withColumn("block", F.pmod(F.xxhash64("id", "v"), blocks).cast("int"))
    visits = to_lists(asked, ratio, len(graph.centroids)).where(blocks.isNotNull())
    visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            query, vec = asked.column("id").to_numpy(), held.column("id").to_numpy()
            left, right = as_matrix(asked, "v"), as_matrix(held, "v")
            for i in range(0, len(query), 64):
                rough = squared_distances(left[i:i + 64], right)
                rough[query[i:i + 64, None] == vec] = np.inf
                # Rounding in the rough distances must not decide, so all that come close to the k-th are measured.
                last = np.partition(rough, min(k, len(vec)) - 1, axis=1)[:, min(k, len(vec)) - 1, None]
                slack = 1e-9 * ((left[i:i + 64]**2).sum(1)[:, None] + (right**2).sum(1))
                a, b = np.nonzero(np.isfinite(rough) & (rough <= last + slack))
                distance = np.sqrt(((left[i + a] - right[b])**2).sum(1))
                order = np.lexsort((vec[b], distance, a))
                order = order[np.arange(len(order)) - np.searchsorted(a[order], a[order]) < k]
                found.append((query[i + a[order]], vec[b[order]], distance[order]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query", "vec", "score"), columns, strict=True)))

    near = visits.groupBy("list", "block").cogroup(posted.groupBy("list", "block")).applyInArrow(compare, "query long, vec long, score double")
    once = near.groupBy("query", "vec").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("vec").alias("vec_id"), "score")
