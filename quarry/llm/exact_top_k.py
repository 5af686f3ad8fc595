"""Exact top-k search by integer inner product in three phases with one threshold for all lists.

A score is the sum of partial scores, one for each segment of the vectors' components, and each
segment has a list of its own in every block of rows. First, every list gives its best rows; their
full scores yield a safe cutoff for each query, since k rows reach it. Second, with the cutoff sent to
all blocks, a row can only reach it if some partial score reaches an equal share, so every list gives
just those rows. Third, their remaining partial scores are added, and the best k are kept.

Queries and rows are compared in blocks of bounded size. Rows of another length than the query have
no inner product with it and are no candidates. Rows that share an id count once, with the best score.
Vectors that are null or hold null or non-finite components take no part. Equal scores go to the
smaller id. Empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.session import cut_lineage, ship_package


def usable(vector: str) -> Column:
    """Whether a vector can be compared: no nulls, no infinities, no NaN."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def quantised(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def as_matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: in doubles where every sum fits them."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if largest >= 2**63:
        raise OverflowError("inner products don't fit a long")
    if largest < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's best k entries with different ids, ties to the smaller id."""
    once = np.lexsort((-score, vec, query))
    new = np.append(True, (query[once][1:] != query[once][:-1]) | (vec[once][1:] != vec[once][:-1]))[:len(once)]
    order = once[new]
    order = order[np.lexsort((vec[order], -score[order], query[order]))]
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def search(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 64, segments: int = 4,
           block_rows: int = 16384, block_queries: int = 2048, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best other rows."""
    ship_package(vectors.sparkSession)

    def whole(frame: DataFrame) -> DataFrame:
        return frame.where(usable(vector)).select(F.col(key).alias("id"), quantised(vector, scale).alias("v")).withColumn("size", F.size("v"))

    rows = cut_lineage(whole(vectors).distinct())
    asked = cut_lineage(whole(queries).groupBy("id").agg(F.min("v").alias("v")).withColumn("size", F.size("v")))
    row_blocks = max(8, math.ceil(rows.count() / block_rows))
    query_blocks = max(1, math.ceil(asked.count() / block_queries))
    row_block = F.pmod(F.xxhash64("id", "v"), F.lit(row_blocks)).cast("int")
    dealt = rows.withColumn("row_block", row_block).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    block = ["size", "row_block", "query_block"]
    kind = "query long, vec long, score long"

    def everywhere(frame: DataFrame) -> DataFrame:
        return (frame.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
                .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))))

    def compare(asked: pa.Table, held: pa.Table, cutoff: np.ndarray | None) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            query, vec = asked.column("id").to_numpy(), held.column("id").to_numpy()
            left, right = as_matrix(asked, "v"), as_matrix(held, "v")
            parts = np.array_split(np.arange(left.shape[1]), max(1, min(segments, left.shape[1])))
            for i in range(0, len(query), 64):
                partial = [_product(left[i:i + 64, p], right[:, p]) for p in parts]
                chosen = np.zeros(partial[0].shape, bool)
                for scores in partial:
                    if cutoff is None:
                        top = np.argpartition(-scores, min(k, len(vec) - 1), axis=1)[:, :k + 1]
                        np.put_along_axis(chosen, top, True, axis=1)
                    else:
                        chosen |= scores * len(parts) >= cutoff[i:i + 64, None]
                chosen &= query[i:i + 64, None] != vec
                a, b = np.nonzero(chosen)
                score = sum(scores[a, b] for scores in partial)
                if cutoff is not None:
                    enough = score >= cutoff[i + a]
                    a, b, score = a[enough], b[enough], score[enough]
                best = _best(a, vec[b], score, k)
                found.append((query[i + a[best]], vec[b[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query", "vec", "score"), columns, strict=True)))

    def first_phase(asked: pa.Table, held: pa.Table) -> pa.Table:
        return compare(asked, held, None)

    def later_phases(asked: pa.Table, held: pa.Table) -> pa.Table:
        return compare(asked, held, asked.column("cutoff").to_numpy())

    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec")

    def top(found: DataFrame) -> DataFrame:
        once = found.groupBy("query", "vec").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    gathered = everywhere(asked).groupBy(*block).cogroup(dealt.groupBy(*block)).applyInArrow(first_phase, kind)
    cutoff = top(gathered).where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("score").alias("cutoff"))
    lowest = F.lit(-(2**62)).cast("long")
    limited = asked.join(cutoff, "id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    resolved = everywhere(limited).groupBy(*block).cogroup(dealt.groupBy(*block)).applyInArrow(later_phases, kind)
    return top(resolved).select(F.col("query").alias("query_id"), "rank", F.col("vec").alias("vec_id"), "score")
