"""Ranking, top-k and pagination that stay distributed.

A window with no partition clause runs in one task.  ``global_row_number``
instead range-partitions the rows by the sort key (Spark samples the key to
pick balanced bounds), numbers rows inside each partition, and adds the row
counts of all earlier partitions -- a table with one row per partition, which
is the only thing that is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """1-based position (a long) of every row under ``order`` (make the order total for stable results)."""
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Materialise once so both the per-partition counts and the rows come from
    # the same partitioning, and a lost executor does not re-sample bounds.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
            .drop("_pid", "_mid", "_off"))


def global_rank(df: DataFrame, value_cols: Sequence[str], order: Sequence[Column],
                tie_break: Sequence[Column], rank_name: str | None = "rank",
                dense_name: str | None = None) -> DataFrame:
    """SQL ``rank``/``dense_rank`` over the whole table without a single-task window.

    ``value_cols`` are the ranked values, ``order`` their sort expressions and
    ``tie_break`` a unique suffix that makes the row numbering total.
    """
    numbered = global_row_number(df, list(order) + list(tie_break), "_rn")
    out = numbered
    if rank_name:
        first = numbered.groupBy(*value_cols).agg(F.min("_rn").alias(rank_name))
        out = out.join(first, on=list(value_cols), how="left")
    if dense_name:
        distinct_vals = df.select(*value_cols).distinct()
        dense = global_row_number(distinct_vals, order, dense_name)
        out = out.join(dense, on=list(value_cols), how="left")
    return out.drop("_rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank",
          where: Column | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition.
    """
    src = df if where is None else df.filter(where)
    head = src.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Largest ``k`` rows per group; ties do not extend k.

    Spark inserts a partial group limit before the shuffle, so each map task
    sends at most k rows per group and a hot group stays cheap.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def paginate(df: DataFrame, order: Sequence[Column], offset: int = 0, limit: int = 20,
             max_limit: int = 100, position: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` under a multi-key sort; the page size is capped."""
    limit = max(0, min(int(limit), max_limit))
    offset = max(0, int(offset))
    head = df.orderBy(*order).limit(offset + limit)
    numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.filter(F.col(position) > offset)
