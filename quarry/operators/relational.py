"""Joins, lookups and keyed deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_ID = "_row_id"

# A side is broadcast only when it is proven to hold at most this many rows.
DEFAULT_BROADCAST_ROWS = 200_000


def with_row_id(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Attach a unique 64-bit row id (stable for a given scan of the same files)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def rows_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only behind a checked row bound; otherwise leave the plan to Spark.

    Above the bound the join falls back to a shuffle join chosen by Catalyst
    (with adaptive skew handling), so the hint never grows with the data.
    """
    return F.broadcast(df) if rows_at_most(df, max_rows) else df


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], defaults: dict | None = None,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join to a dimension, with defaults for misses."""
    joined = df.join(broadcast_if_small(dim, max_broadcast_rows), on=list(on), how="left")
    return joined.fillna(defaults) if defaults else joined


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    Runs as a hash aggregate with map-side partial aggregation, so a key that
    holds a large share of the rows never lands whole in one task.  NULL order
    values rank lowest (they lose to any non-NULL value).
    """
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  row_id: str = ROW_ID) -> tuple[DataFrame, DataFrame]:
    """Keep the newest row per key; also return the losing rows.

    ``df`` must carry a unique ``row_id`` column (see :func:`with_row_id`),
    which is the final tie-breaker and lets losers be found with an anti join
    on (key, row id): that join key is unique, so it is never skewed.
    """
    winners = latest_per_key(df, keys, list(order) + [F.col(row_id)])
    losers = df.join(winners.select(*keys, row_id), on=[*keys, row_id], how="left_anti")
    return winners.select(*df.columns), losers
