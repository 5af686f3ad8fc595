"""Quarantine splits, key checks and table-level quality metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_valid(df: DataFrame, cond: Column, reason: str, reason_col: str = "quarantine_reason",
                ts_col: str = "quarantined_at") -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejected rows tagged with a reason and time.

    A row whose test evaluates to NULL is rejected too, so every input row
    lands in exactly one of the two outputs.
    """
    ok = F.coalesce(cond, F.lit(False))
    valid = df.filter(ok)
    rejected = (df.filter(~ok)
                .withColumn(reason_col, F.lit(reason))
                .withColumn(ts_col, F.current_timestamp()))
    return valid, rejected


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing from one input become NULL."""
    if not dfs:
        raise ValueError("union_tables needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Set union of result sets."""
    return union_tables(dfs).distinct()


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows with a NULL key part or a key value held by more than one row.

    Key counts come from an aggregate (map-side combined, so a hot key is
    counted without moving its rows to one task); the join back is on the key
    against one row per key.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not in table: {missing}")
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counts = (df.filter(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).drop("_n"))
    repeated = df.join(counts, on=list(keys), how="left_semi")
    return df.filter(any_null).unionByName(repeated).distinct()


def foreign_key_split(child: DataFrame, parent: DataFrame, child_keys: Sequence[Column | str],
                      parent_keys: Sequence[Column | str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Matched child rows and orphans; a NULL child key is an orphan.

    Parent keys are reduced to their distinct values first, so a repeated
    parent key matches once and never duplicates a child row.
    """
    parent_keys = parent_keys or child_keys
    names = [f"_fk{i}" for i in range(len(child_keys))]
    c = child
    for n, k in zip(names, child_keys):
        c = c.withColumn(n, F.col(k) if isinstance(k, str) else k)
    p = parent.select(*[(F.col(k) if isinstance(k, str) else k).alias(n)
                        for n, k in zip(names, parent_keys)]).dropna().distinct()
    matched = c.join(p, on=names, how="left_semi").drop(*names)
    orphans = c.join(p, on=names, how="left_anti").drop(*names)
    return matched, orphans


def flag_orphans(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column,
                 flag: str = "is_orphan") -> DataFrame:
    """Every child row once, with a flag telling whether its key has no parent."""
    p = parent.select(parent_key.alias("_pk")).dropna().distinct().withColumn("_hit", F.lit(True))
    c = child.withColumn("_ck", child_key)
    joined = c.join(p, c["_ck"] == p["_pk"], "left")
    return joined.withColumn(flag, F.col("_hit").isNull()).drop("_ck", "_pk", "_hit")


def quality_metrics(tables: dict[str, DataFrame], null_checks: dict[str, tuple[str, str]] | None = None,
                    orphan_checks: dict[str, tuple[str, str, str]] | None = None) -> DataFrame:
    """Row counts per table, NULL counts and orphan counts, as (metric, value) rows.

    ``null_checks`` maps a metric to (table, column); ``orphan_checks`` maps a
    metric to (child table, key column, parent table).  Each table is scanned
    once for its count and NULL checks.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    null_checks = null_checks or {}
    orphan_checks = orphan_checks or {}
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).cast("long").alias(f"{name}_rows")]
        for metric, (tname, column) in null_checks.items():
            if tname == name:
                aggs.append(F.count_if(F.col(column).isNull()).cast("long").alias(metric))
        row = df.agg(*aggs)
        cols = row.columns
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in cols])).alias("m"))
            .select("m.metric", "m.value"))
    for metric, (child, key, parent) in orphan_checks.items():
        c = tables[child]
        p = tables[parent].select(F.col(key).alias("_k")).dropna().distinct()
        orphans = c.join(p, c[key] == p["_k"], "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("value"))
                     .select(F.lit(metric).alias("metric"), "value"))
    if not parts:
        return spark.createDataFrame([], "metric string, value bigint")
    return union_tables(parts)
