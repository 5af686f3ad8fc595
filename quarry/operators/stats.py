"""Distributed statistics: exact quantiles, summaries, histograms, z-scores, cumulative sums.

Exact quantiles need neither a sort of the column nor Spark's ``percentile`` aggregate, whose single
buffer holds every distinct value of a group: a sketch tells between which values each one lies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.session import cut_lineage, ship_package


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], error: float = 0.001, most: int = 100_000) -> list[float | None]:
    """Interpolated quantiles, exact at any size without sorting the column.

    An approximate quantile sketch brackets each value that is needed. One pass counts what lies below, on
    and inside the brackets, so a value that fills most of the column is recognised by its count. Only
    what is strictly inside a bracket, a few thousandths of the rows, is looked at again, until at most
    ``most`` values are left to be sorted. NULL and NaN are ignored; a column without values gives None.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where("v is not null and not isnan(v)")
    n = values.count()
    if not n:
        return [None] * len(probs)
    places = [p * (n - 1) for p in probs]
    at = _values_at(values, n, sorted({f(place) for place in places for f in (math.floor, math.ceil)}), error, most)
    return [at[math.floor(p)] + (p - math.floor(p)) * (at[math.ceil(p)] - at[math.floor(p)]) for p in places]


def _values_at(values: DataFrame, n: int, ranks: list[int], error: float, most: int) -> dict[int, float]:
    """The values with the given places (from 0) in ascending order."""
    if n <= most:
        ordered = np.sort(values.toPandas()["v"].to_numpy())
        return {rank: float(ordered[rank]) for rank in ranks}
    shares = [min(1.0, max(0.0, (rank + side) / n + 2 * side * error)) for rank in ranks for side in (-1, 1)]
    bounds = values.approxQuantile("v", shares, error)
    brackets = sorted(set(zip(bounds[::2], bounds[1::2], strict=True)))
    v = F.col("v")
    counts = values.agg(*[F.count_if(cond) for low, high in brackets for cond in (v < low, v == low, (v > low) & (v < high))]).first()
    found, inside = {}, {}
    for rank, bracket in zip(ranks, zip(bounds[::2], bounds[1::2], strict=True), strict=True):
        i = 3 * brackets.index(bracket)
        within = rank - counts[i] - counts[i + 1]
        if within < 0:
            found[rank] = bracket[0]
        elif within >= counts[i + 2]:
            found[rank] = bracket[1]
        else:
            inside.setdefault(bracket, []).append((rank, within, counts[i + 2]))
    for (low, high), wanted in inside.items():
        deeper = _values_at(values.where((v > low) & (v < high)), wanted[0][2], [within for _, within, _ in wanted], error, most)
        found |= {rank: deeper[within] for rank, within, _ in wanted}
    return found


def exact_median(df: DataFrame, col: str) -> float | None:
    return exact_quantiles(df, col, [0.5])[0]


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    spark = df.sparkSession
    rows = []
    for c in cols:
        stats = df.agg(F.count(c).alias("count"), F.avg(c).cast("double").alias("mean"),
                       F.stddev_samp(c).cast("double").alias("stddev"),
                       F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max")).first()
        q25, q50, q75 = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        std = stats["stddev"]
        if std is not None and (isinstance(std, float) and math.isnan(std)):
            std = None
        rows.append((c, int(stats["count"]), stats["mean"], std, stats["min"], q25, q50, q75, stats["max"]))
    return spark.createDataFrame(rows, "column_name string, count bigint, mean double, stddev double, "
                                       "min double, q25 double, q50 double, q75 double, max double")


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts; the maximum goes in the last bin; empty bins show 0."""
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    bounds = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    if width == 0:
        idx = F.lit(0)
    else:
        idx = F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def zscore_outliers(df: DataFrame, col: str, by: Sequence[str] | None = None, threshold: float = 3.0,
                    sides: str = "both") -> DataFrame:
    """Rows whose value is more than ``threshold`` sample deviations from the mean.

    ``by`` groups the statistics (one side, above the mean, when ``sides`` is
    ``upper``); group statistics are one row per group and join back on the
    group key.  Zero or NULL deviation gives a NULL z-score and no outlier.
    """
    by = list(by or [])
    aggs = [F.avg(col).cast("double").alias("avg_value"), F.stddev_samp(col).cast("double").alias("std_value")]
    if by:
        joined = df.join(df.groupBy(*by).agg(*aggs), by, "inner")
    else:
        # Whole-table statistics are one row: bring them back as literals.
        row = df.agg(*aggs).first()
        joined = (df.withColumn("avg_value", F.lit(row["avg_value"]).cast("double"))
                  .withColumn("std_value", F.lit(row["std_value"]).cast("double")))
    dev = F.col(col).cast("double") - F.col("avg_value")
    z = F.when(F.col("std_value") != 0, dev / F.col("std_value"))
    out = joined.withColumn("z_score", z)
    if sides == "upper":
        cond = (F.col("std_value") != 0) & (dev > threshold * F.col("std_value"))
    else:
        cond = F.abs(F.col("z_score")) > threshold
    return out.filter(cond)


def global_cumsum(df: DataFrame, order: Sequence[Column], value: str, out: str = "cumsum",
                  inclusive: bool = True) -> DataFrame:
    """Running sum of ``value`` over the whole table in ``order``, computed per range partition.

    Each sorted partition is summed (one row per partition), offsets are
    accumulated over those few rows, and the running sum inside a partition
    is taken in a pandas pass that keeps the sort order.
    """
    ship_package(df.sparkSession)
    tagged = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    totals = tagged.groupBy("_pid").agg(F.sum(value).alias("_t"))
    offsets = totals.select("_pid", F.coalesce(
        F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    schema = StructType(list(tagged.schema.fields) + [StructField(out, DoubleType())])

    def run(batches):
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pdf[value].astype("float64").fillna(0.0)
            cs = vals.cumsum()
            if carry is not None:
                cs = cs + carry
            carry = cs.iloc[-1]
            pdf[out] = cs if inclusive else cs - vals
            yield pdf

    local = tagged.mapInPandas(run, schema)
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col(out) + F.col("_off")).drop("_pid", "_off"))

