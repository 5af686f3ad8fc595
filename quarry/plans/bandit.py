"""Thompson sampling: Beta posteriors per segment and arm from an impression log, one draw per request."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


def posteriors(log: DataFrame) -> DataFrame:
    """Wins and losses per (segment, arm) from rows with ``segment``, ``arm`` and boolean ``win``.

    Rows without a segment or arm tell nothing and are left out.
    """
    return log.where("segment is not null and arm is not null").groupBy("segment", "arm").agg(
        F.count_if(F.col("win")).alias("wins"), F.count_if(~F.col("win")).alias("losses"))


def allocate(log: DataFrame, requests: DataFrame, seed: int = 7) -> DataFrame:
    """Each request (user_id, segment) gets the arm with the largest Beta(wins+1, losses+1) draw.

    A segment's posteriors travel with its requests, one entry per arm; arms that a segment never saw
    start from Beta(1, 1). Draws are seeded by (user id, run seed), so reruns and repartitioning give the
    same allocation. Requests without user or of an unknown segment get no arm.
    """
    ship_package(log.sparkSession)
    counts = posteriors(log)
    arms = counts.agg(F.array_sort(F.collect_set(F.col("arm").cast("long"))).alias("arms"))
    per_segment = counts.groupBy("segment").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("arm").cast("long").alias("arm"), F.array("wins", "losses").alias("counts")))).alias("seen"))
    asked = requests.select("user_id", "segment").join(per_segment, "segment", "left").join(F.broadcast(arms))

    @F.pandas_udf("int")
    def draw(users: pd.Series, seen: pd.Series, arms: pd.Series) -> pd.Series:
        chosen = []
        for user, counts, every in zip(users, seen, arms, strict=True):
            if counts is None or pd.isna(user):
                chosen.append(None)
                continue
            counts = dict(counts)
            wins, losses = np.array([counts.get(arm, (0, 0)) for arm in every], float).T
            rng = np.random.default_rng([int(user) & 0xFFFFFFFF, int(user) >> 32 & 0xFFFFFFFF, seed])
            chosen.append(int(every[int(np.argmax(rng.beta(wins + 1, losses + 1)))]))
        return pd.Series(chosen, dtype="Int32")

    known = F.col("user_id").isNotNull() & F.col("seen").isNotNull()
    drawn = asked.where(known).withColumn("chosen_arm", draw("user_id", "seen", "arms"))
    none = asked.where(~known).withColumn("chosen_arm", F.lit(None).cast("int"))
    return drawn.union(none).select("user_id", F.col("segment").cast("int"), "chosen_arm")
