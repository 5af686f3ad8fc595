"""Streaming ingest of landed orders: dedupe by idempotency key, validate, flag late rows, upsert."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.functions import columns as C
from quarry.plans.commerce.silver import normalize_orders
from quarry.session import ship_package
from quarry.streaming.events import KeyedSnapshot


# ---------------------------------------------------------------- idempotent ingest

def idempotent_stream(stream: DataFrame, key: F.Column, event_time: str, delay_seconds: int, out_dir: str,
                      checkpoint: str, groups: int = 1024) -> None:
    """Keep the first record per key; forget a key once the watermark passes its kept time plus the delay.

    A record is dropped when a record with the same key was kept less than
    ``delay`` earlier.  Records without a key or event time pass through.
    Rows of one key inside a micro-batch are ordered by event time, then by
    their full content, so identical copies resolve the same way every run.
    Keys are dealt into ``groups``; the kept times of a group are one state, so
    Python is called once for many keys.
    """
    ship_package(stream.sparkSession)
    cols = stream.columns
    delay_us = delay_seconds * 1_000_000
    placed = F.coalesce(key.isNotNull() & F.col(event_time).isNotNull(), F.lit(False))
    keyed = (stream.where(placed).withColumn("_key", key.cast("string"))
             .withColumn("_t", F.unix_micros(F.col(event_time).cast("timestamp")))
             .withColumn("_group", F.pmod(F.xxhash64("_key"), F.lit(groups)))
             .withWatermark(event_time, f"{delay_seconds} seconds"))

    def fn(_, pdfs, state):
        kept_at = json.loads(state.get[0]) if state.exists else {}
        frames = [p for p in pdfs if not p.empty]
        if frames:
            pdf = pd.concat(frames, ignore_index=True)
            tied = pdf.duplicated(["_key", "_t"], keep=False)
            pdf["_sig"] = ""
            if tied.any():
                pdf.loc[tied, "_sig"] = pdf.loc[tied, cols].astype(str).agg("|".join, axis=1)
            pdf = pdf.sort_values(["_t", "_sig"], kind="mergesort")
            keep = []
            for k, t in zip(pdf["_key"].tolist(), pdf["_t"].tolist(), strict=True):
                keep.append(k not in kept_at or t - kept_at[k] >= delay_us)
                if keep[-1]:
                    kept_at[k] = t
            if any(keep):
                yield pdf.loc[keep, cols]
        passed = state.getCurrentWatermarkMs() * 1000 - delay_us
        kept_at = {k: t for k, t in kept_at.items() if t > passed}
        if kept_at:
            state.update((json.dumps(kept_at),))
            state.setTimeoutTimestamp(min(kept_at.values()) // 1000 + delay_seconds * 1000 + 1)
        elif state.exists:
            state.remove()

    kept = keyed.groupBy("_group").applyInPandasWithState(fn, stream.schema, "kept_at string", "append",
                                                          GroupStateTimeout.EventTimeTimeout)
    q = (kept.union(stream.where(~placed)).writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def first_per_key(df: DataFrame, key: F.Column, event_time: str) -> DataFrame:
    """Batch answer when every re-send lands within the delay: the first row per key (NULL keys kept)."""
    cols = df.columns
    withk = df.withColumn("_key", key)
    nulls = withk.filter(F.col("_key").isNull()).select(*cols)
    keyed = withk.filter(F.col("_key").isNotNull())
    sig = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    best = keyed.groupBy("_key").agg(F.min_by(F.struct(*cols), F.struct(F.col(event_time), sig)).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in cols]).unionByName(nulls)


# ---------------------------------------------------------------- silver orders upsert

TARGET_COLUMNS = ["order_id", "customer_id", "order_ts", "order_status", "channel", "city", "is_late_arriving",
                  "ingested_at"]
TARGET = ("order_id string, customer_id string, order_ts timestamp, order_status string, channel string, city string, "
          "is_late_arriving boolean, ingested_at timestamp")


def order_upsert_stream(stream: DataFrame, customers: DataFrame, target_dir: str, quarantine_dir: str,
                        metrics_dir: str, checkpoint: str, late_days: int = 2) -> None:
    """Validate each micro-batch, quarantine rejects, and merge valid rows into the target by order id.

    A row replaces the stored one when its ``order_ts`` is newer, or equal
    with a later ``ingested_at``; otherwise it is superseded.  Each batch
    writes the buckets of the target that it touches, and its own quarantine and metrics
    folders named by batch id, so a replayed batch overwrites rather than repeats.
    """
    spark = stream.sparkSession
    known = customers.select("customer_id").distinct()
    target = KeyedSnapshot(spark, target_dir, TARGET)

    def merge(batch: DataFrame, batch_id: int) -> None:
        df = normalize_orders(batch, late_days)
        valid = df.filter(F.col("_valid"))
        invalid = df.filter(~F.col("_valid")).withColumn("quarantine_reason", F.lit("invalid_order_record"))
        matched = valid.join(known, "customer_id", "left_semi")
        orphans = valid.join(known, "customer_id", "left_anti").withColumn("quarantine_reason",
                                                                           F.lit("missing_customer_fk"))
        folder = f"{quarantine_dir.rstrip('/')}/batch={batch_id:012d}"

        def reject(rows: DataFrame, mode: str) -> None:
            rows.select("order_id", "quarantine_reason", F.current_timestamp().alias("quarantined_at")).write.mode(mode).parquet(folder)

        reject(invalid.select("order_id", "quarantine_reason").union(orphans.select("order_id", "quarantine_reason")), "overwrite")
        target.merge(matched.select(*TARGET_COLUMNS), batch_id, ["order_id"], [F.col("order_ts"), F.col("ingested_at")],
                     lambda older: reject(older.withColumn("quarantine_reason", F.lit("duplicate_order_id")), "append"))
        (df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_late_arriving")).alias("late_rows"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{metrics_dir.rstrip('/')}/batch={batch_id:012d}"))

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    return KeyedSnapshot(spark, target_dir, TARGET).read()


def order_key(col: str = "order_id") -> F.Column:
    return C.clean_id(col)
