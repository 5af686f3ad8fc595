"""Parsers for line-oriented feeds: five-field price ticks and tag=value message logs.

Both work on a DataFrame with one text ``line`` per row (from ``spark.read.text``
or any table) and return accepted rows plus a quarantine of rejected lines
with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_ticks(lines: DataFrame, instruments: DataFrame, instrument_key: str = "instrument_id"):
    """Parse ``instrument,bid,ask,yield,time`` lines.

    Blank and ``#`` lines are skipped silently.  A line is rejected when a
    number is missing or not positive, or when the instrument is unknown.
    ``mid = (bid + ask) / 2``.  Returns (accepted, rejected).
    """
    text = F.trim(F.col("line"))
    body = lines.filter(text.isNotNull() & (text != "") & ~text.startswith("#"))
    parts = F.split(F.col("line"), ",")
    parsed = body.select(
        "line",
        F.get(parts, 0).try_cast("long").alias("instrument_id"),
        F.get(parts, 1).try_cast("decimal(18,6)").alias("bid"),
        F.get(parts, 2).try_cast("decimal(18,6)").alias("ask"),
        F.get(parts, 3).try_cast("decimal(10,6)").alias("yield_percent"),
        F.try_to_timestamp(F.trim(F.get(parts, 4))).alias("received_at"))
    bad_number = (F.col("bid").isNull() | F.col("ask").isNull() | F.col("yield_percent").isNull()
                  | (F.col("bid") <= 0) | (F.col("ask") <= 0) | (F.col("yield_percent") <= 0))
    known = instruments.select(F.col(instrument_key).alias("_known")).distinct().withColumn("_hit", F.lit(True))
    checked = parsed.join(known, parsed["instrument_id"] == known["_known"], "left").drop("_known")
    reason = (F.when(F.col("instrument_id").isNull() | bad_number, "invalid_number")
              .when(F.col("_hit").isNull(), "unknown_instrument"))
    checked = checked.withColumn("reason", reason)
    accepted = (checked.filter(F.col("reason").isNull())
                .select("instrument_id", "bid", "ask",
                        ((F.col("bid") + F.col("ask")) / 2).cast("decimal(18,6)").alias("mid"),
                        "yield_percent", "received_at"))
    rejected = checked.filter(F.col("reason").isNotNull()).select("line", "reason")
    return accepted, rejected


def read_tagged_log(lines: DataFrame, fields: dict[str, str], required: str = "35",
                    types: dict[str, str] | None = None):
    """Parse ``tag=value`` lines separated by SOH or ``|`` into named, typed columns.

    Tokens split at the first ``=``; a token without ``=`` or with an empty
    tag rejects the line, as does a missing ``required`` tag.  For repeated
    tags the last occurrence wins.  ``fields`` maps tag -> output column.
    Returns (accepted, rejected).
    """
    types = types or {}
    tokens = F.split(F.col("line"), "[\u0001|]")
    pairs = F.transform(tokens, lambda t: F.struct(
        F.substring_index(t, "=", 1).alias("tag"),
        F.when(F.instr(t, "=") > 0, t.substr(F.instr(t, "=") + 1, F.length(t))).alias("value"),
        (F.instr(t, "=") > 0).alias("has_eq")))
    df = lines.select("line", pairs.alias("_p"))
    bad_token = F.exists("_p", lambda p: ~p["has_eq"] | (p["tag"] == ""))

    def last_value(tag: str):
        return F.element_at(F.filter("_p", lambda p: p["tag"] == F.lit(tag)), -1)["value"]

    has_required = F.exists("_p", lambda p: p["tag"] == F.lit(required))
    df = df.withColumn("reason", F.when(bad_token, "bad_token").when(~has_required, "missing_msg_type"))
    cols = []
    for tag, name in fields.items():
        v = F.when(F.size(F.filter("_p", lambda p: p["tag"] == F.lit(tag))) > 0, last_value(tag))
        cols.append((v.try_cast(types[name]) if name in types else v).alias(name))
    accepted = df.filter(F.col("reason").isNull()).select(*cols)
    rejected = df.filter(F.col("reason").isNotNull()).select("line", "reason")
    return accepted, rejected
