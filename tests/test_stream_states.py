"""Streams against their batch answers, for any split into micro-batches."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F
from quarry.session import shared_dir
from quarry.streaming import orders as SO

STATUS = "event_id long, user_id long, ts timestamp, status string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _stream(spark, rows, schema, cuts):
    """The rows as files in order, read one per micro-batch."""
    folder = shared_dir(spark, "test-landing")
    for start, end in itertools.pairwise([0, *cuts, len(rows)]):
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _day(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def test_first_records_are_kept_with_one_state_for_many_keys(spark):
    rng = random.Random(5)
    log = [(f"k{rng.randrange(90)}", _day(hour / 24), hour) for hour in range(900)]
    log[100], log[500], log[501] = (None, log[100][1], 100), (None, log[500][1], 500), ("k1", None, 501)
    kept, last = [], {}
    for row in log:
        if None in row or row[0] not in last or row[1] - last[row[0]] >= dt.timedelta(days=7):
            kept.append(row)
            last |= {row[0]: row[1]} if None not in row else {}
    work, schema = shared_dir(spark, "test-first-records"), "k string, t timestamp, v long"
    SO.idempotent_stream(_stream(spark, log, schema, [200, 500, 880]), F.col("k"), "t", 7 * 86_400, f"{work}/out", f"{work}/checkpoint",
                         groups=4)
    assert _rows(spark.read.parquet(f"{work}/out")) == sorted(kept, key=repr)
    assert 90 < len(kept) < len(log)
    assert spark.read.format("statestore").load(f"{work}/checkpoint").count() <= 4
