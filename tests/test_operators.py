import datetime as dt
import math

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows
from quarry.operators.quality import flag_orphans, foreign_key_split, primary_key_violations, split_valid
from quarry.operators.ranking import global_rank, global_row_number, paginate, top_k_per_group
from quarry.operators.relational import dedupe_latest, with_row_id
from quarry.operators.stats import exact_quantiles, global_cumsum, histogram, zscore_outliers


def test_split_valid_quarantines_null_tests(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id int, v int")
    ok, bad = split_valid(df, F.col("v") > 0, "bad")
    assert [r.id for r in ok.collect()] == [1]
    assert sorted(r.id for r in bad.collect()) == [2, 3]
    assert ok.count() + bad.count() == df.count()


def test_dedupe_latest_null_times_lose_and_losers_are_kept(spark):
    df = spark.createDataFrame([("a", None), ("a", dt.datetime(2024, 1, 2)), ("a", dt.datetime(2024, 1, 1)),
                                ("b", None), ("b", None)], "k string, ts timestamp")
    win, lose = dedupe_latest(with_row_id(df), ["k"], [F.col("ts")])
    got = {r.k: r.ts for r in win.collect()}
    assert got["a"] == dt.datetime(2024, 1, 2)
    assert set(got) == {"a", "b"}
    assert win.count() + lose.count() == 5


def test_primary_key_violations_example(spark):
    df = spark.createDataFrame([("1", "x"), ("1", "y"), (None, "z"), ("2", "w"), (None, "z")], "k string, v string")
    assert rows(primary_key_violations(df, ["k"])) == rows(spark.createDataFrame(
        [("1", "x"), ("1", "y"), (None, "z")], "k string, v string"))


def test_primary_key_violations_missing_key_raises(spark):
    df = spark.createDataFrame([(1,)], "a int")
    try:
        primary_key_violations(df, ["nope"])
    except ValueError:
        return
    raise AssertionError("expected an error")


def test_foreign_key_split_and_flags(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "a")], "id int, fk string")
    parent = spark.createDataFrame([("a",), ("a",), ("c",)], "pk string")
    m, o = foreign_key_split(child, parent, ["fk"], ["pk"])
    assert sorted(r.id for r in m.collect()) == [1, 4]
    assert sorted(r.id for r in o.collect()) == [2, 3]
    flagged = flag_orphans(child, parent, F.col("fk"), F.col("pk"))
    assert flagged.count() == 4
    assert sorted(r.id for r in flagged.filter("is_orphan").collect()) == [2, 3]


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 1000).alias("v"), "id").repartition(7)
    got = global_row_number(df, [F.col("v").desc(), F.col("id")], "rn")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("id"))))
    assert rows(got.select("id", "rn")) == rows(want.select("id", "rn"))


def test_global_rank_and_dense_rank(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 3, 5, 1, 3, 3, 9])], "id int, v double")
    got = global_rank(df, ["v"], [F.col("v").desc()], [F.col("id")], "r", "d")
    w = Window.orderBy(F.col("v").desc())
    want = df.withColumn("r", F.rank().over(w)).withColumn("d", F.dense_rank().over(w))
    assert rows(got.select("id", "r", "d")) == rows(want.select("id", "r", "d"))


def test_top_k_per_group_ties_do_not_extend(spark):
    df = spark.createDataFrame([("g", 1, 10.0), ("g", 2, 10.0), ("g", 3, 10.0), ("g", 4, 10.0), ("h", 5, 1.0)],
                               "g string, id int, v double")
    out = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3, "r")
    assert sorted((r.g, r.id) for r in out.collect()) == [("g", 1), ("g", 2), ("g", 3), ("h", 5)]


def test_paginate_caps_page_size(spark):
    df = spark.range(0, 500)
    page = paginate(df, [F.col("id")], offset=20, limit=1000)
    got = [r.id for r in page.orderBy("position").collect()]
    assert got == list(range(20, 120))


def test_exact_quantiles_match_numpy(spark):
    vals = [float(x) for x in np.random.default_rng(3).lognormal(3, 1, 997)] + [None, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.99])
    want = np.quantile([v for v in vals if v is not None], [0.25, 0.5, 0.75, 0.99])
    assert np.allclose(got, want)


def test_histogram_puts_max_in_last_bin_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "x double")
    h = {r.bin: r["count"] for r in histogram(df, "x", 5).collect()}
    assert h == {0: 2, 1: 0, 2: 0, 3: 0, 4: 1}


def test_zscore_zero_deviation_returns_nothing(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id int, x double")
    assert zscore_outliers(df, "x").count() == 0


def test_global_cumsum(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(300)], "id int, v double").repartition(5)
    got = global_cumsum(df, [F.col("id")], "v", "c", inclusive=False)
    want = {i: sum(float(j % 3) for j in range(i)) for i in range(300)}
    assert all(math.isclose(r.c, want[r.id]) for r in got.collect())


def test_quantiles_of_repeated_values_narrow_down_to_few_rows(spark):
    rng = np.random.default_rng(4)
    # Made up: most rows hold one of two values, with some in between and beyond.
    x = np.concatenate([np.full(9000, 1.0), np.full(8000, 2.0), 1 + rng.random(2500), rng.normal(size=500) * 50, [0.0]])
    rng.shuffle(x)
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,), (float("nan"),)], "x double").repartition(3)
    probs = [0, 0.01, 0.25, 0.46, 0.5, 0.55, 0.6, 0.9, 0.99, 1]
    for error, most in ((0.01, 100), (0.02, 5), (0.001, 100_000)):
        assert np.allclose(exact_quantiles(df, "x", probs, error, most), np.quantile(x, probs), rtol=0, atol=1e-12)
    assert exact_quantiles(df.where("x > 1e9 and not isnan(x)"), "x", [0.5]) == [None]
