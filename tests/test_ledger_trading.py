import datetime as dt
import decimal

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import social
from quarry.sources import feeds


def test_friend_feed_top_k(spark):
    posts = spark.createDataFrame([(i, i % 3, dt.datetime(2024, 1, 1, 0, i)) for i in range(12)],
                                  "post_id long, author_id long, ts timestamp")
    edges = spark.createDataFrame([(0, 1), (1, 0)], "src long, dst long")
    readers = spark.createDataFrame([(0,), (2,)], "reader_id long")
    feed = social.friend_feed(posts, edges, readers, k=3)
    got = {(r.reader_id, r.rank): r.post_id for r in feed.collect()}
    assert got == {(0, 1): 10, (0, 2): 9, (0, 3): 7, (2, 1): 11, (2, 2): 8, (2, 3): 5}


def test_tagged_log_rules(spark):
    # Made-up FIX-style lines for the parser.
    lines = spark.createDataFrame([("35=D|11=1|44=1.5|44=2.5",), ("11=2|55=X",), ("35=D|garbage|11=3",),
                                   ("35=D\u000111=4\u000155=Y",)], "line string")
    ok, bad = feeds.read_tagged_log(lines, {"35": "msg_type", "11": "cl_ord_id", "55": "symbol", "44": "price"},
                                    types={"price": "decimal(18,6)"})
    got = {r.cl_ord_id: (r.symbol, r.price) for r in ok.collect()}
    assert got == {"1": (None, decimal.Decimal("2.500000")), "4": ("Y", None)}
    assert sorted(r.reason for r in bad.collect()) == ["bad_token", "missing_msg_type"]


def test_tick_feed_rules(spark):
    lines = spark.createDataFrame([("7,1.0,1.2,3.5,2024-01-01T00:00:00",), ("# note",), ("",),
                                   ("7,-1.0,1.2,3.5,2024-01-01T00:00:00",), ("8,1.0,1.2,3.5,2024-01-01T00:00:00",)], "line string")
    inst = spark.createDataFrame([(7,)], "instrument_id long")
    ok, bad = feeds.read_ticks(lines, inst)
    r = ok.collect()
    assert len(r) == 1 and r[0].mid == decimal.Decimal("1.100000")
    assert sorted(x.reason for x in bad.collect()) == ["invalid_number", "unknown_instrument"]
