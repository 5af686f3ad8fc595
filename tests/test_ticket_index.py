"""The stored ticket index against one built from scratch."""

import datetime as dt

from pyspark.sql import functions as F
from quarry.plans import tickets as TK

RAW = ("key string, summary string, description string, status string, priority string, assignee string, labels array<string>, "
       "components array<string>, acceptance_criteria array<string>, comments array<struct<author: string, created: string, body: string>>, "
       "updated_at timestamp, resolution string, blocked_reason string")


def _made_up(spark, numbers, text="works", day=1):
    """Tickets with a comment each, and criteria for every third."""
    return TK.normalize_tickets(spark.createDataFrame([
        (f"abc-{i}" if i else " ", f"Ticket {i}", f"It {text} in part {i % 7}", "Open", None, None, ["X"], None, [f"part {i}"] if i % 3 == 0 else None,
         [("ann", None, f"seen {i}")], dt.datetime(2024, 1, day), None, None) for i in numbers], RAW))


def _state(index):
    return [sorted(map(repr, frame.collect())) for frame in (index.tickets(), index.chunks(), index.terms())]


def test_syncing_tickets_without_an_index_gives_the_same_snapshot(spark):
    current, batch = _made_up(spark, range(1, 10)), _made_up(spark, [2, 3, 20, 0], "fails", 2)
    actions, snapshot = TK.sync_tickets(current, batch)
    assert {r["ticket_key"]: r["action"] for r in actions.collect()} == {"ABC-2": "updated", "ABC-3": "updated", "ABC-20": "created", "": "skipped"}
    texts = {r["ticket_key"]: r["description"] for r in snapshot.collect()}
    assert len(texts) == snapshot.count() == 10
    assert {key for key, text in texts.items() if "fails" in text} == {"ABC-2", "ABC-3", "ABC-20"}
    old = TK.term_index(TK.chunk_tickets(current))
    changed = actions.where(F.col("action").isin("created", "updated"))
    refreshed = TK.refresh_index(old, changed, snapshot)
    assert sorted(map(repr, refreshed.collect())) == sorted(map(repr, TK.term_index(TK.chunk_tickets(snapshot)).collect()))


def test_whole_tickets_are_shuffled_once_to_find_the_changed_ones(spark):
    part = F.pmod(F.xxhash64("ticket_key"), F.lit(4)).cast("int")
    held = _made_up(spark, range(1, 6)).withColumn("bucket", part)
    held = held.withColumn("fingerprint", TK.fingerprint(held, TK.CONTENT_COLUMNS))
    batch = _made_up(spark, [1, 2, 2, 8, 0], day=1).unionByName(_made_up(spark, [2, 8], "fails", 2)).withColumn("bucket", part)
    changed = TK.changed_tickets(held, batch, "bucket")
    assert changed._jdf.queryExecution().sparkPlan().toString().count("RepartitionByExpression") + \
        changed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r["ticket_key"], r["action"], r["records"], "fails" in r["description"]) for r in changed.collect()) == [
        ("ABC-2", "updated", 3, True), ("ABC-8", "created", 2, True)]
