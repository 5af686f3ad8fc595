"""Values of the ticket jobs on small made-up tickets, compared with plain computations."""

import datetime as dt
import math
import re
from collections import Counter

import pytest

from conftest import rows
from quarry.plans import tickets as TK
from test_text_ml import RAW_SCHEMA

WORDS = "login fails on the web page after reset payment slow checkout blocked high unassigned report".split()


@pytest.fixture(scope="module")
def tickets(spark):
    raw = []
    for i in range(30):
        body = " ".join(WORDS[(i * j + j * j) % len(WORDS)] for j in range(1, 3 + i % 9))
        raw.append((f"tkt-{i}", body, f"{body} again" if i % 3 else None, ["Open", "Blocked", "Done", None][i % 4],
                    ["High", "Low", None][i % 3], None if i % 5 == 0 else "dev", ["web"] if i % 2 else ["report", "auth"], [],
                    [] if i % 4 else ["must work"], [("ann", None, f"note {i}")] if i % 6 == 0 else [],
                    dt.datetime(2024, 1, 1 + i % 28), None, None))
    return TK.normalize_tickets(spark.createDataFrame(raw, RAW_SCHEMA)).cache()


@pytest.fixture(scope="module")
def corpus(tickets):
    chunks = TK.chunk_tickets(tickets).cache()
    return TK.term_index(chunks).cache(), chunks, tickets


def plain_scores(questions, chunks, tickets):
    """Every positive (question, ticket) score, computed one pair at a time."""
    def counts(text):
        return Counter(re.findall(r"[a-z0-9]+(?:[-_'][a-z0-9]+)*", text.lower()))

    facts = {t.ticket_key: t for t in tickets.collect()}
    out = {}
    for q in questions.collect():
        asked = counts(q.text)
        for chunk in chunks.collect():
            t, held = facts[chunk.ticket_key], counts(chunk.text)
            shared = asked.keys() & held.keys()
            norms = math.sqrt(sum(n * n for n in asked.values()) * sum(n * n for n in held.values()))
            score = 0.55 * len(shared) / len(asked) + 0.35 * sum(asked[w] * held[w] for w in shared) / norms
            score += 0.35 * ("blocked" in asked and t.status.lower() in ("blocked", "escalated"))
            score += 0.25 * bool({"critical", "highest", "high"} & asked.keys() and t.priority.lower() in ("critical", "highest", "high"))
            score += 0.25 * ("unassigned" in asked and t.assignee is None) + 0.2 * bool(set(t.labels) & asked.keys())
            if score > 0:
                key = (q.question_id, chunk.ticket_key)
                out[key] = max(out.get(key, 0), score)
    return out


def best(scores, question, k):
    mine = [(round(-s, 9), t) for (q, t), s in scores.items() if q == question and t != question]
    return [(t, -s) for s, t in sorted(mine)[:k]]


def test_sync_tells_actions_and_keeps_the_rest(spark, tickets):
    current = tickets.filter("ticket_key in ('TKT-1', 'TKT-2', 'TKT-3')").drop("key")
    batch = tickets.filter("ticket_key in ('TKT-2', 'TKT-3', 'TKT-4')").drop("key")
    edited = batch.selectExpr(*[f"if(ticket_key = 'TKT-3', 'new words', {c}) AS {c}" if c == "summary" else c for c in batch.columns])
    empty = batch.limit(1).selectExpr(*[f"'' AS {c}" if c == "ticket_key" else c for c in batch.columns])
    actions, snapshot = TK.sync_tickets(current, edited.unionByName(empty))
    assert rows(actions) == [("", "skipped"), ("TKT-2", "unchanged"), ("TKT-3", "updated"), ("TKT-4", "created")]
    kept = {r.ticket_key: r.summary for r in snapshot.collect()}
    assert kept.keys() == {"TKT-1", "TKT-2", "TKT-3", "TKT-4"} and kept["TKT-3"] == "new words"


def test_sync_reads_its_batch_once(spark, tickets):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    current, batch = tickets.drop("key").filter("ticket_key != 'TKT-2'"), tickets.drop("key")
    actions, snapshot = TK.sync_tickets(current, batch.mapInArrow(counted, batch.schema))
    assert actions.count() == snapshot.count() == tickets.count() == seen.value


def test_sync_of_repeated_and_missing_keys(spark, tickets):
    one = tickets.drop("key").filter("ticket_key = 'TKT-1'")

    def records(*made):
        """Copies of one ticket: key, summary and day of the last update."""
        made = spark.createDataFrame(made, "ticket_key string, summary string, day int")
        kept = one.drop("ticket_key", "summary", "updated_at").crossJoin(made)
        return kept.selectExpr("* except (day)", "timestamp'2024-01-01' + make_interval(0, 0, 0, day) AS updated_at").select(one.columns)

    current = records(("A", "old", 1), ("A", "older", 1), ("B", "same", 1), ("B", "same", 1), ("", "kept", 1), (None, "kept", 1))
    batch = records(("A", "old", 3), ("A", "skipped over", 2), ("B", "new", None), ("C", "new", 1), ("", "x", 1), ("", "y", 1), (None, "z", 1))
    actions, snapshot = TK.sync_tickets(current, batch)
    # A held ticket that is there twice counts twice, with every record of the batch.
    assert rows(actions) == sorted(
        [("A", "unchanged"), ("A", "updated")] * 2 + [("B", "updated")] * 2 + [("C", "created")] + [("", "skipped")] * 2) + [(None, "skipped")]
    assert rows(snapshot.select("ticket_key", "summary")) == [
        ("", "kept"), ("A", "old"), ("B", "new"), ("B", "new"), ("C", "new"), (None, "kept")]


def test_refreshed_index_equals_a_full_rebuild(tickets):
    old = tickets.filter("ticket_key != 'TKT-9'")
    new = tickets.selectExpr(*[f"if(ticket_key = 'TKT-7', 'other words', {c}) AS {c}" if c == "summary" else c for c in tickets.columns])
    changed = new.filter("ticket_key in ('TKT-7', 'TKT-9')").select("ticket_key")
    refreshed = TK.refresh_index(TK.term_index(TK.chunk_tickets(old)), changed, new)
    assert rows(refreshed) == rows(TK.term_index(TK.chunk_tickets(new)))


def test_health_rules_fire_with_a_severity(spark):
    raw = spark.createDataFrame([
        ("t-1", "Repeated crash", None, "Blocked", "Critical", None, [], [], [], [("a", None, str(i)) for i in range(4)], dt.datetime(2024, 1, 1), None, None),
        ("t-2", "Fine", None, "Done", "High", None, [], [], ["ok"], [], dt.datetime(2024, 1, 1), None, None),
        ("t-3", "To confirm", None, "Open", "Low", "dev", [], [], ["ok"], [], dt.datetime(2024, 1, 14), None, None)], RAW_SCHEMA)
    found = TK.ticket_findings(TK.normalize_tickets(raw), dt.date(2024, 1, 15)).select("ticket_key", "category", "severity")
    assert set(rows(found)) == {("T-1", rule, "S1") for rule in TK.FINDING_RULES} | {("T-3", "unclear_requirements", "S3")}


def test_export_joins_lists(tickets):
    got = TK.flatten_export(tickets.filter("ticket_key = 'TKT-0'")).first()
    assert (got.labels, got.components, got.acceptance_criteria, got.comment_count, got.linked_issue_count) == ("auth, report", "", "must work", 1, 0)


def test_terms_do_not_depend_on_how_many_texts_are_counted_at_a_time(spark):
    docs = spark.createDataFrame([(i, f"word {i} word x{i % 3}" if i % 4 else None) for i in range(11)], "doc_id long, text string").coalesce(1)
    assert rows(TK.term_lists(docs, rows=2)) == rows(TK.term_lists(docs))
    assert {len(r["terms"]) for r in TK.term_lists(docs, rows=2).collect()} == {0, 3}
