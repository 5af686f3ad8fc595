import datetime as dt
import math
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F
from quarry.plans import ml as ML
from quarry.plans import tickets as TK
from quarry.plans import isolation as ISO

RAW_SCHEMA = ("key string, summary string, description string, status string, priority string, assignee string, "
              "labels array<string>, components array<string>, acceptance_criteria array<string>, "
              "comments array<struct<author:string,created:string,body:string>>, updated_at timestamp, "
              "resolution string, blocked_reason string")


def _tickets(spark):
    # Made-up tracker tickets for the retrieval tests.
    raw = spark.createDataFrame([
        ("tkt-1", "Login fails", "Users cannot login &amp; reset", "Blocked", "High", None, ["Auth", "auth"], ["web"],
         ["must work"], [("ann", None, "first"), ("bob", None, "first"), ("cy", None, "")], None, None, None),
        ("tkt-2", "Payment page slow", "Checkout latency", "Open", None, "dev", ["perf"], [], [], [], None, None, None),
        ("tkt-3", "Unrelated", "Nothing shared here", "Done", "Low", "dev", ["misc"], [], [], [], None, None, None),
        ("tkt-4", "Quiet", "Calm words", "Open", "Critical", "dev", [], [], [], [], None, None, None),
    ], RAW_SCHEMA)
    return TK.normalize_tickets(raw)


def test_normalize_and_chunk(spark):
    t = {r.ticket_key: r for r in _tickets(spark).collect()}
    assert t["TKT-1"].labels == ["auth"] and t["TKT-1"].comment_count == 1
    assert t["TKT-1"].description == "Users cannot login & reset" and t["TKT-2"].priority == "Medium"
    chunks = {r.chunk_id for r in TK.chunk_tickets(_tickets(spark)).collect()}
    assert chunks == {"TKT-1:overview", "TKT-1:acceptance_criteria", "TKT-1:comments", "TKT-2:overview",
                      "TKT-3:overview", "TKT-4:overview"}


def test_term_weights_are_unit_vectors(spark):
    idx = TK.term_index(TK.chunk_tickets(_tickets(spark)))
    norms = idx.groupBy("chunk_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("n")).collect()
    assert all(math.isclose(r.n, 1.0) for r in norms)


def test_binary_metrics_and_auc(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (0, 1, 0.8), (1, 0, 0.8), (0, 0, 0.1)], "label int, prediction int, score double")
    m = ML.binary_metrics(df)
    assert (m["tp"], m["fp"], m["tn"], m["fn"]) == (1.0, 1.0, 1.0, 1.0)
    assert math.isclose(m["roc_auc"], 0.875)


def test_isolation_forest_flags_planted_points(spark):
    rng = np.random.default_rng(0)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (2000, 2)))]
    pts += [(5000 + i, 25.0 + i, -25.0) for i in range(5)]
    df = spark.createDataFrame(pts, "id long, a double, b double")
    forest = ISO.fit(df, ["a", "b"], trees=50)
    top = ISO.score(df, forest).orderBy(F.col("outlier_score").desc()).limit(5).collect()
    assert {r.id for r in top} == {5000, 5001, 5002, 5003, 5004}


def test_kmeans_k1_is_exact(spark):
    pts = spark.createDataFrame([(float(i), float(i % 5)) for i in range(50)], "a double, b double")
    vec = ML.as_vector(pts.withColumn("v", F.array("a", "b")), "v")
    x = np.array([[float(i), float(i % 5)] for i in range(50)])
    assert math.isclose(ML.exact_wss_one(vec), float(((x - x.mean(0)) ** 2).sum()), rel_tol=1e-9)


def test_term_counts_match_builtin_form(spark):
    docs = spark.createDataFrame([(1, "It's the end-game: 42 cats, 42 dogs; Ünïcode words_and CATS"), (2, ""), (3, None)],
                                 "doc_id long, text string")
    a = sorted((r.doc_id, r.token, r["count"], round(r.weight, 9)) for r in TK.term_vectors(docs, "doc_id").collect())
    b = sorted((r.doc_id, r.token, r["count"], round(r.weight, 9)) for r in TK.term_vectors_sql(docs, "doc_id").collect())
    assert a == b


def lib_cos(idx, chunk_id, token):
    rows = [r for r in idx.filter(F.col("chunk_id") == chunk_id).collect() if r.token == token]
    # the question has two distinct tokens of weight 1/sqrt(2); only one is in the chunk
    return rows[0].weight / math.sqrt(2) if rows else 0.0


def test_class_report_averages(spark):
    from quarry.plans import ml
    scored = spark.createDataFrame([("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("c", "a")], "label string, prediction string")
    got = {r["class"]: tuple(round(v, 6) for v in tuple(r)[1:]) for r in ml.class_report(scored).collect()}
    third = round(2 / 3, 6)
    assert got == {"a": (third, third, third, 3, 3), "b": (0.5, 1.0, third, 1, 2), "c": (0.0, 0.0, 0.0, 1, 0),
                   "macro avg": (round(7 / 18, 6), round(5 / 9, 6), round(4 / 9, 6), 5, 5),
                   "weighted avg": (0.5, 0.6, round(8 / 15, 6), 5, 5)}


def _brute_force(questions, index, chunks, tickets, profile, passes, bonus, k):
    """Scores every question against every chunk in plain Python."""
    vectors = {}
    for r in index.collect():
        vectors.setdefault(r.chunk_id, {})[r.token] = r.weight
    owner = {r.chunk_id: r.ticket_key for r in chunks.collect()}
    states = {r.ticket_key: r for r in tickets.collect()}
    out = set()
    for q in questions.collect():
        tokens = q.text.lower().split()
        counts = {t: tokens.count(t) for t in tokens}
        norm = math.sqrt(sum(n * n for n in counts.values()))
        best = {}
        for chunk, key in sorted(owner.items()):
            t, has = states[key], vectors.get(chunk, {})
            boost = ((profile.blocked_boost if "blocked" in counts and (t.status.lower() == "blocked" or "blocked" in t.labels) else 0)
                     + (profile.unassigned_boost if "unassigned" in counts and t.assignee is None else 0)
                     + (profile.label_boost if set(t.labels) & set(counts) else 0)
                     + (profile.component_boost if set(t.components) & set(counts) else 0))
            score = round(profile.keyword_weight * sum(w in has for w in counts) / len(counts)
                          + profile.cosine_weight * sum(has.get(w, 0) * n / norm for w, n in counts.items()) + boost, 6)
            if score > 0 and passes(q, t) and score > best.get(key, (0,))[0]:
                best[key] = (score, chunk)
        ranked = sorted((-round(score + bonus(q, states[key]), 6), key, chunk) for key, (score, chunk) in best.items())
        out |= {(q.question_id, i + 1, key, chunk, -score) for i, (score, key, chunk) in enumerate(ranked[:k])}
    return out
