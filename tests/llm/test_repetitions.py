"""Runs found by the automaton against comparing every word with every earlier one."""

import hashlib
import random
import re
from fractions import Fraction

from quarry.llm import repetitions

WORD = re.compile("[^\x20\x09-\x0d]+")


def _runs(words, least_words=6, least_periods=4):
    """Periods from the smallest: stretches in which words ``period`` apart are equal."""
    found = []
    for period in range(1, len(words) // least_periods + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            shorter = (q for q in range(1, period) if words[i:i + length - q] == words[i + q:i + length])
            if end > i and length >= max(least_words, least_periods * period) and next(shorter, None) is None:
                found.append((i, length, period))
            i = max(end, i + 1)
    return sorted(found)


def _expected(text):
    words = WORD.findall(text or "")
    runs = _runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in (
        "".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(w for i, w in enumerate(words) if i not in gone))]
    return (len(runs), *(most or [None] * 3), most and 1000 * most[1] // most[2], *sha)


def _made_up(rng):
    """Words from a small set, some groups of them repeated."""
    words = []
    for _ in range(rng.randrange(8)):
        words += [rng.choice("abcd") for _ in range(rng.randrange(1, 7))] * rng.choice((1, 1, 2, 4, 5, 7))
    return words


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(1500):
        words = _made_up(rng)
        assert repetitions.runs_of(words) == _runs(words)
        assert repetitions.runs_of(words, 4, 3) == _runs(words, 4, 3)


def test_texts_are_collapsed_to_one_period_of_each_run(spark, small, odd_docs, no_docs):
    rng = random.Random(5)
    made = spark.createDataFrame([(i, rng.choice(["", "x y z "]) + "\t".join(_made_up(rng)), "n") for i in range(400)],
                                 "doc_id long, text string, runs string")
    odd = odd_docs.where("doc_id is not null and coalesce(length(text), 0) < 10000").dropDuplicates(["doc_id"])
    for frame in (made, odd, spark.read.parquet(f"{small}/documents.parquet").where("length(text) < 10000")):
        texts = {row["doc_id"]: row["text"] for row in frame.collect()}
        rows = repetitions.digest(repetitions.find_runs(frame)).collect()
        assert {row["doc_id"]: tuple(row)[1:] for row in rows} == {doc: _expected(text) for doc, text in texts.items()}
        assert len(rows) == len(texts) and any(row["n_runs"] for row in rows)
    assert repetitions.find_runs(odd_docs).count() == odd_docs.count()
    assert repetitions.find_runs(no_docs).count() == 0


def test_long_periodic_texts_are_one_run():
    words = [str(i % 700) for i in range(10_000)]
    assert repetitions.runs_of(["start", *words, "end"]) == [(1, 10_000, 700)]
    assert repetitions.runs_of(["same"] * 30_000) == [(0, 30_000, 1)]
