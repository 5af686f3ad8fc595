"""Nearest vectors, found block by block, against every pair measured one by one."""

import math
import random

import pytest

from quarry.plans import ml as ML


@pytest.fixture
def table(spark, monkeypatch):
    """Vectors that are made up, with copies and a zero; the blocks are small, so that there are several."""
    monkeypatch.setattr(ML, "ASKED_ROWS", 10)
    monkeypatch.setattr(ML, "HELD_ROWS", 40)
    dice = random.Random(5)
    rows = [(i, i % 3, [dice.choice([-1.0, 0.5, 2.0]) for _ in range(3)]) for i in range(119)] + [(119, 0, [0.0] * 3)]
    return spark.createDataFrame(rows, "vec_id long, label int, v array<double>"), {i: v for i, _, v in rows}


def _pairs_all(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return "NestedLoop" in plan or "Cartesian" in plan


def test_nearest_training_rows_of_several_blocks(table):
    frame, vectors = table
    found = ML.knn(frame.where("vec_id >= 30"), frame.where("vec_id < 30"), 5)
    assert not _pairs_all(found)
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["nn_rank"]):
        got.setdefault(r["test_id"], []).append((r["dist"], r["vec_id"]))
    for i in range(30):
        assert got[i] == sorted((sum((x - y) ** 2 for x, y in zip(vectors[i], vectors[j], strict=True)), j) for j in range(30, 120))[:5]


def test_most_similar_vectors_of_several_blocks(table):
    frame, vectors = table

    def cosine(a, b):
        sizes = math.hypot(*a) * math.hypot(*b)
        return round(sum(x * y for x, y in zip(a, b, strict=True)) / sizes, 4) if sizes else 0.0

    found = ML.cosine_top_k(frame.where("vec_id < 30 or vec_id = 119"), frame, 5)
    assert not _pairs_all(found)
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((-r["similarity"], r["vec_id"]))
    for i in [*range(30), 119]:
        assert got[i] == sorted((-cosine(vectors[i], vectors[j]), j) for j in range(120) if j != i)[:5]
