"""Values of ledger, activity, text, claims and model reports on small made-up rows."""

import datetime as dt
import math

import numpy as np
import pytest

from conftest import rows
from quarry.plans import claims as C
from quarry.plans import ml as ML
from quarry.plans import text_models as TM
from quarry.plans import tickets as TK
from quarry.plans.social import relationship_status

DAY = dt.date(2025, 5, 10)


def at(day, hour=0):
    return dt.datetime(2025, 5, day, hour)


def test_incoming_requests_outrank_outgoing_ones(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (1, 5)], "viewer_id int, profile_id int")
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "src int, dst int")
    asked = spark.createDataFrame([(1, 2), (1, 3), (3, 1), (1, 4)], "from_user int, to_user int")
    assert rows(relationship_status(pairs, edges, asked)) == [
        (1, 2, True, 2, "none"), (1, 3, False, 1, "incoming"), (1, 4, False, 0, "outgoing"), (1, 5, False, 0, "none")]


def test_table_version_sees_content_and_not_order(spark):
    def version(listed, columns=("a", "b")):
        table = spark.createDataFrame(listed, "a int, b string").select(*columns)
        return TK.table_version(table.withColumn("fingerprint", TK.fingerprint(table)))

    base = version([(1, "x"), (2, None)])
    assert base == version([(2, None), (1, "x")], ("b", "a"))
    assert len({base, version([(1, "x"), (2, "y")]), version([(1, "x"), (2, None), (2, None)]), version([(1, "x")])}) == 4


def test_claim_features(spark):
    claims = spark.createDataFrame(
        [(1, 10, 2000.01, DAY, dt.date(2025, 5, 7), dt.date(2025, 5, 9), "A", None, "B", "PAID"), (2, 11, None, DAY, None, None, None, None, None, None)],
        "claim_id int, provider_id int, total_billed_amount double, claim_date date, admission_date date, discharge_date date, "
        "diagnosis_code_1 string, diagnosis_code_2 string, diagnosis_code_3 string, claim_status string")
    providers = spark.createDataFrame([(10, "surgery", "x"), (11, "Cardiology", "x")], "provider_id int, specialty string, provider_type string")
    got = rows(C.claim_features(claims, providers).select(*C.CLAIM_FEATURE_COLUMNS))
    assert got == [(1, pytest.approx(math.log1p(2000.01)), 3, 2, 1, 2, 1, 0, 0), (2, None, 0, None, 0, 0, 0, 0, 1)]


def test_imputing_and_scaling(spark):
    table = spark.createDataFrame([(1.0, "a"), (2.0, None), (9.0, "b"), (None, "b")], "x double, t string")
    assert sorted(r.x for r in C.impute(table, ["x"], ["t"]).collect()) == [1.0, 2.0, 2.0, 9.0]
    filled = C.impute(table, ["x"], ["t"], "mean")
    assert sorted(r.x for r in filled.collect()) == [1.0, 2.0, 4.0, 9.0] and filled.where("t = 'Unknown'").count() == 1
    scaled, params = C.standard_scale(table.where("x < 5"), table, {"x": "z"})
    assert params == {"x": (1.5, 0.5)} and {r.x: r.z for r in scaled.collect()} == {1.0: -1.0, 2.0: 1.0, 9.0: 15.0, None: None}


@pytest.fixture(scope="module")
def vectors():
    points = (10 * np.random.default_rng(3).normal(size=(60, 4))).round()
    points[7], points[8], points[9] = points[1], points[1], 0
    return points


def test_neighbours_equal_brute_force(spark, vectors):
    table = spark.createDataFrame([(i, i % 3, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, label int, v array<double>")
    got = {r.test_id: r for r in ML.knn_vote(ML.knn(table.where("vec_id >= 10"), table.where("vec_id < 10"), 5)).collect()}
    for i in range(10):
        dist = ((vectors[10:] - vectors[i]) ** 2).sum(axis=1)
        nearest = sorted(range(10, 60), key=lambda j: (dist[j - 10], j))[:5]
        labels = [j % 3 for j in nearest]
        assert (got[i].nearest_ids, got[i].prediction) == (nearest, max(labels, key=lambda x: (labels.count(x), -labels.index(x))))


def test_cosine_search_equals_brute_force(spark, vectors):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, v array<double>")
    norms = np.linalg.norm(vectors, axis=1)
    norms[norms == 0] = np.inf
    cos = vectors @ vectors.T / np.outer(norms, norms)
    found = rows(ML.cosine_top_k(table.where("vec_id < 10"), table, 5))
    assert len(found) == 50
    for query, rank, vec, similarity in found:
        assert similarity == pytest.approx(cos[query, vec], abs=5.1e-5)
        assert similarity == pytest.approx(np.sort(np.delete(cos[query], query))[-rank], abs=1.01e-4)


def test_bag_keeps_the_most_frequent_stems(spark):
    docs = spark.createDataFrame([(1, "The runner's running, not run; cats!"), (2, "Cat runs 42 cats"), (3, None)], "doc_id int, text string")
    bag, vocabulary = TM.bag_of_words(docs, 2)
    assert vocabulary == ["cat", "run"] and rows(bag) == [(1, "cat", 1), (1, "run", 2), (2, "cat", 2), (2, "run", 1)]


def test_stems_are_counted_before_they_are_shuffled(spark):
    docs = spark.createDataFrame([(1, "Runs running, the RUN! not"), (2, None), (3, "é run2run")], "doc_id long, text string")
    assert sorted(map(tuple, TM.stem_counts(docs, rows=1).collect())) == [(1, "not", 1), (1, "run", 3), (3, "run", 2)]
