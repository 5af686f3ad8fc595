"""Vector searches and URL verdicts against brute force."""

import math
import tracemalloc

import numpy as np
import pytest

from quarry.llm import exact_top_k, posting_lists, url_filter


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(7)
    # Made up: a third of the vectors are equal; some are null, zero, not finite, too short or repeated.
    rows = [(i, (rng.normal(size=6) if i % 3 else np.ones(6)).tolist()) for i in range(600)]
    rows += [(600, None), (620, [0.0] * 6), (640, [math.nan] + [1.0] * 5), (660, [math.inf] * 6), (680, [None] + [1.0] * 5), (700, [1.0, 2.0]), (720, []), rows[20], rows[7]]
    return spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, score string").repartition(5)


def _usable(vectors, size=6):
    rows = {r["vec_id"]: r["embedding"] for r in vectors.collect()}
    return {i: np.array(v, np.float64) for i, v in rows.items() if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}


def test_highest_products_are_exact(vectors):
    found = exact_top_k.search(vectors, vectors.where("vec_id % 20 = 0"), 20, block_rows=40, block_queries=9).collect()
    whole = {i: np.floor(64 * v).astype(int) for i, v in _usable(vectors).items()}
    expected = [(q, rank, i, -score) for q in whole if q % 20 == 0
                for rank, (score, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert exact_top_k.search(vectors.limit(0), vectors.limit(0), 20).count() == 0


def test_nearest_vectors_reach_the_recall(vectors, spark, small):
    known = {i: v for i, v in _usable(vectors).items() if v.any()}
    for frame, own in ((vectors, known), (spark.read.parquet(f"{small}/embeddings.parquet"), None)):
        own = own or _usable(frame, 64)
        found = {}
        for row in posting_lists.search(frame, frame.where("vec_id % 10 = 0"), 10, list_rows=20, block_rows=30).collect():
            found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
        hits = total = 0
        for query in (q for q in own if q % 10 == 0):
            expected = sorted((float(np.linalg.norm(own[query] - v)), i) for i, v in own.items() if i != query)[:10]
            rows = sorted(found[query])
            assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and [(r[2], r[1]) for r in rows] == sorted((r[2], r[1]) for r in rows)
            assert all(math.isclose(score, np.linalg.norm(own[query] - own[i]), abs_tol=1e-12) for _, i, score in rows)
            hits += len({i for _, i in expected} & {r[1] for r in rows})
            total += len(expected)
        assert hits >= 0.9 * total
    assert posting_lists.search(vectors.limit(0), vectors.limit(0), 10).count() == 0


def test_setting_the_ratio_takes_little_memory():
    rng = np.random.default_rng(3)
    sample = rng.normal(size=(10_000, 64))
    graph = posting_lists.CentroidGraph.build(sample[:1000] + 0.01)
    tracemalloc.start()
    ratio = posting_lists.calibrate(graph, sample, boundary=0.04, copies=2, k=10, recall=0.96)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ratio > 0 and peak < 100e6


def test_urls_follow_the_longest_rule_and_the_model(spark):
    # Made-up labelled URLs and rules.
    labelled = spark.createDataFrame([("http://cheap-pills.example/buy", 1), ("http://pills.example/cheap", 1), (None, 1),
                                      ("http://library.example/books", 0), ("http://books.example/library", 0)], "url string, blocked int")
    model = url_filter.train(labelled)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    expected = {
        "https://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.com/de/library": ("notexample.com", "/de/library", None, "allow"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, None),
        "http://my-cheap-pills.example?a://b/c": ("my-cheap-pills.example", "", None, "block"),
        "no scheme/net/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None), "://": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(expected)], "page_id long, url string, host string, features string")
    found = {row["page_id"]: row for row in url_filter.judge(pages, rules, model).collect()}
    for i, (host, path, rule, verdict) in enumerate(expected.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict or verdict is None and found[i]["verdict"] in ("allow", "block")
    assert url_filter.judge(pages.limit(0), rules, model).count() == 0
