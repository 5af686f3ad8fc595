"""Language, near-duplicates, repeated passages and language-model scores against brute force."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import jobs, language_id, lm_score, simhash, substring_dedup
from quarry.llm.components import components

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_held_out_languages_are_recognised(spark, small, odd_docs, no_docs):
    found = jobs.predict_languages(spark, small).join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id").where("held_out")
    right = found.where("lang_pred = lang").count()
    assert right >= 0.95 * found.count() > 0
    trees = language_id.train(odd_docs)
    answers = {row["doc_id"]: row for row in language_id.identify(odd_docs, trees).collect()}
    assert [answers[i]["lang_pred"] for i in range(4)] == ["und"] * 4
    assert all(row["lang_pred"] in ("en", "fr", "und") and 0 <= row["score"] <= 1 for row in answers.values())
    assert language_id.train(no_docs) is None
    assert {row["lang_pred"] for row in language_id.identify(odd_docs, None).collect()} == {"und"}
    assert language_id.identify(no_docs, trees).count() == 0
    assert language_id.keep_identified(odd_docs, trees).columns == odd_docs.columns


def test_texts_with_letters_are_kept_without_any_label(odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(None, unlabelled, "").collect()
    expected = [r["text"] for r in odd_docs.collect() if r["text"] and any(c.isalpha() for c in r["text"])]
    assert sorted(r["text"] for r in kept) == sorted(expected)


def test_code_lengths_are_those_of_a_probability():
    trees = language_id.build_trees([("en", int(g), n) for g, n in Counter(language_id._grams("the cat and the hat sat there").tolist()).items()], 1)
    size = int(trees.symbols[-1]) + 1
    shares = np.exp2(trees.lengths[0].reshape(-1, size) / -1024.0) * np.append(np.ones(size - 1), 257 - size)
    assert np.allclose(shares.sum(1), 1, atol=0.01)


def _fingerprint(text):
    words = [w.lower() if w.isascii() else "".join(c.lower() if c < "\x80" else c for c in w) for w in WORD.findall(text or "")]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_equal_brute_force(spark, small, odd_docs, no_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    for frame in (docs, odd_docs.where("doc_id is not null and length(text) < 10000 or text is null").select("doc_id", "text").dropDuplicates(["doc_id"])):
        rows = sorted((tuple(r) for r in frame.collect()), key=lambda r: (r[0] is None, r[0]))
        prints = [_fingerprint(text) for _, text in rows]
        roots = _components(prints, 4)
        expected = {row[0]: (f"{p:016x}", rows[root][0]) for row, p, root in zip(rows, prints, roots, strict=True)}
        found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(frame).collect()}
        assert found == expected
    kept = simhash.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(ids) == sorted({r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()})
    assert simhash.near_duplicates(no_docs).count() == 0 and simhash.keep_first(no_docs).count() == 0


def test_tiles_find_every_close_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, base ^ np.uint64(0b1011), base[:50] ^ np.uint64(1 << 40)]))
    found = {(int(a), int(b)) for i, j in simhash.near_pairs(prints, prints, 4, rows=7, columns=11) for a, b in zip(i, j, strict=True)}
    assert found == {(a, b) for a in range(len(prints)) for b in range(len(prints)) if (int(prints[a]) ^ int(prints[b])).bit_count() <= 4}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300), (300, 301)]
    random.Random(0).shuffle(links)
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 300: 300, 301: 300}


def _without_repeats(docs, window):
    first = {}
    words = {doc: WORD.findall(text or "") for doc, text in docs}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        out[doc] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(spark, small, odd_docs, no_docs):
    rng = random.Random(5)
    # Made up: few words, so windows repeat within and across documents, also overlapping.
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    few = spark.createDataFrame([(rng.randrange(10**9), text) for text in texts], "doc_id long, text string")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    for frame, window, suffixes in ((few, 6, 500), (docs, 50, 20_000), (odd, 50, 2_000_000)):
        rows = substring_dedup.remove_repeats(frame, window, suffixes).collect()
        expected = _without_repeats([(r["doc_id"], r["text"]) for r in frame.select("doc_id", "text").collect()], window)
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == expected
        assert any(r["n_removed"] for r in rows)
    assert substring_dedup.remove_repeats(odd_docs).count() == odd_docs.count()
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_texts_that_share_an_id_keep_their_own_words(spark):
    # Made up: a passage repeated late in one text, beside shorter and longer texts under the same id.
    passage, clean = (" ".join(f"{letter}{i}" for i in range(200)) for letter in "pc")
    for shared in (None, 7):
        texts = [(1, passage), (shared, f"{clean} {passage}"), (shared, "x " * 30), (shared, clean + " end"), (shared, clean)]
        rows = substring_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert sorted((r["text"], r["n_removed"]) for r in rows) == sorted(
            [(passage, 0), (clean, 200), ("x " * 30, 0), (clean + " end", 0), (clean, 0)])


def test_common_prefixes_are_lengthened_consistently():
    sequences = substring_dedup.WordSequences()
    one, two = (sequences.sums([*words.encode().split(), *b"a b c d e f g h i j k l".split()]) for words in ("x y z", "q"))
    common = {2: np.sort(sequences.runs(one, 2)[:6]), 4: np.sort(sequences.runs(one, 4)[3:5])}
    routes = [substring_dedup._route(sequences, sums, 12, common, 1000) for sums in (one, two)]
    assert routes[0][3:].tolist() == routes[1][1:].tolist()


def _check_scores(frame, **settings):
    """Scores from a table of what follows each word, with a mark before every text."""
    words = {r["doc_id"]: ["<start>", *(r["text"] or "").encode().split()] for r in frame.collect()}
    followers, total = {}, Counter()
    for own in words.values():
        total.update(own[1:])
        for before, word in itertools.pairwise(own):
            followers.setdefault(before, Counter())[word] += 1
    occurs = {**total, "<start>": sum(len(own) > 1 for own in words.values())}
    everything = total.total()
    rows = lm_score.score_documents(frame, **settings).collect()
    assert len(rows) == len(words)
    for row in rows:
        own = words[row["doc_id"]]
        expected = 0.0
        for before, word in itertools.pairwise(own):
            times = followers[before][word]
            expected += math.log(times / occurs[before] if times > 1 else 0.4 * total[word] / everything)
        assert row["n_words"] == len(own) - 1
        assert row["log_score"] is None if len(own) == 1 else math.isclose(row["log_score"], expected, rel_tol=1e-9)


def test_a_common_opening_scores_above_a_rare_one(spark):
    # Made up: nine texts open with one word and one with another, which is as frequent elsewhere.
    texts = [(i, f"the x{i} odd") for i in range(9)] + [(9, "odd x9 the")]
    found = {r["doc_id"]: r["log_score"] for r in lm_score.score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found[0] > found[9]


def test_language_model_scores_equal_brute_force(spark, small, odd_docs, no_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for frame in (docs, odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])):
        for size in (200_000, 100, 0):
            _check_scores(frame, vocabulary_size=size)
    assert lm_score.score_documents(no_docs).count() == 0
    assert lm_score.score_documents(docs, vocabulary_size=100).where("per_word < 0").count() == docs.count()


def test_rare_words_count_as_themselves_in_large_vocabularies(spark):
    # Made up: more different words than are numbered.
    text = " ".join(f"w{i}" for i in range(210_000))
    _check_scores(spark.createDataFrame([(1, text), (2, text[:100_000])], "doc_id long, text string"))
