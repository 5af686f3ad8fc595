"""Collocations against counting every phrase."""

import random
import re
from collections import Counter

from quarry.llm import collocations


def _phrases(rows, top, least):
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, *own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    dropped, found = set(), {}
    for phrase, a in counts.items():
        if len(phrase) == 4 and a >= least:
            dropped |= {p for p in (phrase[:3], phrase[:1] + phrase[2:]) if 100 * a >= 50 * counts[p]}
    for phrase, a in counts.items():
        if len(phrase) > 2 and a >= least and phrase not in dropped:
            cuts = [(counts[phrase[:k]], counts[phrase[:1] + phrase[k:]]) for k in range(2, len(phrase))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(phrase[0], []).append((-score, -a, " ".join(phrase[1:]).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, words[lang], -score) for lang, own in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1))


def _check(frame, top, least=10, **settings):
    expected = _phrases([(r["lang"], r["text"]) for r in frame.collect()], top, least)
    assert sorted(map(tuple, collocations.mine(frame, top, least, **settings).collect())) == expected
    return expected


def test_phrases_equal_brute_force(spark, small, odd_docs, no_docs):
    _check(spark.read.parquet(f"{small}/documents.parquet"), 2000)
    assert any(row[2] == "same same same" for row in _check(odd_docs, 50, 2))
    assert collocations.mine(no_docs).count() == 0


def test_a_front_that_is_too_short_is_widened(spark):
    # Made up: few words, so many scores tie, and fixed expressions of two and three words.
    rng = random.Random(2)
    parts = ["New York", "new york city", "ad hoc", "a", "b", "c", "d", "Été", "x\ty", "end.", "stop,now", "\xa0wide"]
    texts = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(parts, k=rng.randrange(60))), "z") for _ in range(300)]
    frame = spark.createDataFrame(texts, "lang string, text string, phrase string").repartition(5)
    for top, front in ((30, 1), (10, 3), (500, 40)):
        assert _check(frame, top, front=front, block_words=500)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 9_999_999_999, 10_000_000_019, 99_999_999_977
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations._score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (left * right)
