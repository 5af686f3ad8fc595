"""Collocations: phrases of two or three words that occur far more often than their parts suggest.

A phrase's score is its squared count over the product of its two parts' counts, for the cut that gives
the lowest value. Phrases grow from their first words. A longer phrase is never more frequent than the
pair it starts with, so that pair's count over its first word's count bounds the score of whatever grows
from it. In each language the pairs with the best bounds are grown first, in one pass for a whole front
of them. The front ends at the score of a certain pair; once enough phrases at or above that score have
survived, ties included, none beyond the front can come before them. Otherwise the front is widened.

A phrase is dropped if a longer one that contains it is at least half as frequent. So pairs at or above
the front's score are grown to the left as well.

Texts are cut at sentence marks and line ends and coded once; every count is then taken from the codes.
Tables of flags, of a fixed size, tell tasks which words and pairs may matter. A wrong hit there only
counts a phrase needlessly. Words and phrases are told apart by 64-bit hashes.

Letters A to Z are lower-cased. A null text has no words, a null language counts as ``und``. Repeated
rows count as often as they occur, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.common import arrow_map, from_planes, slices, stored, to_planes
from quarry.session import ship_package

#: Sentence marks and line ends become a byte that no text holds.
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Slots in a table of flags, a power of two, and in each part of it that one task fills.
_SLOTS, _PART = 1 << 24, 1 << 16
#: What a pair's flags tell: frequent at all, to be grown to the right, to be grown on both sides.
_FREQUENT, _GROWN, _TOP = 1, 2, 4


def _coded(docs: DataFrame, lang: str, text: str, block_words: int) -> DataFrame:
    """Blocks of texts of one language: its different ``words`` and, for each place, the word's number from 1 or 0 for a break."""

    def run(batches):
        blocks, held = {}, 0

        def flush():
            for name, (numbers, codes) in blocks.items():
                words = b"\n".join(list(numbers)[1:])
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([words]), pa.array([to_planes(np.concatenate(codes))])],
                                                 ["lang", "words", "codes"])

        for batch in slices(batches):
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = content.encode().translate(_PLAIN).replace(_BREAK, b" \xff ").split()
                if name not in blocks:
                    blocks[name] = defaultdict(count(1).__next__, {_BREAK: 0}), []
                numbers, codes = blocks[name]
                codes.append(np.fromiter(map(numbers.__getitem__, [*words, _BREAK]), np.uint32, len(words) + 1))
                held += len(words)
            if held >= block_words:
                yield from flush()
                blocks, held = {}, 0
        yield from flush()

    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return arrow_map(texts, run, "lang string, words binary, codes binary")


def _blocks(batches):
    """(language, words, their hashes, codes) of each block; the first hash stands for a break."""
    for batch in batches:
        for lang, words, codes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            words = words.split(b"\n") if words else []
            start = xxhash.xxh3_64_intdigest(lang.encode())
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, start) for word in words), np.uint64, len(words))
            yield lang, words, np.append(np.uint64(0), hashes), from_planes(codes, np.uint32)


def _count_words(coded: DataFrame) -> DataFrame:
    """``lang``, ``text``, ``word`` (its hash) and ``n`` of all words."""

    def run(batches):
        for lang, words, hashes, codes in _blocks(batches):
            times = np.bincount(codes, minlength=len(hashes))[1:]
            for i in range(0, len(words), 100_000):
                some = pa.array(words[i:i + 100_000], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some)), some, pa.array(hashes[i + 1:i + 1 + len(some)].view(np.int64)),
                                                  pa.array(times[i:i + len(some)])], ["lang", "text", "word", "n"])

    return arrow_map(coded, run, "lang string, text string, word long, n long").groupBy("lang", "text", "word").agg(F.sum("n").alias("n"))


def _joined(*words: np.ndarray) -> np.ndarray:
    """One hash for each phrase from those of its words."""
    out = words[0]
    for word in words[1:]:
        out = (out ^ out >> np.uint64(29)) * _MIX + word
    return out ^ out >> np.uint64(32)


def _flags(keys: DataFrame) -> np.ndarray:
    """A table with the flags of all keys (``key``, ``flag``) in their slots, looked up with :func:`_look_up`."""

    def fill(table: pa.Table) -> pa.Table:
        part = np.zeros(_PART, np.uint8)
        np.bitwise_or.at(part, table.column("slot").to_numpy() % _PART, table.column("flag").to_numpy().astype(np.uint8))
        return pa.table({"part": [table.column("part")[0].as_py()], "flags": [part.tobytes()]})

    ship_package(keys.sparkSession)
    slot = F.shiftrightunsigned("key", 64 - _SLOTS.bit_length() + 1)
    placed = keys.select(slot.alias("slot"), F.col("flag").cast("int").alias("flag")).withColumn("part", F.expr(f"slot div {_PART}"))
    flags = np.zeros((_SLOTS // _PART, _PART), np.uint8)
    for row in placed.distinct().groupBy("part").applyInArrow(fill, "part long, flags binary").toLocalIterator():
        flags[row["part"]] = np.frombuffer(row["flags"], np.uint8)
    return flags.ravel()


def _look_up(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return flags[keys >> np.uint64(64 - _SLOTS.bit_length() + 1)]


def _count_phrases(coded: DataFrame, size: int, flags: np.ndarray, least: int, parts: int) -> DataFrame:
    """``key``, the words' hashes ``w1``, ``w2``, ... and the count ``a`` of phrases that occur ``least`` times or more.

    ``flags`` are those of words for pairs, and those of pairs for longer phrases.
    """
    names = [f"w{i + 1}" for i in range(size)]
    shared = coded.sparkSession.sparkContext.broadcast(flags)

    def may_matter(words: list[np.ndarray]) -> np.ndarray:
        if size == 2:
            return (_look_up(shared.value, words[0]) & _look_up(shared.value, words[1])) > 0
        left, right = (_look_up(shared.value, _joined(*words[i:i + 2])) for i in (0, 1))
        return (left > 0) & (right > 0) & ((left & _GROWN | right & _TOP) > 0)

    def explode(batches):
        for _, _, hashes, codes in _blocks(batches):
            starts = max(0, len(codes) - size + 1)
            whole = np.ones(starts, bool)
            for i in range(size):
                whole &= codes[i:i + starts] > 0
            at = np.flatnonzero(whole)
            words = [hashes[codes[at + i]] for i in range(size)]
            chosen = may_matter(words)
            words = [w[chosen] for w in words]
            key, first, times = np.unique(_joined(*words), return_index=True, return_counts=True)
            part = (key % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = np.flatnonzero(np.diff(part[order], append=-1)) + 1
            for begin, end in zip([0, *ends[:-1]], ends, strict=False):
                some = order[begin:end]
                values = [to_planes(w[first[some]]) for w in words] + [to_planes(times[some].astype(np.uint32))]
                yield pa.RecordBatch.from_arrays([pa.array([part[some[0]]]), *(pa.array([v]) for v in values)], ["part", *names, "n"])

    def add_up(table: pa.Table) -> pa.Table:
        words = [np.concatenate([from_planes(v, np.uint64) for v in table.column(name).to_pylist()]) for name in names]
        times = np.concatenate([from_planes(v, np.uint32) for v in table.column("n").to_pylist()])
        key, first, at = np.unique(_joined(*words), return_index=True, return_inverse=True)
        total = np.bincount(at, times).astype(np.int64)
        often = total >= least
        return pa.table({"key": key[often].view(np.int64), **{n: w[first[often]].view(np.int64) for n, w in zip(names, words, strict=True)},
                         "a": total[often]})

    partial = arrow_map(coded, explode, "part int, " + ", ".join(f"{n} binary" for n in [*names, "n"]))
    return partial.groupBy("part").applyInArrow(add_up, "key long, " + ", ".join(f"{n} long" for n in [*names, "a"]))


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of the squared count over the parts' counts, rounded down, in exact arithmetic."""
    whole = "cast({} as decimal(15, 0))".format
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({whole(a)} * {whole(a)})) div ({whole(left)} * {whole(right)})")


def mine(docs: DataFrame, top: int = 2000, least: int = 10, cover_percent: int = 50, front: int | None = None,
         block_words: int = 2_000_000, lang: str = "lang", text: str = "text") -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, its count ``a``, those of the two parts
    ``l`` and ``r``, the number ``n`` of all words and ``score`` in millionths.

    Ties go to the more frequent phrase, then to the first in byte order. ``front`` is the number of pairs
    whose score the first front reaches down to; it changes the work, not the result.
    """
    coded = stored(_coded(docs, lang, text, block_words))
    words = stored(_count_words(coded))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    everything = words.agg(F.sum("n")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(everything / 4_000_000))
    frequent = words.where(F.col("n") >= least)
    pairs = _count_phrases(coded, 2, _flags(frequent.select(F.col("word").alias("key"), F.lit(_FREQUENT).alias("flag"))), least, parts)
    first = frequent.select("lang", F.col("text").alias("first"), F.col("word").alias("w1"), F.col("n").alias("l"))
    second = frequent.select(F.col("text").alias("second"), F.col("word").alias("w2"), F.col("n").alias("r"))
    pairs = stored(pairs.join(first, "w1").join(second, "w2").withColumn("score", _score("a", "l", "r"))
                   .withColumn("bound", F.expr("1000000 * a div l")))

    front = front or 4 * top
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    while True:
        ranked = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= front)
        limits = stored(ranked.groupBy("lang").agg(F.when(F.count("*") == front, F.min("score")).otherwise(0).alias("least_score")))
        bounded = pairs.join(limits, "lang")
        flag = (F.lit(_FREQUENT) + F.when(F.col("bound") >= F.col("least_score"), _GROWN).otherwise(0)
                + F.when(F.col("score") >= F.col("least_score"), _TOP).otherwise(0))
        triples = _count_phrases(coded, 3, _flags(bounded.select("key", flag.alias("flag"))), least, parts)
        start = pairs.select("w1", "w2", "lang", "first", "second", F.col("l").alias("n1"), F.col("a").alias("n12"))
        end = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("second").alias("third"), F.col("r").alias("n3"), F.col("a").alias("n23"))
        triples = stored(triples.join(start, ["w1", "w2"]).join(end, ["w2", "w3"])
                         .withColumn("score1", _score("a", "n1", "n23")).withColumn("score2", _score("a", "n12", "n3")))
        longer = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
        kept = bounded.where("score >= least_score").join(longer, ["w1", "w2"], "left").where(
            F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))
        early = F.col("score1") <= F.col("score2")
        found = kept.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", "score").union(
            triples.join(limits, "lang").where("least(score1, score2) >= least_score").select(
                "lang", F.concat_ws(" ", "first", "second", "third"), "a", F.when(early, F.col("n1")).otherwise(F.col("n12")),
                F.when(early, F.col("n23")).otherwise(F.col("n3")), F.least("score1", "score2")))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        enough = found.where(F.col("rank") == top).select("lang")
        if limits.where("least_score > 0").join(enough, "lang", "left_anti").isEmpty():
            return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        front *= 8
