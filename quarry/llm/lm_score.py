"""Language-model scores of documents from a stupid-backoff bigram model counted on the documents themselves.

Every word counts as itself. The most frequent ones are numbered, and each task holds their counts;
this only saves traffic and never changes a score. Each document's distinct word pairs are dealt out
with their multiplicity: a pair of numbered words by the pair's hash, any other by the hash of its rarer
words, so that each such word's group has all its pairs and hence its count. A pair of two rare words goes
to both groups: the second word's scores it if it backs off, otherwise the first word's. Each document's
part of the sum goes back to its own group, where it is added up.
A pair that the texts hold at least ``least_count`` times scores its count over that of its first word
(for the word that opens a text, over the number of texts);
any other backs off to a fixed part of its second word's share of all words.

A null text, or one without words, has no score. Rows that share an id are scored as one document; a
document without an id is scored under the null id. An empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.common import BoundedCache, WordSequences, arrow_map, from_planes, slices, to_planes
from quarry.session import ship_package

_NO_ID = -(2**63)
_START = 1
#: Set in the code of a word without a number; the other bits are its hash.
_RARE = np.uint64(1 << 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n``, its number of occurrences in all texts; ``_START`` stands before each text's first word."""

    def run(batches):
        sequences = WordSequences()
        for batch in slices(batches, 4096):
            found = [sequences.runs(sequences.sums(t.encode().split()), 1) for t in batch.column(1).to_pylist() if t]
            found = [words for words in found if len(words)]
            if found:
                starts = np.full(len(found), _START, np.uint64)
                word, n = np.unique(np.concatenate([starts, *found]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return arrow_map(texts, run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Hashes and counts of the most frequent words, at most ``size``, the number of all words and that of texts with words."""
    from quarry.session import cut_lineage

    every = cut_lineage(count_words(texts))
    started = every.where(F.col("word") == _START).first()
    counts = every.where(F.col("word") != _START)
    kinds = sorted((tuple(row) for row in counts.groupBy("n").count().collect()), reverse=True)
    least, known = math.inf, 0
    for n, words in kinds:
        known += words
        if known > size:
            break
        least = n
    rows = counts.where(F.col("n") >= float(least)).toPandas()
    return rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), sum(n * words for n, words in kinds), started["n"] if started else 0


def score_documents(docs: DataFrame, vocabulary_size: int = 200_000, backoff: float = 0.4, least_count: int = 2,
                    group_pairs: int = 4_000_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``log_score`` (natural logarithm, summed over the words) and ``per_word``.

    ``vocabulary_size`` bounds the numbered words, ``group_pairs`` about how many pairs a group has.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text).alias("text"))
    words, counts, total, started = vocabulary(texts, vocabulary_size)
    start = len(words)
    # The counts by number; the last is for the start of a text.
    share = spark.sparkContext.broadcast((words, np.append(counts, max(1, started))))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(tasks, math.ceil(total / group_pairs))

    def explode(batches):
        import xxhash

        number = dict(zip(share.value[0].view(np.uint64).tolist(), range(start), strict=True))

        def code(word: bytes) -> int:
            hashed = xxhash.xxh3_64_intdigest(word)
            return number.get(hashed, hashed | 1 << 63)

        codes = BoundedCache(code, 400_000)
        docs, firsts, seconds, times, held = [], [], [], [], 0

        def flush():
            doc = np.repeat(np.array(docs, np.int64), [len(n) for n in times])
            first, second, n = np.concatenate(firsts), np.concatenate(seconds), np.concatenate(times).astype(np.uint32)
            leads, follows = first >= _RARE, second >= _RARE
            plain = ~(leads | follows)
            pair = first[plain] * np.uint64(start + 1) + second[plain]
            yield _packed(_part(pair, parts), doc[plain], pair, n[plain])
            # In a rare word's group the highest bit tells that the word comes first.
            word = np.concatenate([first[leads], second[follows] ^ _RARE])
            yield _packed(-1 - _part(word | _RARE, parts), np.concatenate([doc[leads], doc[follows]]), word,
                          np.concatenate([n[leads], n[follows]]), np.concatenate([second[leads], first[follows]]))

        for batch in slices(batches):
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = (content or "").encode().split()
                if tokens:
                    codes.trim()
                    second = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
                    first = np.append(np.uint64(start), second[:-1])
                    _, at, n = np.unique(first * _MIX + second, return_index=True, return_counts=True)
                    docs.append(doc)
                    firsts.append(first[at])
                    seconds.append(second[at])
                    times.append(n)
                    held += len(n)
            if held >= 1_000_000:
                yield from flush()
                docs, firsts, seconds, times, held = [], [], [], [], 0
        if held:
            yield from flush()

    def look_up(table: pa.Table) -> pa.Table:
        doc, value, n, other = _unpacked(table)
        of = share.value[1]
        if table.column("part")[0].as_py() >= 0:
            _, at = np.unique(value, return_inverse=True)
            seen = np.bincount(at, n)[at]
            first, second = (x.astype(np.int64) for x in np.divmod(value, np.uint64(start + 1)))
            before, after = of[first], of[second]
        else:
            _, at = np.unique(value * _MIX + other, return_inverse=True)
            seen = np.bincount(at, n)[at]
            leads = value >= _RARE
            _, at = np.unique(value | _RARE, return_inverse=True)
            own = np.bincount(at, np.where(leads, 0, n))[at]
            numbered = other < _RARE
            others = of[np.where(numbered, other, 0).astype(np.int64)]
            before, after = np.where(leads, own, others), np.where(leads, others, own)
            here = numbered | (leads == (seen >= least_count))
            doc, n, seen, before, after = doc[here], n[here], seen[here], before[here], after[here]
        score = np.where(seen >= least_count, seen / np.maximum(before, seen), backoff * after / total)
        docs, at = np.unique(doc, return_inverse=True)
        log = np.bincount(at, n * np.log(score)).astype(np.float64)
        return pa.Table.from_batches([_packed(_part(docs.view(np.uint64), parts), docs, log.view(np.uint64), np.bincount(at, n).astype(np.uint32))])

    def add_up(table: pa.Table) -> pa.Table:
        doc, log, n, _ = _unpacked(table)
        docs, at = np.unique(doc, return_inverse=True)
        return pa.table({"doc": docs, "n_words": np.bincount(at, n).astype(np.int64), "log_score": np.bincount(at, log.view(np.float64))})

    exploded = arrow_map(texts, explode, _PACKED)
    found = exploded.groupBy("part").applyInArrow(look_up, _PACKED)
    sums = found.groupBy("part").applyInArrow(add_up, "doc long, n_words long, log_score double")
    every = texts.select("doc").distinct().join(sums, "doc", "left")
    return every.select(F.when(F.col("doc") != _NO_ID, F.col("doc")).alias(key), F.coalesce("n_words", F.lit(0).cast("long")).alias("n_words"),
                        "log_score", (F.col("log_score") / F.col("n_words")).alias("per_word"))


_PACKED = "part int, docs binary, lengths binary, `values` binary, times binary, others binary"


def _part(value: np.ndarray, parts: int) -> np.ndarray:
    return ((value * _MIX >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)


def _packed(part: np.ndarray, doc: np.ndarray, value: np.ndarray, times: np.ndarray, other: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per part with the documents, values and multiplicities that belong there."""
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.append(True, part[order][1:] != part[order][:-1])) if len(order) else []
    rows = []
    for chosen in np.split(order, starts[1:]) if len(order) else []:
        own = doc[chosen]
        change = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        lengths = np.diff(np.append(change, len(own))).astype(np.uint32)
        rows.append((int(part[chosen[0]]), to_planes(own[change]), to_planes(lengths), to_planes(value[chosen]), to_planes(times[chosen]),
                     b"" if other is None else to_planes(other[chosen])))
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int32(), *[pa.binary()] * 5], strict=True)],
                                      ["part", "docs", "lengths", "values", "times", "others"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    docs, lengths, values, times, others = (table.column(name).to_pylist() for name in ("docs", "lengths", "values", "times", "others"))
    doc = [np.repeat(from_planes(d, np.int64), from_planes(n, np.uint32)) for d, n in zip(docs, lengths, strict=True)]
    return (np.concatenate(doc), np.concatenate([from_planes(v, np.uint64) for v in values]),
            np.concatenate([from_planes(t, np.uint32) for t in times]), np.concatenate([from_planes(o, np.uint64) for o in others]))
