"""Language identification by prediction by partial matching (PPM) on bytes.

One context tree per language holds how often each byte followed each context of up to three bytes.
A byte seen after its longest known context is coded with its share there; an unseen one pays the
escape probability and is coded from the next shorter context, excluding the bytes that the longer
one offered. After training the counts are frozen, so each text has an exact code length under every
language, and the shortest wins.

A null text, or one without a letter, is ``und`` with score 0. Equal code lengths go to the first
language in alphabetical order. Repeated rows get equal answers; an empty table gives an empty
result; without any labelled text every answer is ``und``. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from quarry.llm.common import arrow_map, slices

UNDETERMINED = "und"
#: Code lengths are whole multiples of this part of a bit, so their sums are exact.
_UNITS = 1024
#: What stands before a text's first byte.
_START = b"   "
_LETTER = regex.compile(r"\p{L}")


def _grams(text: str) -> np.ndarray:
    """Every byte of a text with the three before it, as one number."""
    data = np.frombuffer(_START + text.encode(), np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def count_grams(labelled: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n``: how often each four-byte run occurs, summed per batch before the shuffle."""

    def run(batches):
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(_grams(text))
            for lang, grams in by_lang.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()),
                                                  pa.array(gram.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = arrow_map(labelled.select("lang", "text"), run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class ContextTrees:
    """Frozen code lengths: for each known context and next byte, one per language."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; bytes never seen share the last symbol
    contexts: np.ndarray  # three symbols -> row of the longest context known to any language
    lengths: np.ndarray  # language x (row, symbol) -> code length

    def code_lengths(self, text: str, at_once: int = 1 << 18) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        data = np.frombuffer(_START + text.encode(), np.uint8)
        size, total = int(self.symbols[-1]) + 1, np.zeros(len(self.languages), np.int64)
        for start in range(0, len(data) - 3, at_once):
            s = self.symbols[data[start:start + at_once + 3]]
            row = self.contexts[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            cell = row * size + s[3:]
            total += [int(lengths[cell].sum(dtype=np.int64)) for lengths in self.lengths]
        return total / _UNITS


def build_trees(counts: list[tuple[str, int, int]], least_context: int = 4) -> ContextTrees:
    """Trees from (language, gram, count). Three-byte contexts seen less than ``least_context`` times are left out."""
    languages = sorted({lang for lang, _, _ in counts})
    number = {lang: i for i, lang in enumerate(languages)}
    lang = np.array([number[row[0]] for row in counts], np.int64)
    gram = np.array([row[1] for row in counts], np.int64)
    n = np.array([row[2] for row in counts], np.float64)
    seen = np.unique(gram & 255)
    size = len(seen) + 1
    symbols = np.full(257, size - 1, np.int32)
    symbols[seen] = np.arange(size - 1)
    symbols[256] = size - 1
    next_symbol = symbols[gram & 255]
    before = [symbols[gram >> 8 * back & 255].astype(np.int64) for back in (1, 2, 3)]

    def follow(shorter: np.ndarray, context: np.ndarray, rows: int, parents: np.ndarray) -> np.ndarray:
        """Probabilities after each context, from its counts and the next shorter context's."""
        out = np.empty((len(languages), rows, size))
        for i in range(len(languages)):
            own = lang == i
            table = np.bincount(context[own] * size + next_symbol[own], n[own], rows * size).reshape(rows, size)
            below, total, kinds = shorter[i][parents], table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
            # The last symbol stands for several bytes, each with the probability given there.
            weight = np.append(np.ones(size - 1), 257 - size)
            left = np.where(table > 0, 0, below * weight).sum(1, keepdims=True)
            escaped = np.divide(kinds * below, (total + kinds) * left, out=below.copy(), where=(total > 0) & (left > 0))
            out[i] = np.where(table > 0, table / np.maximum(total + kinds, 1), escaped)
        return out

    none = np.zeros(len(gram), np.int64)
    order0 = follow(np.full((len(languages), 1, size), 1 / 256), none, 1, none[:1])
    order1 = follow(order0, before[0], size, np.zeros(size, np.int64))
    pair = before[1] * size + before[0]
    pairs = np.arange(size * size)
    order2 = follow(order1, pair, size * size, pairs % size)
    triple = before[2] * size * size + pair
    kept, at = np.unique(triple, return_inverse=True)
    frequent = np.bincount(at, n) >= least_context
    kept = kept[frequent]
    own = np.flatnonzero(frequent[at])
    contexts = np.tile(pairs, size).astype(np.int32)
    contexts[kept] = size * size + np.arange(len(kept))
    lang, n, next_symbol = lang[own], n[own], next_symbol[own]
    order3 = follow(order2, contexts[triple[own]].astype(np.int64) - size * size, len(kept), kept % (size * size))
    every = np.concatenate([order2, order3], axis=1).reshape(len(languages), -1)
    lengths = np.minimum(np.rint(-np.log2(every) * _UNITS), 65535).astype(np.uint16)
    return ContextTrees(languages, symbols[:257], contexts, lengths)


def train(labelled: DataFrame, documents_per_language: int = 1000, key: str = "doc_id") -> ContextTrees | None:
    """Trees from about ``documents_per_language`` whole texts of each ``lang``, chosen by a hash of the key.

    The sample bounds the model and the time to train it, however many labelled texts there are.
    """
    labelled = labelled.where("lang is not null and text is not null").select(key, "lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, count in sizes.items() for x in (lang, documents_per_language / count)])
    sample = labelled.where(F.xxhash64(key) / F.lit(2.0**64) + 0.5 < share[F.col("lang")])
    counts = [tuple(row) for row in count_grams(sample).collect()]
    return build_trees(counts) if counts else None


class _Guesser:
    """A text's language and score under trees that were broadcast."""

    def __init__(self, shared):
        self._shared = shared

    def __call__(self, text: str | None) -> tuple[str, float]:
        trees = self._shared.value
        if not text or trees is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        bits = trees.code_lengths(text)
        return trees.languages[int(bits.argmin())], float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())


def identify(docs: DataFrame, trees: ContextTrees | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score``: the winner's share of the probability of the whole text."""
    columns = docs.select(key, text)
    answers = _Guesser(docs.sparkSession.sparkContext.broadcast(trees))

    def run(batches):
        for batch in slices(batches):
            found = [answers(content) for content in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [key, "lang_pred", "score"])

    return arrow_map(columns, run, f"`{key}` {columns.schema[key].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose text has a language: rejects those that are null or hold no letter.

    Without trees no language can be named, but the same documents are kept.
    """
    answers = _Guesser(docs.sparkSession.sparkContext.broadcast(trees))
    at, untrained = docs.columns.index(text), trees is None

    def has_language(content: str | None) -> bool:
        return bool(content and _LETTER.search(content)) if untrained else answers(content)[1] > 0

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array([has_language(content) for content in batch.column(at).to_pylist()], pa.bool_()))

    return arrow_map(docs, run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))
