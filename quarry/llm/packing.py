"""Cost-balanced packing of tokenised documents into training sequences.

A sequence's cost is estimated as a linear part (its tokens) plus a quadratic part (attention
inside each piece). Within a block of documents, taken in descending length, each goes to the
lowest-cost sequence with room for it; one that fits nowhere is cut. The sequences of a block have
exactly as much room as the block has tokens: full ones, then powers of two for the rest, so none
needs padding. A block never crosses a partition, so nothing is shuffled and any size packs alike.

A null text counts as empty; every document ends with the end id, so none is lost. Repeated rows
are packed as often as they occur, an empty table gives no sequences, and other columns are
ignored. Equal lengths keep the order of arrival.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.common import BoundedCache, arrow_map, slices

#: Sentence marks cut off the end of a word before it is looked up.
_MARKS = ".,!?;:"
#: Letters whose case and composition need no context.
_PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def byte_letters() -> dict[int, int]:
    """The byte-level alphabet: visible bytes stand for themselves, others for characters from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space and lower-cases.

    Words between spaces, tabs and newlines are tokenised once and remembered. Most consist of plain
    letters and perhaps sentence marks after them; the tokenizer splits there too and ignores case, so
    their letters are lower-cased, shared with other words and given straight to the merge model.
    """

    def __init__(self, tokenizer_file: bytes, cached_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_file.decode())
        self._merge = self._tokenizer.model.tokenize
        self._letters = byte_letters()
        self._words = BoundedCache(self._word, cached_words)

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if not _PLAIN.fullmatch(stem):
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        elif (lower := stem.lower()) != word:
            return self._words[lower] + (self._words[word[len(stem):]] if len(stem) < len(word) else b"")
        else:
            ids = [token.id for token in self._merge(word.encode().decode("latin-1").translate(self._letters))]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        self._words.trim()
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: bytes) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def room(tokens: int, capacity: int) -> list[int]:
    """Sequence sizes that sum to ``tokens``: full ones, then descending powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def assign(lengths: list[int], capacity: int, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill the sequences of one block."""
    room_left = np.array(room(sum(lengths), capacity))
    used, cost = np.zeros(len(room_left), np.int64), np.zeros(len(room_left))
    for document in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start, left = 0, lengths[document]
        while left:
            # The cheapest sequence with room for all that is left; only if there is none, the cheapest with any room.
            sequence = int(np.where(room_left >= left, cost, np.inf).argmin())
            if room_left[sequence] < left:
                sequence = int(np.where(room_left > 0, cost, np.inf).argmin())
            length = min(left, int(room_left[sequence]))
            yield document, start, length, sequence, int(used[sequence])
            room_left[sequence] -= length
            used[sequence] += length
            cost[sequence] += length + quadratic * length * length
            start, left = start + length, left - length


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   quadratic: float = 1 / 4096, block_tokens: int = 2_000_000,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``ids`` (packed little-endian unsigned 32-bit integers).

    ``quadratic`` weighs a piece's squared length against its length. ``block_tokens`` bounds the
    tokens that a task holds at once, beyond a single document.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    columns = docs.select(key, text)
    names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        tokenizer = _tokenizer(content.value)
        first = TaskContext.get().partitionId() << 40
        keys, ids, held, kind = [], [], 0, None

        def packed():
            nonlocal first
            lengths = [len(i) // 4 for i in ids]
            last = 0
            for some in _chunks(assign(lengths, capacity, quadratic), 20_000):
                document, start, length, sequence, offset = (np.array(x) for x in zip(*some, strict=True))
                last = max(last, int(sequence.max()) + 1)
                cut = [ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[d] for d in document], kind), *map(pa.array, (start, length)),
                     pa.array([lengths[d] for d in document], pa.int64()), pa.array(first + sequence),
                     pa.array(offset), pa.array(cut, pa.binary())], names)
            first += last

        for batch in slices(batches):
            kind = batch.column(0).type
            for one, content_text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys.append(one)
                ids.append(tokenizer.encode(content_text or "") + end)
                held += len(ids[-1]) // 4
            if held >= block_tokens:
                yield from packed()
                keys, ids, held = [], [], 0
        if ids:
            yield from packed()

    return arrow_map(columns, run, f"`{key}` {columns.schema[key].dataType.simpleString()}, start long, length long, "
                                   "doc_tokens long, sequence_id long, offset long, ids binary")


def _chunks(items: Iterator, size: int) -> Iterator[list]:
    chunk: list = []
    for item in items:
        chunk.append(item)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk
