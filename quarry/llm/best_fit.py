"""Best-fit packing of whole documents into as few training sequences as possible.

Documents stay whole; only one longer than a sequence is cut, into full pieces after a first one that
takes the rest. Each block of a partition is tokenised once, packed by best fit on descending lengths,
and stored. Dual feasible functions then give a number of sequences that no packing can go below. If
clearly more are in use, the documents of sequences with gaps, and of some full ones to fill those gaps,
are dealt over mixed groups and packed again; if that isn't enough, all documents are. A packing that
meets the bound is proven best.

Only lengths travel while packing. The driver sees counts per length, at most ``capacity`` of them.

A null text counts as empty; every document ends with the end id, so each has a piece. Repeated rows are
packed as often as they occur, an empty table gives no pieces, and other columns are ignored. Equal
lengths keep the order of arrival.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from quarry.llm.byte_bpe import SPLIT_PATTERN
from quarry.llm.common import arrow_map, slices, stored
from quarry.llm.packing import byte_letters
from quarry.session import ship_package


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's sequence and offset, and the tokens in each sequence.

    The longest item comes first, and each goes where it leaves the smallest gap.
    """
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # Bit r tells that a sequence has room for exactly r more tokens.
    used: list[int] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(used)
            used.append(0)
        sequences[item], offsets[item] = sequence, used[sequence]
        used[sequence] += length
        if room > length:
            with_room[room - length].append(sequence)
            rooms |= 1 << room - length
    return sequences, offsets, np.array(used, np.int64)


def fewest_sequences(counts: np.ndarray, steps: int = 24) -> int:
    """A number of sequences below which no packing of the items can go; ``counts[n]`` have length n.

    Dual feasible functions map lengths to weights that no full sequence can exceed 1 with, so the sum of
    the weights is a bound. Used are the length itself, its rounding down to parts of 1 / k, and each of
    them with items below some length left out and those that fit only beside such items counted as full.
    """
    capacity = len(counts) - 1
    size = np.arange(capacity + 1)
    best = 0
    for k in range(steps):
        # Weights as whole numbers of 1 / (k * capacity).
        parts = (k + 1) * size
        weight, full = (size, capacity) if k == 0 else (
            np.where(parts % capacity == 0, k * size, parts // capacity * capacity), k * capacity)
        sums = np.concatenate([[0], np.cumsum(counts * weight)])
        long = np.concatenate([[0], np.cumsum(counts[::-1])])
        for least in range(capacity // 2 + 1):
            total = sums[capacity - least + 1] - sums[least] + full * long[least]
            best = max(best, -(-total // full))
    return int(best)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: bytes):
    import tiktoken

    model = json.loads(tokenizer_file)
    special = {token["content"] for token in model["added_tokens"]}
    byte_of = {chr(byte_letters().get(b, b)): b for b in range(256)}
    ranks = {bytes(map(byte_of.__getitem__, piece)): rank
             for piece, rank in model["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces."""
    start, end = 0, length % capacity or min(length, capacity)
    while start < length:
        yield start, end - start
        start, end = end, end + capacity


def _tokenised(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, block_tokens: int, key: str, text: str) -> DataFrame:
    """All pieces with their ids, packed within blocks of each partition."""
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    columns = docs.select(key, text)
    names = [key, "piece", "start", "ids", "row", "length", "sequence_id", "offset", "used"]

    def run(batches):
        encoder = _encoder(content.value)
        rows = sequences = TaskContext.get().partitionId() << 36
        keys, ids, held, kind = [], [], 0, None

        def packed():
            nonlocal rows, sequences
            pieces = [(d, number, start, length) for d, own in enumerate(ids)
                      for number, (start, length) in enumerate(_cut(len(own), capacity))]
            document, number, start, length = np.array(pieces, np.int64).T
            sequence, offset, used = best_fit(length, capacity)
            for i in range(0, len(pieces), 10_000):
                at = slice(i, i + 10_000)
                cut = [ids[d][s:s + n].tobytes() for d, _, s, n in pieces[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[d] for d in document[at]], kind), pa.array(number[at].astype(np.int32)), pa.array(start[at]),
                     pa.array(cut, pa.binary()), pa.array(np.arange(rows + i, rows + i + len(cut))), pa.array(length[at]),
                     pa.array(sequences + sequence[at]), pa.array(offset[at]), pa.array(used[sequence[at]])], names)
            rows += len(pieces)
            sequences += len(used)

        for batch in slices(batches):
            kind = batch.column(0).type
            for one, content_text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = encoder.encode_ordinary(content_text or "")
                own.append(end_id)
                keys.append(one)
                ids.append(np.array(own, "<u4"))
                held += len(own)
            if held >= block_tokens:
                yield from packed()
                keys, ids, held = [], [], 0
        if ids:
            yield from packed()

    return arrow_map(columns, run, f"`{key}` {columns.schema[key].dataType.simpleString()}, "
                                   "piece int, start long, ids binary, row long, length long, sequence_id long, offset long, used long")


def _counts(places: DataFrame, capacity: int) -> tuple[np.ndarray, int]:
    """Pieces by length, and the number of sequences."""
    counts, sequences = np.zeros(capacity + 1, np.int64), 0
    for row in places.groupBy("length").agg(F.count("*").alias("n"), F.count_if(F.col("offset") == 0).alias("first")).collect():
        counts[row["length"]] = row["n"]
        sequences += row["first"]
    return counts, sequences


def _dealt_anew(places: DataFrame, groups: int, capacity: int) -> DataFrame:
    """The pieces packed again in groups that mix those of all partitions."""

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset, _ = best_fit(table.column("length").to_numpy(), capacity)
        start = 1 << 62 | table.column("group")[0].as_py() << 36
        return pa.table({"row": table.column("row"), "length": table.column("length"), "sequence_id": start + sequence, "offset": offset})

    ship_package(places.sparkSession)
    dealt = places.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(pack, "row long, length long, sequence_id long, offset long")


def pack_whole(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, block_tokens: int = 4_000_000,
               group_tokens: int = 200_000_000, spare: float = 1 / 5000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset`` and ``ids``
    (packed little-endian unsigned 32-bit integers).

    ``block_tokens`` bounds the tokens a task holds at once beyond one document, ``group_tokens`` about how
    many tokens' lengths are packed together when documents are exchanged. Documents are exchanged while
    more than a share of ``spare`` of the sequences lies above the bound.
    """
    first = stored(_tokenised(docs, tokenizer_path, capacity, end_id, block_tokens, key, text))
    counts, local = _counts(first, capacity)
    sequences = local
    bound = fewest_sequences(counts)
    columns = [key, "piece", "start", "length", "sequence_id", "offset", "ids"]
    packed = first.select(columns)
    for full_too in (0.25, 1.0):
        if sequences - bound <= spare * sequences:
            break
        filler = F.pmod(F.xxhash64("sequence_id"), F.lit(1000)) < 1000 * full_too
        dealt = (F.col("length") < capacity) & ((F.col("used") < capacity) | filler)
        pool = first.where(dealt)
        lengths, before = _counts(pool, capacity)
        groups = max(1, math.ceil(int(lengths @ np.arange(capacity + 1)) / group_tokens))
        new = stored(_dealt_anew(pool, groups, capacity))
        total = local - before + _counts(new, capacity)[1]
        if total < sequences:
            sequences = total
            moved = pool.drop("length", "sequence_id", "offset").join(new, "row")
            packed = first.where(~dealt).select(columns).union(moved.select(columns))
    return packed
