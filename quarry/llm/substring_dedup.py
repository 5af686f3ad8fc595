"""Removal of long passages that an earlier document already has, by hashes of word windows.

Every run of ``window`` words is hashed; no suffix tree is built, as only equality at that one depth
matters. Windows are dealt into groups by a prefix of their words, and common prefixes are lengthened
until their windows spread over several groups. In a group the hashes are sorted, which brings equal
windows together; the smallest document keeps each and the others are reported. Words aren't compared
again, so two windows with one hash count as equal.

A word is a maximal run without ASCII white space. It is removed if a window over it also starts in a
document with a smaller id. Windows are judged on the input. A null text has no words. Documents
without an id count as later than all others. Rows that share an id, or have none, remove nothing from
each other, whether their texts are equal or not. An empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.common import WordSequences, arrow_map, from_planes, slices, to_planes
from quarry.session import ship_package

#: Stands for a missing id, after all others.
_LAST = 2**63 - 1
#: Bytes of a window's hash that travel; the group it travels to narrows it further.
_HASH_BYTES = 7
_PACKED = "part int, docs binary, salts binary, counts binary, hashes binary"


def prefix_lengths(window: int) -> tuple[int, int, int]:
    """Lengths that a prefix may have, in words."""
    return max(1, window // 6), max(1, window // 3), max(1, 2 * window // 3)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted and not empty."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _route(sequences: WordSequences, sums: np.ndarray, window: int, common: dict[int, np.ndarray], parts: int) -> np.ndarray:
    """The group of each suffix of at least ``window`` words, from its shortest prefix that isn't common."""
    lengths, count = prefix_lengths(window), len(sums) - window
    prefix = sequences.runs(sums, lengths[0], count)
    for shorter, longer in zip(lengths, lengths[1:], strict=False):
        if not len(common.get(shorter, ())):
            break
        again = np.flatnonzero(_among(sequences.runs(sums, shorter, count), common[shorter]))
        prefix[again] = sequences.runs(sums, longer, count)[again]
    return ((prefix >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)


def plan_groups(docs: DataFrame, window: int, suffixes: int, sample: int = 2000) -> tuple[int, dict[int, np.ndarray]]:
    """The number of groups of about ``suffixes`` suffixes, and for each prefix length the sorted
    prefixes that would fill a good part of a group.

    Judged on about ``sample`` whole texts; this only balances the groups and never changes a result.
    """
    lengths = prefix_lengths(window)[:-1]
    share = min(1, sample / max(1, docs.count()))

    def run(batches):
        sequences = WordSequences()
        for batch in slices(batches):
            found: dict[int, list[np.ndarray]] = {length: [] for length in lengths}
            total = 0
            for text in batch.column(2).to_pylist():
                sums = sequences.sums((text or "").encode().split())
                count = max(0, len(sums) - window)
                total += count
                for length, kept in found.items():
                    kept.append(np.unique(sequences.runs(sums, length, count)))
            yield pa.RecordBatch.from_pydict({"length": [0], "prefix": [0], "n": [total]})
            for length, kept in found.items():
                prefix, n = np.unique(np.concatenate(kept), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), length)), pa.array(prefix.view(np.int64)),
                                                  pa.array(n)], ["length", "prefix", "n"])

    chosen = docs.where(F.xxhash64("doc") / F.lit(2.0**64) + 0.5 < share)
    rows = (arrow_map(chosen, run, "length long, prefix long, n long").groupBy("length", "prefix")
            .agg(F.sum("n").alias("n")).where("length = 0 or n >= 3").collect())
    sampled = sum(row["n"] for row in rows if not row["length"])
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(2 * tasks, math.ceil(sampled / share / suffixes))
    common = {length: np.sort(np.array([row["prefix"] for row in rows if row["length"] == length and row["n"] * 4 * parts > sampled],
                                       np.int64).view(np.uint64)) for length in lengths}
    return parts, common


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    changed = np.zeros(max(0, len(columns[0]) - 1), bool)
    for column in columns:
        changed |= column[1:] != column[:-1]
    return np.flatnonzero(np.append(True, changed)) if len(columns[0]) else np.zeros(0, np.int64)


def _pack(part: np.ndarray, doc: np.ndarray, salt: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
    """One row per part with its suffixes."""
    order = np.argsort(part, kind="stable")
    rows = []
    for chosen in np.split(order, _starts(part[order])[1:]) if len(order) else []:
        own, own_salt = doc[chosen], salt[chosen]
        change = _starts(own, own_salt)
        counts = np.diff(np.append(change, len(own))).astype(np.uint32)
        rows.append((int(part[chosen[0]]), to_planes(own[change]), to_planes(own_salt[change]), to_planes(counts),
                     to_planes(code[chosen], _HASH_BYTES)))
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int32(), *[pa.binary()] * 4], strict=True)],
                                      ["part", "docs", "salts", "counts", "hashes"])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, salt and hash of every suffix in the rows, and how many each row has."""
    docs, salts, counts, hashes = (table.column(name).to_pylist() for name in ("docs", "salts", "counts", "hashes"))
    counts = [from_planes(n, np.uint32) for n in counts]
    doc = [np.repeat(from_planes(d, np.int64), n) for d, n in zip(docs, counts, strict=True)]
    salt = [np.repeat(from_planes(s, np.uint32), n) for s, n in zip(salts, counts, strict=True)]
    code = [from_planes(h, np.uint64, _HASH_BYTES) for h in hashes]
    return np.concatenate(doc), np.concatenate(salt), np.concatenate(code), np.array([len(d) for d in doc])


def _packed_suffixes(batches, window: int, parts: int, common: dict[int, np.ndarray], at_once: int) -> Iterator[pa.RecordBatch]:
    """Each distinct window of the texts at hand once per document, packed by group.

    Where the texts at hand settle that a later document repeats a window, that suffix travels as
    settled: its group number is negative.
    """
    sequences = WordSequences()
    docs, hashes, routes, held = [], [], [], 0

    def flush():
        by_doc = sorted(range(len(docs)), key=docs.__getitem__)
        lengths = [len(hashes[i]) for i in by_doc]
        doc, salt = (np.repeat(np.array([docs[i][at] for i in by_doc], kind), lengths) for at, kind in ((0, np.int64), (1, np.uint32)))
        code, part = np.concatenate([hashes[i] for i in by_doc]), np.concatenate([routes[i] for i in by_doc])
        order = np.argsort(code, kind="stable")
        node = _starts(code[order])
        least = np.repeat(doc[order[node]], np.diff(np.append(node, len(order))))
        settled = order[doc[order] > least]
        part[settled] = -1 - part[settled]
        kept = np.sort(order[_starts(code[order], doc[order], salt[order])])
        yield _pack(part[kept], doc[kept], salt[kept], code[kept])

    for batch in slices(batches):
        for doc, salt, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            sums = sequences.sums((text or "").encode().split())
            count = len(sums) - window
            if count > 0:
                docs.append((doc, salt))
                hashes.append(sequences.runs(sums, window, count))
                routes.append(_route(sequences, sums, window, common, parts))
                held += count
        if held >= at_once:
            yield from flush()
            docs, hashes, routes, held = [], [], [], 0
    if held:
        yield from flush()


def _later_suffixes(table: pa.Table, parts: int) -> pa.Table:
    """Of one group, the windows that belong to other than the smallest document that has them,
    packed for the part that gathers their document."""
    doc, salt, code, sizes = _unpack(table)
    settled = np.repeat(table.column("part").to_numpy() < 0, sizes)
    suffix = np.flatnonzero(~settled)
    suffix = suffix[np.argsort(code[suffix])]
    if len(suffix):
        node = _starts(code[suffix])
        least = np.minimum.reduceat(doc[suffix], node)
        settled[suffix] = doc[suffix] > np.repeat(least, np.diff(np.append(node, len(suffix))))
    doc, salt, code = doc[settled], salt[settled], code[settled]
    order = np.lexsort((salt, doc))
    part = ((doc.view(np.uint64) + salt) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
    return pa.Table.from_batches([_pack(part[order].astype(np.int32), doc[order], salt[order], code[order])])


def _by_document(table: pa.Table) -> pa.Table:
    """One row per document and salt with all its repeated windows."""
    doc, salt, code, _ = _unpack(table)
    order = np.lexsort((code, salt, doc))
    order = order[_starts(doc[order], salt[order], code[order])]
    change = _starts(doc[order], salt[order])
    offsets = pa.array(np.append(change, len(order)), pa.int32())
    return pa.table({"doc": doc[order][change], "salt": salt[order][change].astype(np.int64),
                     "repeats": pa.ListArray.from_arrays(offsets, pa.array(code[order].view(np.int64)))})


def repeated_windows(docs: DataFrame, window: int = 50, group_suffixes: int = 2_000_000) -> DataFrame:
    """``doc``, ``salt`` and ``repeats``: for each document with windows that an earlier one has, those windows' hashes.

    Takes ``doc``, ``salt`` and ``text``. Whether a window is a repeat depends on the document's id only, so
    texts that share an id and a salt may share a list; the salt just keeps the lists short.
    """
    ship_package(docs.sparkSession)
    parts, common = plan_groups(docs, window, group_suffixes)

    def run(batches):
        return _packed_suffixes(batches, window, parts, common, group_suffixes // 2)

    group = F.when(F.col("part") < 0, -1 - F.col("part")).otherwise(F.col("part"))
    late = arrow_map(docs, run, _PACKED).groupBy(group.alias("group")).applyInArrow(lambda table: _later_suffixes(table, parts), _PACKED)
    return late.groupBy("part").applyInArrow(_by_document, "doc long, salt long, repeats array<long>")


def covered(sequences: WordSequences, words: list[bytes], repeats: list[int], window: int) -> np.ndarray:
    """Which words lie in a window whose hash is among ``repeats``, which have the bytes that travel."""
    sums = sequences.sums(words)
    dropped = np.uint64(64 - 8 * _HASH_BYTES)
    starts = np.flatnonzero(np.isin(sequences.runs(sums, window) >> dropped, np.array(repeats, np.int64).view(np.uint64) >> dropped))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 50, group_suffixes: int = 2_000_000, others: list[str] | None = None,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the columns named in ``others``, ``text``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    A text that loses words has the others joined by one space; any other text stays as it is.
    ``kept_sha256`` always covers the kept words joined by one space.
    """
    others = others or []
    known = F.coalesce(F.col(key).cast("long"), F.lit(_LAST))
    # Many rows may lack an id, so their texts are told apart by more bits.
    salt = F.xxhash64(text).bitwiseAND(F.when(F.col(key).isNull(), F.lit(2**32 - 1)).otherwise(F.lit(2**16 - 1).cast("long")))
    repeats = repeated_windows(docs.select(known.alias("doc"), salt.alias("salt"), F.col(text).alias("text")), window, group_suffixes)
    columns = docs.select(key, F.col(text).alias("text"), *others)
    repeats = repeats.select(F.col("doc").alias("__key"), F.col("salt").alias("__salt"), F.col("repeats").alias("__repeats"))
    rows = docs.select(key, F.col(text).alias("text"), *others, known.alias("__key"), salt.alias("__salt"))
    rows = rows.join(repeats, ["__key", "__salt"], "left").select(*columns.columns, "__repeats")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    names = [*columns.columns, "n_words", "n_removed", "kept_sha256"]

    def run(batches):
        sequences = WordSequences()
        for batch in slices(batches):
            texts, counts, removed, checksums = [], [], [], []
            for content, repeats in zip(batch.column(1).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                words = kept = (content or "").encode().split()
                gone = covered(sequences, words, repeats, window) if repeats and len(words) >= window else np.zeros(0, bool)
                if gone.any():
                    kept = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                joined = b" ".join(kept)
                texts.append(joined.decode() if len(kept) < len(words) else content)
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                checksums.append(hashlib.sha256(joined).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), *batch.columns[2:-1], pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(checksums, pa.string())],
                names)

    return arrow_map(rows, run, f"{schema}, n_words long, n_removed long, kept_sha256 string")
