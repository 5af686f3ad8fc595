"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has one bit for each of the 64 bits of the shingles' hashes: 1 if more than half of the
shingles set it. Documents whose fingerprints differ in few enough bits are linked.

Distinct fingerprints are dealt into groups, and every pair of groups is one task's tile. Inside it
both sides are sorted by their number of set bits; two fingerprints whose numbers differ by more
than the radius cannot be close, so such parts are skipped, and the rest are compared with exclusive
or and bit counts. A tile returns at most one link per fingerprint (a spanning forest of what it
found), so large groups of near copies don't produce all their pairs.

A null text counts as empty; a text without words has fingerprint zero and is linked like any other.
Repeated rows are copies of each other. An empty table gives an empty result; other columns are
ignored. Documents without an id get a component like any other, named by its smallest known id.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from quarry.llm.common import arrow_map, slices
from quarry.llm.components import components
from quarry.session import cut_lineage, ship_package


def fingerprint(text: str, words: int = 4, seed: int = 42, at_once: int = 1 << 15) -> int:
    """The SimHash of a text's shingles of consecutive lower-cased words, as an unsigned number."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)) if len(tokens) > words else iter([b" ".join(tokens)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    total, ones = max(1, len(tokens) - words + 1), np.zeros(64, np.int64)
    for start in range(0, total, at_once):
        some = np.fromiter(hashes, "<u8", min(at_once, total - start))
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``key`` and ``print``, the fingerprint as a signed long, from ``key`` and ``text``."""

    def run(batches):
        for batch in slices(batches):
            prints = np.array([fingerprint(t or "", words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "print"])

    return arrow_map(docs.select("key", "text"), run, f"key {docs.schema['key'].dataType.simpleString()}, print long")


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int, rows: int = 64, columns: int = 4096):
    """Yields index arrays (into left, right) of the fingerprints within ``radius`` bits, tile by tile."""
    by_left, by_right = (np.argsort(np.bitwise_count(side), kind="stable") for side in (left, right))
    counts_left, counts_right = np.bitwise_count(left)[by_left].astype(int), np.bitwise_count(right)[by_right].astype(int)
    left, right = left[by_left], right[by_right]
    for i in range(0, len(left), rows):
        tile = left[i:i + rows, None]
        first = np.searchsorted(counts_right, counts_left[i] - radius)
        last = np.searchsorted(counts_right, counts_left[min(i + rows, len(left)) - 1] + radius, "right")
        for j in range(first, last, columns):
            close = np.bitwise_count(tile ^ right[j:min(j + columns, last)]) <= radius
            if close.any():
                a, b = np.nonzero(close)
                yield by_left[a + i], by_right[b + j]


def forest(prints: np.ndarray, pairs) -> np.ndarray:
    """For each fingerprint the smallest one that the pairs connect it to."""
    order = np.argsort(prints)
    label = np.empty(len(prints), np.int64)
    label[order] = np.arange(len(prints))
    for a, b in pairs:
        one, other = label[a], label[b]
        apart = one != other
        if apart.any():
            one, other = one[apart], other[apart]
            joined = np.unique(np.minimum(one, other) * len(prints) + np.maximum(one, other))
            parent: dict[int, int] = {}

            def root(x: int, parent=parent) -> int:
                while (up := parent.get(x, x)) != x:
                    parent[x] = parent.get(up, up)
                    x = up
                return x

            for pair in joined.tolist():
                low, high = sorted(map(root, divmod(pair, len(prints))))
                parent[high] = low
            moved = np.arange(len(prints))
            for x in list(parent):
                moved[x] = root(x)
            label = moved[label]
    return prints[order][label]


def links(prints: DataFrame, radius: int, per_group: int = 1 << 16) -> DataFrame:
    """``a`` and ``b``: links between the distinct values of ``print`` that lie within ``radius`` bits
    and connect what all such pairs would connect.

    There are enough groups for every core, and none is larger than about ``per_group``.
    """
    spark = prints.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(math.ceil(math.sqrt(2 * tasks)), math.ceil(prints.count() / per_group))
    group = F.pmod(F.xxhash64("print"), F.lit(groups)).cast("int")
    tiles = (prints.select("print", group.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other"))
             .select("print", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        found = table.column("print").to_numpy()
        low = table.column("own").to_numpy() == table.column("low").to_numpy()
        one_group = table.column("low")[0] == table.column("high")[0]
        ordered = np.concatenate([found[low], found[~low]])
        unsigned, first = ordered.view(np.uint64), int(low.sum())
        pairs = near_pairs(unsigned, unsigned, radius) if one_group else (
            (a, b + first) for a, b in near_pairs(unsigned[:first], unsigned[first:], radius))
        root = forest(ordered, pairs)
        linked = root != ordered
        return pa.table({"a": ordered[linked], "b": root[linked]})

    return tiles.groupBy("low", "high").applyInArrow(compare, "a long, b long")


def _groups(found: DataFrame, radius: int) -> DataFrame:
    """``print``, ``root`` (one per component) and ``component_id`` from ``print`` and ``key``."""
    distinct = cut_lineage(found.groupBy("print").agg(F.min("key").alias("least")))
    linked = components(links(distinct.select("print"), radius))
    members = distinct.join(linked.withColumnRenamed("node", "print"), "print")
    named = members.groupBy("root").agg(F.min("least").alias("named"))
    names = members.join(named, "root").select("print", "root", "named")
    return distinct.join(names, "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), F.coalesce("named", "least").alias("component_id"))


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key reachable over links."""
    found = cut_lineage(fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), words))
    return found.join(_groups(found, radius), "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that have the smallest id of their component: one row of each.

    Documents without an id come after all others; among equal ids the text with the smallest hash stays.
    """
    order = [F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("__key"), F.xxhash64(text).alias("__code")]
    marked = docs.select("*", *order)
    found = cut_lineage(fingerprints(marked.select(F.struct("__key", "__code").alias("key"), F.col(text).alias("text")), words))
    first = found.join(_groups(found, radius), "print").groupBy("root").agg(F.min("key").alias("first")).select("first.*")
    return marked.join(first, ["__key", "__code"], "left_semi").dropDuplicates(["__key", "__code"]).select(*docs.columns)
