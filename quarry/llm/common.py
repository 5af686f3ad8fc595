"""Small helpers shared by the operators: Arrow mapping, bounded caches, hashed word sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quarry.session import shared_dir, ship_package

#: An odd multiplier, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def arrow_map(frame: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with the package made importable in the Python workers."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def stored(frame: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back, so they are computed once and outlive any executor."""
    out = shared_dir(frame.sparkSession, "training-data")
    frame.write.option("compression", "zstd").parquet(out)
    return frame.sparkSession.read.parquet(out)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches cut into small ones, so that few rows are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class BoundedCache(dict):
    """Remembers ``compute(key)``; :meth:`trim` empties it beyond ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self._limit:
            self.clear()


class WordSequences:
    """64-bit hashes of every run of n consecutive words of a text.

    Words are maximal runs without ASCII white space. A run's hash depends on its words and their
    order only, not on where it stands.
    """

    def __init__(self, cached_words: int = 400_000):
        self._words = BoundedCache(xxhash.xxh3_64_intdigest, cached_words)
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        powers = np.full(size, _BASE, np.uint64)
        inverses = np.full(size, _INVERSE, np.uint64)
        powers[0] = inverses[0] = 1
        self._powers, self._inverses = np.cumprod(powers), np.cumprod(inverses)

    def sums(self, words: list[bytes]) -> np.ndarray:
        """Running sums from which :meth:`runs` derives the hashes of any length."""
        self._words.trim()
        n = len(words)
        if n > len(self._powers):
            self._grow(2 * n)
        hashes = np.fromiter(map(self._words.__getitem__, words), np.uint64, n)
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * self._powers[:n], out=out[1:])
        return out

    def runs(self, sums: np.ndarray, length: int, count: int | None = None) -> np.ndarray:
        """Hashes of the runs of ``length`` words that start at words 0, 1, ... (``count`` of them)."""
        count = max(0, len(sums) - length) if count is None else count
        return (sums[length:length + count] - sums[:count]) * self._inverses[:count]


def to_planes(values: np.ndarray, keep: int = 0) -> bytes:
    """The numbers' bytes, first the lowest of all, then the next: high ones are mostly equal and
    compress well. ``keep`` leaves only so many high bytes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T[-keep:]).tobytes()


def from_planes(data: bytes, kind: type, keep: int | None = None) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(keep or width, -1)
    out = np.zeros((planes.shape[1], width), np.uint8)
    out[:, -len(planes):] = planes.T
    return out.reshape(-1).view(kind)
