"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings and their merge ranks. Each byte is mapped to one printable
character, so every byte string becomes a piece whose score is its negative rank; with identity
normalisation, sentencepiece's BPE then merges exactly what the ranks say. The split pattern cuts a
text into pre-tokens, each encoded separately. Decoding maps ids back to byte strings.

A null text counts as empty and gives no ids. Rows are independent: repeated rows give equal
results, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quarry.llm.common import BoundedCache, arrow_map, slices

#: The split pattern published with the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the character 256 + b: letters, none of them white space.
_BYTE_TO_CHAR = {b: 256 + b for b in range(256)}


def as_piece(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids follow the ranks' order."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for data, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=as_piece(data), score=-rank, type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder for one rank file's content."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, cached_pieces: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        ranks = {base64.b64decode(data): int(rank) for data, rank in map(bytes.split, rank_file.splitlines())}
        ordered = sorted(ranks, key=ranks.get)
        self._ids = np.array([ranks[data] for data in ordered], "<u4")
        self._bytes = {ranks[data]: data for data in ordered}
        self._model = SentencePieceProcessor(model_proto=serialise_model(ranks))
        self._split = regex.compile(pattern).findall
        self._pieces = BoundedCache(self._encode_piece, cached_pieces)

    def _encode_piece(self, piece: str) -> bytes:
        return self._ids[self._model.encode(as_piece(piece.encode()))].tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        self._pieces.trim()
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``: each text's ids as packed little-endian unsigned 32-bit integers."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def run(batches):
        codec = _codec(ranks.value, pattern)
        for batch in slices(batches):
            ids = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [key, "ids"])

    columns = docs.select(key, text)
    return arrow_map(columns, run, f"`{key}` {columns.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The columns of ``encoded`` plus ``decoded``, the bytes that its ``ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())
    at = encoded.columns.index("ids")

    def run(batches):
        codec = _codec(ranks.value, pattern)
        for batch in slices(batches):
            decoded = [codec.decode(ids or b"") for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return arrow_map(encoded, run, f"{schema}, decoded binary")
