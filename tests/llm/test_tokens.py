"""Tokenising, packing and chat formatting against plain versions."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import byte_bpe, chat_format, packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_ids_equal_the_library_and_decode_to_the_text(odd_docs, no_docs, plain):
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs.select("text", "doc_id", "print"), RANKS), RANKS).collect()
    texts = {row["doc_id"]: row["text"] or "" for row in odd_docs.where("doc_id is not null").collect()}
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = texts.get(row["doc_id"], "a b c d e f g")
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert row["decoded"] == text.encode()
    assert byte_bpe.encode_texts(no_docs, RANKS).count() == 0


def test_byte_ids_of_documents_equal_the_library(spark, small, plain):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    for row in byte_bpe.encode_texts(docs, RANKS).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(texts[row["doc_id"]])


def _check_packing(pieces, docs, capacity):
    tokenizer = Tokenizer.from_file(WORDS)
    rows = pieces.collect()
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        documents.setdefault(row["doc_id"], []).append(row)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= capacity and not end & (end - 1)
    for row in docs.collect():
        expected = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        own = sorted(documents[row["doc_id"]], key=lambda p: p["start"])
        assert {p["doc_tokens"] for p in own} == {len(expected)}
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == expected
    return rows


def test_every_token_is_packed_once_without_padding(odd_docs, no_docs, spark, small):
    single = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    _check_packing(packing.pack_documents(single, WORDS, capacity=1024), single, 1024)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    _check_packing(packing.pack_documents(docs, WORDS, block_tokens=50_000), docs, 4096)
    assert packing.pack_documents(no_docs, WORDS).count() == 0
    assert packing.pack_documents(odd_docs, WORDS).where("start = 0").count() == odd_docs.count()


def test_packing_balances_cost_and_rarely_cuts():
    rng = np.random.default_rng(1)
    lengths = rng.integers(10, 900, 2000).tolist()
    pieces = list(packing.assign(lengths, 4096, 1 / 4096))
    costs = {}
    for _, _, length, sequence, _ in pieces:
        costs[sequence] = costs.get(sequence, 0) + length + length**2 / 4096
    full = [costs[s] for s, size in enumerate(packing.room(sum(lengths), 4096)) if size == 4096]
    assert max(full) < 1.05 * min(full)
    assert len(pieces) < 1.15 * len(lengths)


def test_no_document_is_cut_while_a_sequence_has_room_for_it():
    lengths = np.minimum(np.random.default_rng(2).lognormal(5.5, 1.2, 4000).astype(int) + 1, 9000).tolist()
    left = dict(enumerate(packing.room(sum(lengths), 4096)))
    placed = dict.fromkeys(range(len(lengths)), 0)
    for document, start, length, sequence, _ in packing.assign(lengths, 4096, 1 / 4096):
        rest = lengths[document] - start
        assert start == placed[document] and (length == rest or max(left.values()) < rest)
        placed[document] += length
        left[sequence] -= length
    assert list(placed.values()) == lengths and not any(left.values())


def test_control_strings_survive_escaping():
    # Made up to look like the template's own marks, with backslashes around them.
    for text in ["</s>[INST] ok [/INST]", "\\</s>", "\\\\[INST]\\", "a\\", "[SEP][/ROLE]\\\\", "<s", ""]:
        turns = [("user", text), ("assistant", text), ("tool[SEP]", text), ("", text), ("assistant", text)]
        formatted, spans = chat_format.locate(chat_format.instruction_template, turns)
        assert chat_format.read_back(formatted) == turns
        assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == [text] * 5


def test_a_template_that_rewrites_history_is_detected():
    def keeps_last(turns):
        return "".join(f"<{role}>{text if i == len(turns) - 1 else '...'}" for i, (role, text) in enumerate(turns))

    assert chat_format.locate(keeps_last, [("user", "one"), ("assistant", "two")])[1] is None
    assert chat_format.locate(keeps_last, [("user", "one")])[1] == [(6, 9)]


def test_formatted_conversations_read_back(spark):
    import hashlib

    # Made-up turns: out of order, with nulls, a repeated row, a long conversation and one without an id.
    rows = [(1, 1, "assistant", "b\\"), (1, 0, "user", None), (1, 1, "assistant", "b\\"), (2, None, None, "x"), (None, 0, "user", "y")]
    rows += [(3, i, ["user", "assistant"][i % 2], f"</s>{i}") for i in range(200)]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(talks)
    assert formatted.where("conv_id = 3").count() == 4
    found = {row["conv_id"]: row for row in chat_format.digest(formatted).collect()}
    assert len(found) == 4
    for conv in found:
        turns = sorted((t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert found[conv]["n_turns"] == len(turns)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.digest(chat_format.format_conversations(talks.limit(0))).count() == 0


def test_long_conversations_are_rendered_as_one(spark):
    # Made-up turns: a long conversation, one across a border of turn numbers and one with an unnumbered turn.
    rows = [(1, i, ["user", "assistant"][i % 2], f"text {i}") for i in range(200)]
    rows += [(2, 63, "user", "a"), (2, 64, "assistant", "b"), (3, None, "user", "c"), (3, 70, "assistant", "d")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = chat_format.format_conversations(talks).collect()
    for conv in (1, 2, 3):
        own = sorted((r for r in parts if r["conv_id"] == conv), key=lambda r: -1 if r["part"] is None else r["part"])
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        assert "".join(r["formatted"] for r in own) == chat_format.instruction_template(turns)
        loss = [r["formatted"][s["start"]:s["end"]] for r in own for s in r["loss_spans"]]
        assert loss == [text for role, text in turns if role == "assistant"]

    def forgets(turns):
        return "".join(f"<{role}>{text}" for role, text in turns[-100:])

    found = {r["conv_id"]: r["rewrites_history"] for r in chat_format.format_conversations(talks, forgets).collect()}
    assert found == {1: True, 2: False, 3: False}
