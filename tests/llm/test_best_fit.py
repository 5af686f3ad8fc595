"""Packing of whole documents against plain tokenising, exhaustive search and its own bound."""

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from quarry.llm import best_fit

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    own = Tokenizer.from_file(BYTES)
    own.encode_special_tokens = True
    return own


def _fewest(lengths, capacity):
    """The least number of sequences, by trying every place for every item."""
    best = len(lengths)

    def place(i, used):
        nonlocal best
        if len(used) >= best:
            return
        if i == len(lengths):
            best = len(used)
            return
        for s in range(len(used)):
            if used[s] + lengths[i] <= capacity:
                place(i + 1, [*used[:s], used[s] + lengths[i], *used[s + 1:]])
        place(i + 1, [*used, lengths[i]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=7))
def test_the_bound_never_exceeds_the_optimum(lengths):
    sequences, offsets, used = best_fit.best_fit(np.array(lengths), 16)
    bound, optimum = best_fit.fewest_sequences(np.bincount(lengths, minlength=17)), _fewest(lengths, 16)
    assert max(-(-sum(lengths) // 16), 1) <= bound <= optimum <= len(used)
    assert len(used) <= 1 + 1.7 * optimum and used.max() <= 16 and used.sum() == sum(lengths)
    for s in range(len(used)):
        places = sorted((offsets[i], lengths[i]) for i in np.flatnonzero(sequences == s))
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()


def test_the_bound_sees_items_that_do_not_fit_together():
    assert best_fit.fewest_sequences(np.bincount([600] * 10 + [500] * 3, minlength=1025)) == 12
    assert best_fit.fewest_sequences(np.bincount([400] * 12, minlength=1025)) == 6
    assert best_fit.fewest_sequences(np.zeros(1025, int)) == 0


def _check(pieces, docs, capacity, tokenizer):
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
        assert end <= capacity
    for row in docs.collect():
        expected = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        own = sorted(documents.pop(row["doc_id"]), key=lambda p: p["piece"])
        assert [p["piece"] for p in own] == list(range(len(own)))
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert all(p["length"] == capacity for p in own[1:]) and (len(own) == 1) == (len(expected) <= capacity)
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == expected
    assert not documents
    counts = np.bincount([row["length"] for row in rows], minlength=capacity + 1)
    return len(sequences), best_fit.fewest_sequences(counts)


def test_every_document_is_packed_whole(spark, small, odd_docs, no_docs, tokenizer):
    single = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    _check(best_fit.pack_whole(single, BYTES, capacity=64), single, 64, tokenizer)
    assert best_fit.pack_whole(no_docs, BYTES).count() == 0
    assert best_fit.pack_whole(odd_docs, BYTES).where("piece = 0").count() == odd_docs.count()
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found, bound = _check(best_fit.pack_whole(docs, BYTES), docs, 1024, tokenizer)
    assert bound <= found <= bound + 1


def test_partitions_exchange_documents_until_few_gaps_are_left(spark, tokenizer):
    # Made up: long texts in some partitions and the short ones that fill their gaps in others.
    texts = [(i, " the" * (699 if i < 60 else 323)) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartitionByRange(6, "doc_id")
    found, bound = _check(best_fit.pack_whole(docs, BYTES), docs, 1024, tokenizer)
    assert found == bound == 60
    in_groups, _ = _check(best_fit.pack_whole(docs, BYTES, group_tokens=30_000), docs, 1024, tokenizer)
    assert 60 <= in_groups < 80
