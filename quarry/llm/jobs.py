"""The operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import (best_fit, byte_bpe, collocations, exact_top_k, language_id, lm_score, packing, posting_lists,
                        simhash, substring_dedup)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fifth of the documents, chosen by their id, and any without one: never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those that aren't held out."""
    docs = _table(spark, folder, "documents")
    trees = language_id.train(docs.where(~held_out()))
    found = language_id.identify(docs, trees)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups that at most four differing bits connect."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return posting_lists.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a bigram model counted on all of them."""
    return lm_score.score_documents(_table(spark, folder, "documents"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest whole-number inner products for every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return exact_top_k.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Counts and checksums of every document's ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after passages of 50 words or more that an earlier one has."""
    docs = _table(spark, folder, "documents")
    return substring_dedup.remove_repeats(docs, window=50).select("doc_id", "n_words", "n_removed", "kept_sha256")


def whole_documents_packed(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document lies in as few sequences of 1,024 tokens as could be found, cut only if longer."""
    pieces = best_fit.pack_whole(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations.mine(_table(spark, folder, "documents"))
