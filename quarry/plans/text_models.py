"""Bag of words with stop-word removal and Porter stems, and a naive Bayes text classifier."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.functions.stemming import stem
from quarry.session import shared_dir, ship_package, stored
from quarry.sources.files import read_table

KEEP_WORDS = ["not"]


def stop_words() -> list[str]:
    """Spark's standard English stop-word list, minus the kept words."""
    return [w for w in StopWordsRemover.loadDefaultStopWords("english") if w not in KEEP_WORDS]


def stem_counts(docs: DataFrame, text_col: str = "text", rows: int = 512) -> DataFrame:
    """(doc_id, term, count) of the stems of each text's words: letters only, lower-cased, stop words removed.

    Every word is stemmed once per task, and only the counts leave it.
    """
    ship_package(docs.sparkSession)
    stops = set(stop_words())
    frame = docs.select("doc_id", F.col(text_col).alias("term"))
    schema = StructType([frame.schema[0], frame.schema[1], StructField("count", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stemmed = lru_cache(1 << 18)(stem)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                counted = []
                for text in part.column(1).to_pylist():
                    terms = Counter()
                    for word, n in Counter(re.findall("[a-z]+", _lower(text or ""))).items():
                        if word not in stops:
                            terms[stemmed(word)] += n
                    counted.append(terms)
                of = pa.array(np.repeat(np.arange(len(counted)), [len(terms) for terms in counted]))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(of), pa.array([term for terms in counted for term in terms], pa.string()),
                    pa.array([n for terms in counted for n in terms.values()], pa.int64())], ["doc_id", "term", "count"])

    return frame.mapInArrow(count, schema)


def _lower(text: str) -> str:
    """A-Z in lower case, other letters as they are."""
    return text.translate(_ASCII_LOWER)


_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def bag_of_words(docs: DataFrame, vocab_size: int = 1500) -> tuple[DataFrame, list[str]]:
    """(doc_id, term, count) over the ``vocab_size`` most frequent stems, and the vocabulary."""
    counts = stored(stem_counts(docs).groupBy("doc_id", "term").agg(F.sum("count").alias("count")), "bag_of_words")
    totals = counts.groupBy("term").agg(F.sum("count").alias("n"))
    vocab = [r["term"] for r in totals.orderBy(F.col("n").desc(), F.col("term")).limit(vocab_size).collect()]
    vocab_df = docs.sparkSession.createDataFrame([(t,) for t in vocab], "term string")
    return counts.join(F.broadcast(vocab_df), "term").select("doc_id", "term", "count"), vocab


def bag_of_words_job(spark: SparkSession, base_dir: str, vocab_size: int = 1500):
    bow, _ = bag_of_words(read_table(spark, base_dir, "documents"), vocab_size)
    out = shared_dir(spark, "bag_of_words")
    spark.createDataFrame([(w,) for w in stop_words()], "stop_word string").write.mode("overwrite").parquet(
        os.path.join(out, "stop_words"))
    return bow


def text_classifier_job(spark: SparkSession, base_dir: str, vocab_size: int = 1500, test_every: int = 5):
    """Gaussian naive Bayes on bag-of-words vectors; held-out documents are those with id divisible by 5."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("quality"))
    labelled = docs.join(labels, "doc_id", "left_semi")
    bow, vocab = bag_of_words(docs, vocab_size)
    per_doc = bow.groupBy("doc_id").agg(F.flatten(F.collect_list(F.array_repeat("term", F.col("count").cast("int"))))
                                        .alias("terms"))
    data = (labelled.select("doc_id").join(per_doc, "doc_id", "left").join(labels, "doc_id")
            .withColumn("terms", F.coalesce("terms", F.array().cast("array<string>"))))
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="features")
    data = cv.transform(data).withColumn("label", F.col("quality").cast("double"))
    test = F.col("doc_id") % test_every == 0
    model = NaiveBayes(modelType="gaussian").fit(data.filter(~test & F.col("label").isNotNull()))
    pred = model.transform(data.filter(test)).select("doc_id", "quality", F.col("prediction").cast("int"))
    out = shared_dir(spark, "text_classifier")
    pred.write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    pred = spark.read.parquet(os.path.join(out, "predictions"))
    (pred.groupBy("quality", "prediction").agg(F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(os.path.join(out, "confusion")))
    pred.agg(F.avg((F.col("quality") == F.col("prediction")).cast("int")).alias("accuracy")).write.parquet(os.path.join(out, "accuracy"))
    return pred
