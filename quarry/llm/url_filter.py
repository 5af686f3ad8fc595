"""URL filtering by rules and a logistic regression on hashed character n-grams.

Rules name a host (which covers its subdomains) and the start of a path; the longest fitting rule
decides. Other URLs are judged by a model trained on a small table of labelled URLs, whose features
are hashed character n-grams of host and path. Everything runs as DataFrame and SQL functions.

A null URL, or one without ``://``, has an empty host and path; no rule fits it and the model judges
it by its intercept alone. Repeated rows get equal verdicts, an empty table gives an empty result,
and other columns are ignored. Rules of equal length count in alphabetical order.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

_AFTER_SCHEME = "case when locate('://', url) > 0 then substring(url, locate('://', url) + 3) else '' end"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path`` (without query and fragment)."""
    rest = F.coalesce(F.expr(_AFTER_SCHEME), F.lit(""))
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null. ``rules`` maps rules like ``example.org/fr/`` to verdicts."""
    fitting = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{host}") & F.col("path").startswith(slash + path)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*reversed(fitting))


def _ngrams(field: str, marked: Column, sizes: tuple[int, ...]) -> list[Column]:
    """Arrays of the n-grams of a string, each marked with the field it comes from."""
    return [F.when(F.length(marked) >= n, F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
        lambda i, n=n: F.concat(F.lit(f"{field}:"), marked.substr(i, F.lit(n))))).otherwise(F.array().cast("array<string>"))
        for n in sizes]


def with_features(urls: DataFrame, sizes: tuple[int, ...] = (3, 4, 5), buckets: int = 1 << 16) -> DataFrame:
    """Adds ``features``, the hashed n-grams of ``host`` and ``path``."""
    host = F.when(F.col("host") != "", F.concat(F.lit("."), F.col("host"), F.lit("."))).otherwise(F.lit(""))
    grams = F.concat(*_ngrams("host", host, sizes), *_ngrams("path", F.col("path"), sizes))
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=buckets, binary=True)
    return hashing.transform(urls.withColumn("ngrams", grams)).drop("ngrams")


def train(labelled: DataFrame, regularisation: float = 0.01, iterations: int = 50) -> LogisticRegressionModel:
    """A model from a small table of ``url`` and ``blocked`` (0 or 1)."""
    known = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
    features = with_features(with_host_and_path(known)).select("label", "features").coalesce(1)
    return LogisticRegression(regParam=regularisation, maxIter=iterations).fit(features)


def judge(urls: DataFrame, rules: dict[str, str], model: LogisticRegressionModel, key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_score``, the model's probability."""
    parts = with_features(with_host_and_path(urls.select(key, "url"))).withColumn("rule", longest_rule(rules))
    scored = model.transform(parts).withColumn("block_score", vector_to_array("probability")[1])
    ruled = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    verdict = F.coalesce(ruled, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.select(key, "host", "path", "rule", verdict.alias("verdict"), "block_score")
