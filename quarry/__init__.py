"""quarry: Spark-native cleaning, reporting, retrieval and modelling jobs.

The package is a library of composable ``DataFrame -> DataFrame`` functions:

* ``quarry.sources``   -- readers and writers (tables, delimited/JSON files with
  fixed schemas, text folders, JDBC, price feeds and tag=value logs);
* ``quarry.functions`` -- column expressions (string standardisation, type
  coercion, multi-format time parsing, text cleaning, hashing);
* ``quarry.operators`` -- reusable relational building blocks (quarantine
  splits, key checks, dedupe, global ranking, top-k, as-of join, statistics,
  keyed sequential state);
* ``quarry.plans``     -- the jobs: commerce medallion pipeline, claims
  analytics and models, ledgers and activity reports, trading checks, ticket
  retrieval, document matching and machine learning;
* ``quarry.streaming`` -- Structured Streaming forms of the event jobs.
"""

__all__ = ["session"]
