"""Raw files of several formats, and answers that must not depend on their version or on stray suffixes."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from quarry.functions.columns import to_number
from quarry.plans.commerce import bronze
from quarry.plans.isolation import sampled
from quarry.sources.files import files_version, require_inputs


def test_bronze_counts_corrupt_lines_of_raw_files(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made up: one good and one broken line in either format.
    with open(os.path.join(folder, "products.csv"), "w") as file:
        columns = [f.name for f in bronze.SCHEMAS["shop_products"].fields if f.name != "_corrupt_record"]
        file.write(",".join(columns) + "\n" + ",".join("x" for _ in columns) + "\nonly one value\n")
    with open(os.path.join(folder, "orders.json"), "w") as file:
        file.write(json.dumps({"order_id": "O1", "customer_id": "C1"}) + "\n{broken\n")
    paths = {"shop_products": os.path.join(folder, "products.csv"), "shop_orders": os.path.join(folder, "orders.json")}
    require_inputs(spark, paths)
    stored = bronze.store_bronze(spark, paths, os.path.join(folder, "stored"))
    found = {r["source_system"]: (r["rows"], r["corrupt_rows"]) for r in bronze.bronze_report(stored).collect()}
    assert found == {"products_csv": (2, 1), "orders_csv": (2, 1)}
    assert all("ingestion_timestamp" in table.columns for table in stored.values())


def test_files_version_follows_the_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="version-"), "t")
    spark.range(3).write.parquet(path)
    first = files_version(spark.read.parquet(path))
    assert first == files_version(spark.read.parquet(path))
    spark.range(4).write.mode("append").parquet(path)
    assert first != files_version(spark.read.parquet(path))


def test_numbers_with_type_suffixes_are_text(spark):
    values = ["12", " 1e3 ", "-.5", "12d", "3f", "", None, "1,5", "7."]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(to_number("v").alias("n")).collect()
    assert [r["n"] for r in rows] == [12.0, 1000.0, -0.5, None, None, None, None, None, 7.0]


def test_tiny_samples_are_not_empty(spark):
    # One hash in the lowest billionth, as a table of trillions of rows would have by the thousand.
    codes = spark.createDataFrame([(-(2**63),), (0,), (2**63 - 1,)], "code long")
    assert [r["s"] for r in codes.select(sampled(F.col("code"), 1e-9).alias("s")).collect()] == [True, False, False]
