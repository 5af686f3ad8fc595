"""Erasure of customers who asked to be forgotten from all landed commerce tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BY_CUSTOMER = ["shop_customers", "clickstream_logs"]
BY_ORDER = ["order_lines", "payment_events", "delivery_events"]
TABLES = ["shop_customers", "shop_orders", *BY_ORDER, "clickstream_logs", "fraud_reference"]


def folded(column: Column | str) -> Column:
    """Ids compare without case and surrounding blanks."""
    return F.upper(F.trim(column))


def without(table: DataFrame, column: Column | str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` is none of ``ids``; NULL is none of them. Repeated rows stay repeated."""
    return table.withColumn("_id", folded(column)).join(ids.toDF("_id"), "_id", "left_anti").drop("_id").select(*table.columns)


def erase_customers(spark: SparkSession, tables: dict[str, DataFrame], requested: DataFrame, folder: str) -> DataFrame:
    """Stores every table in ``folder`` without the rows of the requested customers and reports what went.

    ``requested`` has one column of customer ids. Orders go with every row that shares their id, and so do
    their lines, payments and deliveries. Damaged lines, kept as text, are not searched.
    """
    customers = requested.select(folded(requested.columns[0]).alias("id")).dropna().distinct()
    orders = tables["shop_orders"]
    theirs = (orders.select(folded("order_id").alias("order"), folded("customer_id").alias("id")).join(customers, "id", "left_semi")
              .select("order").dropna().distinct())
    theirs.write.parquet(os.path.join(folder, "_erased_orders"))
    theirs = spark.read.parquet(os.path.join(folder, "_erased_orders"))
    kept = {name: without(tables[name], "customer_id", customers) for name in BY_CUSTOMER}
    kept["shop_orders"] = without(without(orders, "customer_id", customers), "order_id", theirs)
    kept |= {name: without(tables[name], "order_id", theirs) for name in BY_ORDER}
    names_customer = folded("reference_type") == "CUSTOMER_ID"
    kept["fraud_reference"] = without(tables["fraud_reference"], F.when(names_customer, F.col("reference_value")), customers)
    report = []
    for name in TABLES:
        path = os.path.join(folder, name)
        kept[name].write.parquet(path)
        before, after = tables[name].count(), spark.read.parquet(path).count()
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_after long")
