"""The whole commerce job: bronze -> silver + quarantine -> enrichment -> gold, each layer stored.

Every layer is written (overwrite) and the next layer reads it back from
storage, so later stages scan compact Parquet instead of re-running the
raw-file plans, and a rerun on the same inputs yields identical tables.
Returns one (layer, table_name, row_count) row per written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.commerce import enrichment as E
from quarry.plans.commerce import gold as G
from quarry.plans.commerce.bronze import BRONZE_NAMES, land_bronze, read_commerce
from quarry.operators.quality import union_tables
from quarry.plans.commerce import silver as S
from quarry.sources.files import require_inputs, write_table

AUDIT_COLUMNS = ["ingestion_timestamp", "source_file_name", "source_system"]

SILVER_PARTITIONS = {"orders": ["order_date"], "payments": ["payment_date"]}
GOLD_PARTITIONS = {"daily_sales_summary": ["order_date"], "delivery_performance_report": ["order_date"]}


def run_medallion(spark: SparkSession, inputs: dict[str, str], out_dir: str, as_of=E.DEFAULT_AS_OF,
                  ingestion_ts=None) -> DataFrame:
    require_inputs(spark, inputs)
    written: list[tuple[str, str, str]] = []

    def store(layer: str, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        path = os.path.join(out_dir, layer, name)
        # Date-partitioned tables are rebalanced on the partition column so each
        # date lands in few, full files rather than one small file per task.
        write_table(df, path, partition_by=partition_by, compact=bool(partition_by))
        written.append((layer, name, path))
        return spark.read.parquet(path)

    # bronze: every input with audit columns, nothing dropped
    raw = land_bronze(read_commerce(spark, inputs), ingestion_ts)
    bronze = {src: store("bronze", BRONZE_NAMES[src], df).drop(*AUDIT_COLUMNS) for src, df in raw.items()}

    # silver and quarantine, from bronze as stored; each entity is stored and read
    # back before the entities that check against it use it
    def stage(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, "_staging", name)
        write_table(df, path)
        return spark.read.parquet(path)

    cust = S.clean_customers(bronze["shop_customers"])
    customers = store("silver", "customers", cust.clean)
    prod = S.clean_products(bronze["shop_products"], bronze["inventory_snapshot"])
    products = store("silver", "products", prod.clean)
    ob = S.validate_orders(bronze["shop_orders"], customers)
    orders_base = stage("orders_base", ob.clean)
    items = S.clean_order_items(bronze["order_lines"], products, orders_base)
    order_items = store("silver", "order_items", items.clean)
    orders = store("silver", "orders", S.order_totals(orders_base, order_items).select(*S.ORDER_COLUMNS),
                   SILVER_PARTITIONS["orders"])
    pay = S.clean_payments(bronze["payment_events"], orders_base)
    payments = store("silver", "payments", pay.clean, SILVER_PARTITIONS["payments"])
    dl = S.clean_delivery(bronze["delivery_events"], orders_base)
    delivery_events = store("silver", "delivery_events", dl.clean)
    store("quarantine", "bad_records", union_tables([cust.rejected, prod.rejected, ob.rejected, items.rejected,
                                                     pay.rejected, dl.rejected]))
    s = {"customers": customers, "products": products, "orders": orders, "order_items": order_items,
         "payments": payments, "delivery_events": delivery_events}

    # enrichment, from silver as stored
    clicks = store("enrichment", "clickstream_events", E.flatten_clickstream(bronze["clickstream_logs"]))
    c360_full = E.customer_360(s["customers"], s["orders"], s["payments"], clicks, as_of)
    c360 = store("enrichment", "customer_360", c360_full)
    store("enrichment", "dim_customer_current", E.customer_dimension_scd1(c360, as_of))
    store("enrichment", "dim_customer_history", E.customer_history_scd2(bronze["shop_customers"]))

    # gold, from silver and enrichment as stored
    fact = G.order_fact(s["orders"], s["customers"])
    delivery = store("gold", "delivery_performance_report", G.delivery_performance(orders, delivery_events),
                     GOLD_PARTITIONS["delivery_performance_report"])
    store("gold", "daily_sales_summary", G.daily_sales_summary(fact), GOLD_PARTITIONS["daily_sales_summary"])
    store("gold", "customer_360", c360.select(*E.C360_COLUMNS))
    store("gold", "product_performance", G.product_performance(s["order_items"], s["products"]))
    store("gold", "payment_failure_report", G.payment_failure_report(s["payments"]))
    store("gold", "fraud_risk_features",
          G.fraud_risk_scores(fact, s["payments"], bronze["fraud_reference"], delivery))
    store("gold", "revenue_by_city", G.revenue_by_city(fact))
    store("gold", "top_customers", G.top_customers(c360))
    store("gold", "repeat_customer_metrics", G.repeat_customer_metrics(c360))

    rows = [(layer, name, spark.read.parquet(path).count()) for layer, name, path in written]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
