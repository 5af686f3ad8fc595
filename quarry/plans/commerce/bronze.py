"""Bronze layer: land the nine raw commerce inputs with fixed schemas and audit columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, IntegerType, MapType, StringType, StructField, StructType,
                               TimestampType)

from quarry.sources.files import read_landed, with_audit, write_table


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


INGESTED = StructField("ingested_at", TimestampType(), True)
CORRUPT = StructField("_corrupt_record", StringType(), True)

# Fixed landing schemas; text stays text until the silver layer parses it.
SCHEMAS: dict[str, StructType] = {
    "shop_customers": StructType(_strings("customer_id", "first_name", "last_name", "email", "phone", "city",
                                          "state", "signup_date", "created_at", "loyalty_tier") + [CORRUPT]),
    "shop_products": StructType(_strings("product_id", "product_name", "category", "brand", "price", "cost",
                                         "active_flag", "updated_at") + [CORRUPT]),
    "inventory_snapshot": StructType([StructField("product_id", StringType(), True),
                                      StructField("available_qty", IntegerType(), True),
                                      StructField("warehouse_region", StringType(), True),
                                      StructField("snapshot_date", DateType(), True)]),
    "shop_orders": StructType(_strings("order_id", "customer_id", "order_ts", "order_status", "channel", "city",
                                       "coupon_code") + [INGESTED, CORRUPT]),
    "order_lines": StructType(_strings("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                                       "discount_pct") + [CORRUPT]),
    "payment_events": StructType(_strings("payment_id", "order_id", "payment_ts", "amount", "payment_method",
                                          "payment_status") + [
        StructField("gateway_response", StructType(_strings("gateway", "code")
                                                   + [StructField("latency_ms", IntegerType(), True)]), True),
        StructField("risk_signals", ArrayType(StringType()), True),
        StructField("metadata", MapType(StringType(), StringType()), True), INGESTED, CORRUPT]),
    "delivery_events": StructType(_strings("delivery_event_id", "order_id", "event_name", "event_ts", "driver_id",
                                           "distance_km") + [INGESTED, CORRUPT]),
    "clickstream_logs": StructType(_strings("event_id", "customer_id", "session_id", "event_ts") + [
        StructField("events", ArrayType(StructType(_strings("type", "product_id")
                                                   + [StructField("position", IntegerType(), True)])), True),
        StructField("attributes", MapType(StringType(), StringType()), True),
        StructField("device", StructType(_strings("os", "browser")), True), INGESTED, CORRUPT]),
    "fraud_reference": StructType(_strings("reference_type", "reference_value", "risk_weight")),
}

# Source system name recorded on each bronze table (input name plus its format).
SOURCE_SYSTEMS = {
    "shop_customers": "customers_csv", "shop_products": "products_csv", "shop_orders": "orders_csv",
    "order_lines": "order_items_csv", "payment_events": "payments_json",
    "delivery_events": "delivery_events_csv", "clickstream_logs": "clickstream_json",
    "fraud_reference": "fraud_reference_csv", "inventory_snapshot": "inventory_snapshot_parquet",
}

# Bronze table names as written by the pipeline.
BRONZE_NAMES = {
    "shop_customers": "customers", "shop_products": "products", "inventory_snapshot": "inventory_snapshot",
    "shop_orders": "orders", "order_lines": "order_items", "payment_events": "payments",
    "delivery_events": "delivery_events", "clickstream_logs": "clickstream_logs",
    "fraud_reference": "fraud_reference",
}


def commerce_input_paths(base_dir: str) -> dict[str, str]:
    """Default landing locations: one ``<input>.parquet`` per input under ``base_dir``."""
    return {name: f"{base_dir.rstrip('/')}/{name}.parquet" for name in SCHEMAS}


def read_commerce(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read every landed input with its declared schema (CSV/JSON permissive, Parquet as is)."""
    return {name: read_landed(spark, path, SCHEMAS[name]) for name, path in paths.items()}


def land_bronze(raw: dict[str, DataFrame], ingestion_ts=None) -> dict[str, DataFrame]:
    """Add ingestion time, source file and source system to every input."""
    return {name: with_audit(df, SOURCE_SYSTEMS[name], ingestion_ts) for name, df in raw.items()}


def store_bronze(spark: SparkSession, paths: dict[str, str], out: str) -> dict[str, DataFrame]:
    """Write every landed input under ``out`` with its audit columns, and read it back.

    Lines that don't parse are only known while a CSV or JSON file is read whole, so reports on them
    start from the stored tables.
    """
    for name, table in land_bronze(read_commerce(spark, paths)).items():
        write_table(table, f"{out}/{name}")
    return {name: spark.read.parquet(f"{out}/{name}") for name in paths}


def bronze_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and corrupt rows per source, one aggregate per input."""
    parts = []
    for name, df in raw.items():
        corrupt = (F.count_if(F.col("_corrupt_record").isNotNull()) if "_corrupt_record" in df.columns
                   else F.lit(0))
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows"), corrupt.cast("long").alias("corrupt_rows"))
                     .select(F.lit(SOURCE_SYSTEMS[name]).alias("source_system"), "rows", "corrupt_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
