"""Incremental loads of landed orders into stored orders and daily sales.

Each load takes the orders that landed in one month, validates them like the full job and merges them into
the stored orders: a row replaces the stored one of its order if it is newer. Only the days that gain, lose
or change an order are written again, with their daily totals. A load shows up all at once, with its report,
so one that breaks off can run again; months that the log already names are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import ROW_ID, latest_per_key
from quarry.plans.commerce import gold as G
from quarry.plans.commerce import silver as S
from quarry.session import stored
from quarry.sources.parted import PartedStore

TABLES = {
    "orders": "order_id string, customer_id string, order_ts timestamp, order_date date, order_status string, channel string, "
              "city string, coupon_code string, is_cancelled boolean, is_late_arriving boolean, gross_order_amount double, "
              "discount_amount double, total_order_value double, item_count long, product_ids array<string>, ingested_at timestamp",
    "daily_sales": "order_date date, total_orders long, gross_revenue double, total_discount double, avg_order_value double, "
                   "cancelled_orders long",
}
REPORT = ("load_month string, landed_rows long, rejected_rows long, inserted_orders long, updated_orders long, "
          "superseded_rows long, refreshed_days long")
_STORED = [*S.ORDER_COLUMNS, "ingested_at"]


class SalesRefresh:
    """Stored orders and daily sales in one folder, and the inputs that every load checks against."""

    def __init__(self, spark: SparkSession, out: str, raw: dict[str, DataFrame]):
        self._spark, self._out = spark, out.rstrip("/")
        self.store = PartedStore(spark, f"{self._out}/sales", "order_date", TABLES)
        self._landed = raw["shop_orders"].withColumn("_month", F.date_format("ingested_at", "yyyy-MM"))
        self._customers = stored(S.clean_customers(raw["shop_customers"]).clean.select("customer_id"))
        products = S.clean_products(raw["shop_products"], raw["inventory_snapshot"]).clean
        lines = S.validate_order_items(raw["order_lines"], products)[0].select(*S.ITEM_COLUMNS, ROW_ID)
        lines = latest_per_key(lines, ["order_item_id", "order_id"], [F.col(ROW_ID)])
        orders_of = lines.groupBy("order_item_id").agg((F.count("*") > 1).alias("contested"))
        self._lines = stored(lines.join(orders_of, "order_item_id"))
        self._contested = self._lines.where("contested")
        self._any_contested = not self._contested.isEmpty()

    def orders(self) -> DataFrame:
        return self.store.read("orders").select(*S.ORDER_COLUMNS)

    def daily_sales(self) -> DataFrame:
        """The stored totals, with trend columns over all days."""
        return G.trend(self.store.read("daily_sales"), "order_date", "gross_revenue")

    def quarantine(self) -> DataFrame:
        """Rejected and superseded rows of all published loads."""
        paths = [f"{self._out}/quarantine/{entry['load']}" for entry in self.store.log()]
        return self._spark.read.parquet(*paths)

    def report(self) -> DataFrame:
        """One row per load."""
        return self._spark.createDataFrame([tuple(entry["note"].values()) for entry in self.store.log()], REPORT)

    def run(self) -> DataFrame:
        """Loads every month that isn't stored yet, oldest first, and reports all loads."""
        done = {entry["note"]["load_month"] for entry in self.store.log()}
        months = [row["_month"] for row in self._landed.select("_month").distinct().orderBy("_month").collect()]
        for month in months:
            if month not in done:
                self.load(month)
        return self.report()

    def _items_of(self, orders: DataFrame, known: DataFrame) -> DataFrame:
        """Clean items of the orders. An item id under several orders counts for one of those that are known."""
        items = self._lines.where("not contested")
        if self._any_contested:
            rivals = self._contested.join(known, "order_id", "left_semi")
            items = items.unionByName(latest_per_key(rivals, ["order_item_id"], [F.col(ROW_ID)]))
        return items.join(orders, "order_id", "left_semi")

    def load(self, month: str | None) -> None:
        """Merges the orders that landed in a month (``yyyy-MM``); loading it again changes nothing stored."""
        batch = self._landed.where(F.col("_month").eqNullSafe(month)).drop("_month")
        checked = S.validate_orders(batch, self._customers)
        held = self.store.read("orders")
        before = held.select("order_id", F.struct("order_ts", "ingested_at").alias("stored"), F.col("order_date").alias("stored_date"),
                             F.to_json(F.struct(*_STORED)).alias("stored_record"))
        action = (F.when(F.col("stored").isNull(), "inserted")
                  .when(F.struct("order_ts", "ingested_at") > F.col("stored"), "updated").otherwise("superseded"))
        merged = stored(checked.clean.join(before, "order_id", "left").withColumn("action", action))

        load = self.store.new_load()
        older = merged.where("action != 'inserted'").select(
            F.lit("order").alias("entity_name"), F.col("order_id").alias("record_id"), F.lit("duplicate_order_id").alias("quarantine_reason"),
            F.current_timestamp().alias("quarantined_at"),
            F.when(F.col("action") == "updated", F.col("stored_record"))
            .otherwise(F.to_json(F.struct(*S.ORDER_BASE_COLUMNS))).alias("raw_record"))
        rejects = f"{self._out}/quarantine/{load}"
        checked.rejected.unionByName(older).write.parquet(rejects)
        rejected = self._spark.read.parquet(rejects).where("quarantine_reason != 'duplicate_order_id'").count()
        counts = {row["action"]: row["count"] for row in merged.groupBy("action").count().collect()}
        inserted, updated = counts.get("inserted", 0), counts.get("updated", 0)
        landed = batch.count()

        changed = merged.where("action != 'superseded'")
        days = {row[0] for row in changed.select(F.explode(F.array("order_date", "stored_date"))).distinct().collect()} - {None}
        note = dict(load_month=month, landed_rows=landed, rejected_rows=rejected, inserted_orders=inserted, updated_orders=updated,
                    superseded_rows=landed - rejected - inserted - updated, refreshed_days=len(days))
        if days:
            new = changed.select(*S.ORDER_BASE_COLUMNS)
            if self._any_contested:
                shared = self._contested.join(new, "order_id", "left_semi").select("order_item_id")
                losing = self._contested.join(shared, "order_item_id", "left_semi").select("order_id")
                again = stored(held.join(losing, "order_id", "left_semi").join(new, "order_id", "left_anti").select(*S.ORDER_BASE_COLUMNS))
                days |= {row[0] for row in again.select("order_date").distinct().collect()}
                new = new.unionByName(again)
            known = held.select("order_id").union(new.select("order_id"))
            kept = self.store.read("orders", list(days)).join(new, "order_id", "left_anti")
            totalled = S.order_totals(new, self._items_of(new, known)).select(*_STORED)
            written = self.store.write(load, "orders", kept.select(*_STORED).unionByName(totalled))
            self.store.write(load, "daily_sales", G.daily_totals(written))
        self.store.publish(load, sorted(days), note)
