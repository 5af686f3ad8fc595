"""Reports on what customers look at, buy and buy again, and on the stock that this calls for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _kept(orders: DataFrame) -> DataFrame:
    return orders.where(~F.coalesce("is_cancelled", F.lit(False)))


def replenishment_plan(products: DataFrame, items: DataFrame, orders: DataFrame, as_of: dt.date = dt.date(2026, 1, 1),
                       days: int = 90, cover_days: int = 30) -> DataFrame:
    """How long each active product's stock lasts at the sales of the last ``days`` days, and what to order.

    ``order_qty`` lifts the stock to ``cover_days`` days of sales. It is worked out in whole numbers, so that
    no rounding error adds a unit. Unknown and negative stock counts as none.
    """
    recent = _kept(orders).where(F.col("order_date").between(as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)))
    sold = items.join(recent.select("order_id"), "order_id").groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units_sold"))
    plan = products.where("is_active").join(sold, "product_id", "left").select(
        "product_id", "warehouse_region", F.greatest(F.coalesce("available_qty", F.lit(0)), F.lit(0)).cast("long").alias("stock"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"), "cost")
    lacking = F.greatest(F.col("units_sold") * cover_days - F.col("stock") * days, F.lit(0))
    return plan.withColumn("lacking", lacking).withColumn("order_qty", F.expr(f"(lacking + {days - 1}) div {days}")).select(
        "product_id", "warehouse_region", "stock", "units_sold",
        F.when(F.col("units_sold") > 0, F.col("stock") * days / F.col("units_sold")).alias("days_of_cover"),
        "order_qty", F.round(F.col("order_qty") * F.col("cost").cast("double"), 2).alias("order_cost"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order: who is back in each later month, and what they spent.

    Orders shrink to one row per customer and month before anything else, and then to one per cohort and month.
    """
    month = F.trunc("order_date", "month")
    active = (_kept(orders).where("order_date is not null and customer_id is not null").groupBy("customer_id", month.alias("month"))
              .agg(F.coalesce(F.sum(F.col("total_order_value").cast("double")), F.lit(0.0)).alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = active.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent"))
    # From here on there is at most one row per pair of months.
    last = F.max("month").over(Window.partitionBy())
    grid = (cells.withColumn("last", last).where("month = cohort").select(
        "cohort", F.col("active_customers").alias("cohort_size"), F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month")))
    whole = grid.join(cells, ["cohort", "month"], "left").withColumn("spent", F.coalesce("spent", F.lit(0.0)))
    so_far = F.sum("spent").over(Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    back = F.coalesce("active_customers", F.lit(0)).cast("long")
    return whole.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), F.months_between("month", "cohort").cast("int").alias("month_number"),
        "cohort_size", back.alias("active_customers"), (back / F.col("cohort_size")).alias("retention"),
        F.round("spent", 2).alias("revenue"), (so_far / F.col("cohort_size")).alias("revenue_per_customer"))


def product_conversion(clicks: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Viewers of each product, how many of them put it into the cart or bought it afterwards, and the revenue.

    Only what happens at or after a customer's first view of the product counts. Events without a product, a
    customer or a time are left out.
    """
    kind = F.lower(F.trim("event_type"))
    seen = (clicks.select("customer_id", F.upper(F.trim("product_id")).alias("product_id"), kind.alias("kind"), "event_ts")
            .where("customer_id is not null and product_id != '' and event_ts is not null and kind in ('view', 'add_to_cart')")
            .groupBy("product_id", "customer_id").agg(
                F.min(F.when(F.col("kind") == "view", F.col("event_ts"))).alias("first_view"),
                F.max(F.when(F.col("kind") == "add_to_cart", F.col("event_ts"))).alias("last_cart"))
            .where("first_view is not null"))
    bought = items.select("order_id", "product_id", "net_item_amount").join(
        _kept(orders).select("order_id", "customer_id", "order_ts"), "order_id")
    paid = (seen.join(bought, ["product_id", "customer_id"]).where("order_ts >= first_view").groupBy("product_id", "customer_id")
            .agg(F.sum(F.col("net_item_amount").cast("double")).alias("paid")).withColumn("is_buyer", F.lit(True)))
    return (seen.join(paid, ["product_id", "customer_id"], "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted_viewers"),
        F.count("is_buyer").alias("buyers"), F.round(F.coalesce(F.sum("paid"), F.lit(0.0)), 2).alias("revenue"))
        .select("product_id", "viewers", "carted_viewers", "buyers", (F.col("buyers") / F.col("viewers")).alias("conversion_rate"), "revenue"))
