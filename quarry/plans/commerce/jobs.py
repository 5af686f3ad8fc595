"""Commerce queries over a folder of landed inputs.

Each function takes a session and the folder holding the nine landed inputs
(``<input>.parquet``) and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.operators.quality import flag_orphans, primary_key_violations, quality_metrics
from quarry.plans.commerce import accounts as A
from quarry.plans.commerce import demand as D
from quarry.plans.commerce import enrichment as E
from quarry.plans.commerce import gold as G
from quarry.plans.commerce.bronze import bronze_report, commerce_input_paths, read_commerce, store_bronze
from quarry.plans.commerce.refresh import SalesRefresh
from quarry.plans.commerce.silver import Silver, build_silver, normalize_orders
from quarry.session import shared_dir


class Commerce:
    """Lazily built layers of the commerce job for one input folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.raw = read_commerce(spark, commerce_input_paths(base_dir))
        self._silver: Silver | None = None

    @property
    def silver(self) -> Silver:
        if self._silver is None:
            self._silver = build_silver(self.raw)
        return self._silver

    def clicks(self) -> DataFrame:
        return E.flatten_clickstream(self.raw["clickstream_logs"])

    def fact(self) -> DataFrame:
        s = self.silver
        return G.order_fact(s.orders.clean, s.customers.clean)

    def c360(self) -> DataFrame:
        s = self.silver
        return E.customer_360(s.customers.clean, s.orders.clean, s.payments.clean, self.clicks())

    def delivery_report(self) -> DataFrame:
        s = self.silver
        return G.delivery_performance(s.orders.clean, s.delivery.clean)


def bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores every landed input with its audit columns and reports good and corrupt rows."""
    return bronze_report(store_bronze(spark, commerce_input_paths(base_dir), shared_dir(spark, "bronze")))


def clean_customers(spark, base_dir):
    return Commerce(spark, base_dir).silver.customers.clean


def clean_products(spark, base_dir):
    return Commerce(spark, base_dir).silver.products.clean


def clean_orders(spark, base_dir):
    return Commerce(spark, base_dir).silver.orders.clean


def clean_order_items(spark, base_dir):
    return Commerce(spark, base_dir).silver.order_items.clean


def clean_payments(spark, base_dir):
    return Commerce(spark, base_dir).silver.payments.clean


def clean_delivery(spark, base_dir):
    return Commerce(spark, base_dir).silver.delivery.clean


def quarantine_summary(spark, base_dir):
    q = Commerce(spark, base_dir).silver.quarantine()
    return q.groupBy("entity_name", "quarantine_reason").agg(F.count(F.lit(1)).alias("rows"))


def quality_metrics_report(spark, base_dir):
    t = Commerce(spark, base_dir).silver.tables()
    return quality_metrics(
        t, null_checks={"customers_missing_email": ("customers", "email")},
        orphan_checks={"orders_without_customer_fk": ("orders", "customer_id", "customers"),
                       "payments_without_order_fk": ("payments", "order_id", "orders")})


def order_fact(spark, base_dir):
    return Commerce(spark, base_dir).fact()


def daily_sales_summary(spark, base_dir):
    return G.daily_sales_summary(Commerce(spark, base_dir).fact())


def product_performance(spark, base_dir):
    s = Commerce(spark, base_dir).silver
    return G.product_performance(s.order_items.clean, s.products.clean)


def salted_product_sales(spark, base_dir):
    return G.salted_product_sales(Commerce(spark, base_dir).silver.order_items.clean)


def payment_failure_report(spark, base_dir):
    return G.payment_failure_report(Commerce(spark, base_dir).silver.payments.clean)


def delivery_milestones(spark, base_dir):
    return G.delivery_milestones(Commerce(spark, base_dir).silver.delivery.clean)


def delivery_performance(spark, base_dir):
    return Commerce(spark, base_dir).delivery_report()


def revenue_by_city(spark, base_dir):
    return G.revenue_by_city(Commerce(spark, base_dir).fact())


def customer_360(spark, base_dir):
    return Commerce(spark, base_dir).c360().select(*E.C360_COLUMNS)


def repeat_customer_metrics(spark, base_dir):
    return G.repeat_customer_metrics(Commerce(spark, base_dir).c360())


def top_customers(spark, base_dir):
    return G.top_customers(Commerce(spark, base_dir).c360())


def customer_spend_band(spark, base_dir):
    return G.customer_spend_band(Commerce(spark, base_dir).c360())


def customer_dimension_scd1(spark, base_dir):
    return E.customer_dimension_scd1(Commerce(spark, base_dir).c360())


def customer_history_scd2(spark, base_dir):
    return E.customer_history_scd2(Commerce(spark, base_dir).raw["shop_customers"])


def flatten_clickstream(spark, base_dir):
    return Commerce(spark, base_dir).clicks()


def fraud_risk_scores(spark, base_dir):
    c = Commerce(spark, base_dir)
    return G.fraud_risk_scores(c.fact(), c.silver.payments.clean, c.raw["fraud_reference"], c.delivery_report())


def campaign_revenue(spark, base_dir):
    c = Commerce(spark, base_dir)
    return A.campaign_revenue(c.silver.orders.clean, c.clicks())


def payment_reconciliation(spark, base_dir):
    s = Commerce(spark, base_dir).silver
    return A.payment_reconciliation(s.orders.clean, s.payments.clean)


def customer_segments(spark, base_dir):
    return A.customer_segments(Commerce(spark, base_dir).c360())


def late_arrival_flags(spark, base_dir, late_days: int = 2):
    """Every order row whose time parses, flagged when it landed more than ``late_days`` late."""
    raw = Commerce(spark, base_dir).raw["shop_orders"]
    df = normalize_orders(raw, late_days).filter(F.col("order_ts").isNotNull())
    return df.select("order_id", "order_ts", "ingested_at",
                     F.datediff(F.to_date("ingested_at"), F.col("order_date")).cast("int").alias("days_late"),
                     (F.datediff(F.to_date("ingested_at"), F.col("order_date")) > late_days).alias("is_late"))


def primary_key_violations_order_lines(spark, base_dir, keys=("order_item_id",)):
    return primary_key_violations(Commerce(spark, base_dir).raw["order_lines"], list(keys))


def orphan_order_lines(spark, base_dir):
    raw = Commerce(spark, base_dir).raw
    lines = raw["order_lines"].drop("_corrupt_record")
    return flag_orphans(lines, raw["shop_orders"], C.clean_id("order_id"), C.clean_id("order_id"))


def association_rules(spark, base_dir):
    from quarry.plans.commerce.baskets import association_rules as rules

    return rules(Commerce(spark, base_dir).silver.order_items.clean)


def frequent_pairs(spark, base_dir):
    from quarry.plans.commerce.baskets import frequent_pairs as pairs

    return pairs(Commerce(spark, base_dir).silver.order_items.clean)


def commerce_medallion_run(spark, base_dir):
    """Run the whole commerce job into a fresh folder under the shared checkpoint root."""
    from quarry.plans.commerce.medallion import run_medallion
    from quarry.session import shared_dir

    return run_medallion(spark, commerce_input_paths(base_dir), shared_dir(spark, "medallion"))


def customer_validation_export(spark, base_dir):
    """Every landed customer with all failed rules; good and bad rows exported as header CSV."""
    import os

    from quarry.plans.commerce.validation import export_validation, validate_customers
    from quarry.session import shared_dir
    from quarry.sources.files import require_inputs

    path = commerce_input_paths(base_dir)["shop_customers"]
    require_inputs(spark, {"shop_customers": path})
    checked = validate_customers(Commerce(spark, base_dir).raw["shop_customers"])
    return export_validation(checked, os.path.join(shared_dir(spark, "customer_validation"), "export"))


def incremental_sales_refresh(spark, base_dir):
    """Loads the landed orders month by month into stored orders and daily sales; one row per load."""
    raw = read_commerce(spark, commerce_input_paths(base_dir))
    return SalesRefresh(spark, shared_dir(spark, "sales-refresh"), raw).run()


def replenishment_plan(spark, base_dir):
    s = Commerce(spark, base_dir).silver
    return D.replenishment_plan(s.products.clean, s.order_items.clean, s.orders.clean)


def cohort_retention(spark, base_dir):
    return D.cohort_retention(Commerce(spark, base_dir).silver.orders.clean)


def product_conversion(spark, base_dir):
    shop = Commerce(spark, base_dir)
    return D.product_conversion(shop.clicks(), shop.silver.order_items.clean, shop.silver.orders.clean)
