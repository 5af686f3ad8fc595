import pytest
from pyspark.sql import functions as F
from quarry.plans.commerce import jobs as J


@pytest.fixture(scope="module")
def shop(spark, small):
    return J.Commerce(spark, small)


ENTITIES = {"customer": ("shop_customers", "customers"), "product": ("shop_products", "products"),
            "order": ("shop_orders", "orders"), "order_item": ("order_lines", "order_items"),
            "payment": ("payment_events", "payments"), "delivery_event": ("delivery_events", "delivery_events")}
KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id",
        "payments": "payment_id", "delivery_events": "delivery_event_id"}


def test_every_input_row_ends_clean_or_quarantined(shop):
    q = {r.entity_name: r.n for r in shop.silver.quarantine().groupBy("entity_name").agg(F.count("*").alias("n")).collect()}
    tables = shop.silver.tables()
    for entity, (raw_name, clean_name) in ENTITIES.items():
        assert shop.raw[raw_name].count() == tables[clean_name].count() + q.get(entity, 0), entity


def test_clean_tables_have_one_row_per_key(shop):
    for name, df in shop.silver.tables().items():
        key = KEYS[name]
        assert df.count() == df.select(key).distinct().count(), name


def test_order_fact_city_falls_back_to_customer(shop):
    fact = shop.fact()
    assert fact.filter(F.col("city").isNull()).count() == 0
    assert fact.count() == shop.silver.orders.clean.count()
