"""Demand reports and customer erasure on small made-up rows."""

import datetime as dt

import pytest

from conftest import rows
from quarry.plans.commerce import demand as D
from quarry.plans.commerce.erasure import TABLES, erase_customers

ORDERS = "order_id string, customer_id string, order_ts timestamp, is_cancelled boolean, total_order_value double"


def order(spark, *listed):
    return spark.createDataFrame(listed, ORDERS).selectExpr("*", "to_date(order_ts) AS order_date")


def at(year, month, day=1, hour=0):
    return dt.datetime(year, month, day, hour)


def test_replenishment_orders_no_unit_too_many(spark):
    # The window holds the 90 days before the first of January; O3 lies before it, O4 on that day, O5 is cancelled.
    orders = order(spark, ("O1", "C1", at(2025, 10, 3), False, 1.0), ("O2", "C1", at(2025, 12, 31, 23), None, 1.0),
                   ("O3", "C1", at(2025, 10, 2, 23), False, 1.0), ("O4", "C1", at(2026, 1, 1), False, 1.0), ("O5", "C1", at(2025, 12, 1), True, 1.0))
    items = spark.createDataFrame(
        [("O1", "P1", 50), ("O2", "P1", 40), ("O3", "P1", 7), ("O4", "P1", 7), ("O5", "P1", 7), ("O1", "P2", 91), ("O1", "P3", 90), ("O1", "P5", 9)],
        "order_id string, product_id string, quantity int")
    products = spark.createDataFrame(
        [("P1", "n", True, 0, 0.335), ("P2", "n", True, -5, 2.0), ("P3", None, True, 29, None), ("P4", "n", True, 8, 1.0), ("P5", "n", False, 0, 1.0)],
        "product_id string, warehouse_region string, is_active boolean, available_qty int, cost double")
    assert rows(D.replenishment_plan(products, items, orders)) == [
        ("P1", "n", 0, 90, 0.0, 30, 10.05), ("P2", "n", 0, 91, 0.0, 31, 62.0), ("P3", None, 29, 90, 29.0, 1, None), ("P4", "n", 8, 0, None, 0, 0.0)]


def test_cohorts_keep_their_empty_months(spark):
    orders = order(spark, ("O1", "C1", at(2025, 1, 31), False, 10.0), ("O2", "C1", at(2025, 1, 2), False, 5.0), ("O3", "C2", at(2025, 1, 9), None, None),
                   ("O4", "C2", at(2025, 3, 9), False, 1.0), ("O5", "C3", at(2025, 3, 9), False, 4.0), ("O6", "C4", at(2025, 2, 9), True, 4.0))
    assert rows(D.cohort_retention(orders)) == [
        ("2025-01", 0, 2, 2, 1.0, 15.0, 7.5), ("2025-01", 1, 2, 0, 0.0, 0.0, 7.5), ("2025-01", 2, 2, 1, 0.5, 1.0, 8.0), ("2025-03", 0, 1, 1, 1.0, 4.0, 4.0)]


def test_only_what_follows_the_first_view_converts(spark):
    clicks = spark.createDataFrame(
        [("C1", " p1", "View", at(2025, 1, 5)), ("C1", "P1", "view", at(2025, 1, 9)), ("C1", "P1", "add_to_cart", at(2025, 1, 5)),
         ("C2", "P1", "view", at(2025, 1, 5)), ("C2", "P1", "add_to_cart", at(2025, 1, 4)), ("C3", "P1", "view", at(2025, 1, 5)),
         ("C4", "P1", "add_to_cart", at(2025, 1, 5)), ("C4", "P1", "view", None), ("C4", None, "view", at(2025, 1, 5)), ("C4", "P2", "view", at(2025, 1, 5))],
        "customer_id string, product_id string, event_type string, event_ts timestamp")
    orders = order(spark, ("O1", "C1", at(2025, 1, 5), False, 0.0), ("O2", "C2", at(2025, 1, 4), False, 0.0), ("O3", "C3", at(2025, 1, 6), True, 0.0),
                   ("O4", "C1", at(2025, 2, 5), False, 0.0), ("O5", "C9", at(2025, 2, 5), False, 0.0))
    items = spark.createDataFrame([("O1", "P1", 1.5), ("O1", "P1", 1.5), ("O2", "P1", 9.0), ("O3", "P1", 9.0), ("O4", "P1", 4.0), ("O5", "P1", 9.0)],
                                  "order_id string, product_id string, net_item_amount double")
    assert rows(D.product_conversion(clicks, items, orders)) == [("P1", 3, 1, 1, pytest.approx(1 / 3), 7.0), ("P2", 1, 0, 0, 0.0, 0.0)]


def test_erasure_takes_all_rows_of_an_order_and_nothing_else(spark, tmp_path):
    by_order = [("O1", 1), (" o1 ", 1), ("O2", 1), ("O2", 1), (None, 1)]
    listed = {
        "shop_customers": ([(" c1", 1), ("C2", 1), ("C2", 1), (None, 1)], "customer_id string, n int"),
        "shop_orders": ([("O1", "c1 "), ("o1", "C2"), ("O2", "C2"), (None, "C1"), (None, None)], "order_id string, customer_id string"),
        **{name: (by_order, "order_id string, n int") for name in ("order_lines", "payment_events", "delivery_events")},
        "clickstream_logs": ([("C2", {"a": "b"}), ("C1", None)], "customer_id string, attributes map<string,string>"),
        "fraud_reference": ([(" Customer_Id", "c1"), ("city", "C1"), ("customer_id", None)], "reference_type string, reference_value string")}
    tables = {name: spark.createDataFrame(*table) for name, table in listed.items()}
    asked = spark.createDataFrame([("C1 ",), (None,), ("C77",)], "id string")
    first = {r[0]: r[1:] for r in rows(erase_customers(spark, tables, asked, str(tmp_path / "first")))}
    assert first == {"shop_customers": (4, 1, 3), "shop_orders": (5, 3, 2), "order_lines": (5, 2, 3), "payment_events": (5, 2, 3),
                     "delivery_events": (5, 2, 3), "clickstream_logs": (2, 1, 1), "fraud_reference": (3, 1, 2)}
    stored = {name: spark.read.parquet(str(tmp_path / "first" / name)) for name in TABLES}
    assert rows(stored["order_lines"]) == [("O2", 1), ("O2", 1), (None, 1)] and rows(stored["shop_orders"]) == [("O2", "C2"), (None, None)]
    assert all(r[2] == 0 for r in rows(erase_customers(spark, stored, asked, str(tmp_path / "second"))))
