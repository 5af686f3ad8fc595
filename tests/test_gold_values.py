"""Values of the gold reports on small made-up rows."""

import datetime as dt

import pytest

from conftest import rows
from quarry.operators.quality import quality_metrics

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def at(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([
        ("O1", "C1", D1, at(1, 3), "Pune", "delivered", "web", False, 6000.0, 10.0),
        ("O2", "C1", D2, at(2, 12), "Pune", "cancelled", "app", True, 100.0, 0.0),
        ("O3", "C2", D1, at(1, 12), "Agra", "delivered", "web", False, 50.0, 5.0),
        ("O4", "C9", D1, at(1, 13), None, "delivered", None, False, None, None)],
        "order_id string, customer_id string, order_date date, order_ts timestamp, city string, order_status string, "
        "channel string, is_cancelled boolean, total_order_value double, discount_amount double")


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame([
        ("P1", "O1", at(1, 4), D1, "card", "gw", "failure", False, 100.0, 6000.0, 1),
        ("P2", "O1", at(1, 5), D1, "card", "gw", "success", True, 201.0, 6000.0, 2),
        ("P3", "O3", at(1, 13), D1, "card", "gw", "failure", False, None, 50.0, None),
        ("P4", "O2", at(2, 13), D2, "upi", None, "success", True, 5.0, 100.0, 0)],
        "payment_id string, order_id string, payment_ts timestamp, payment_date date, payment_method string, "
        "gateway string, payment_status_class string, is_successful_payment boolean, gateway_latency_ms double, "
        "amount double, risk_signal_count int")


@pytest.fixture(scope="module")
def delivery(spark):
    return spark.createDataFrame([
        ("O1", "assigned", at(1, 6)), ("O1", "assigned", at(1, 7)), ("O1", "delivered", at(1, 8)),
        ("O3", "assigned", at(1, 14)), ("O3", "delivered", at(1, 14, 30)), ("O2", "cancelled", at(2, 15))],
        "order_id string, event_name string, event_ts timestamp")


def test_quality_metrics_count_nulls_and_orphans(spark):
    parent = spark.createDataFrame([("a", None), ("b", "x")], "parent_id string, email string")
    child = spark.createDataFrame([("a",), ("z",), (None,)], "parent_id string")
    got = quality_metrics({"parents": parent, "children": child}, {"no_email": ("parents", "email")},
                          {"orphans": ("children", "parent_id", "parents")})
    assert dict(rows(got)) == {"parents_rows": 2, "no_email": 1, "children_rows": 3, "orphans": 2}
