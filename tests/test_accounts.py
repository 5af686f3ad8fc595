import datetime as dt

import numpy as np
import pytest

from quarry.plans.commerce import accounts, jobs


def _at(hour):
    return dt.datetime(2024, 5, 1, hour)


def test_orders_are_credited_to_the_last_visit(spark):
    # Made-up visits: two at one time (the larger id counts), one at the time of an order, one without a source.
    clicks = spark.createDataFrame(
        [("C1", "E1", _at(1), "Mail "), ("C1", "E2", _at(1), "search"), ("C1", "E2", _at(1), "search"), ("C1", "E3", _at(5), "ads"),
         ("C2", "E4", _at(3), " "), ("C1", "E5", None, "never")], "customer_id string, event_id string, event_ts timestamp, utm_source string")
    orders = spark.createDataFrame(
        [("O1", "C1", _at(2), 10.0, False), ("O2", "C1", _at(5), 20.0, False), ("O3", "C2", _at(2), 5.0, False),
         ("O4", "C2", _at(4), 5.0, False), ("O5", "C1", _at(9), 99.0, True)],
        "order_id string, customer_id string, order_ts timestamp, total_order_value double, is_cancelled boolean")
    got = {r.utm_source: (r.orders, r.customers, r.revenue, r.revenue_share) for r in accounts.campaign_revenue(orders, clicks).collect()}
    assert got == {"search": (1, 1, 10.0, 0.25), "ads": (1, 1, 20.0, 0.5), "(no visit)": (1, 1, 5.0, 0.125), "(unknown)": (1, 1, 5.0, 0.125)}


def test_reconciliation_names_what_is_due(spark):
    orders = spark.createDataFrame([(f"O{i}", "C1", 10.0, i in (1, 2)) for i in range(1, 7)],
                                   "order_id string, customer_id string, total_order_value double, is_cancelled boolean")
    payments = spark.createDataFrame(
        [("O1", 10.0, True), ("O2", 10.0, False), ("O3", 4.0, True), ("O3", 6.0, True), ("O5", 9.99, True), ("O6", 11.0, True), ("X", 1.0, True)],
        "order_id string, amount double, is_successful_payment boolean")
    got = {r.order_id: (r.outcome, r.difference) for r in accounts.payment_reconciliation(orders, payments).collect()}
    assert got == {"O1": ("refund_due", 10.0), "O2": ("settled", 0.0), "O3": ("settled", 0.0), "O4": ("unpaid", -10.0),
                   "O5": ("underpaid", -0.01), "O6": ("overpaid", 1.0)}


def test_segments_are_nearest_centres_and_repeat(spark, small):
    found = [jobs.customer_segments(spark, small).orderBy("customer_id").toPandas() for _ in range(2)]
    assert found[0]["segment"].equals(found[1]["segment"])
    table = found[0]
    points = table[["spend_scaled", "recency_scaled"]].to_numpy()
    centres = table.groupby("segment")[["centre_spend", "centre_recency"]].first().to_numpy()
    assert len(centres) == 5 and (np.diff(centres[:, 0]) <= 0).all()
    distance = np.linalg.norm(points[:, None] - centres, axis=2)
    own = distance[np.arange(len(points)), table["segment"] - 1]
    assert (own <= distance.min(1) + 0.01).all()
    assert (own**2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("buyers", [0, 1, 3])
def test_few_customers_give_few_segments(spark, buyers):
    c360 = spark.createDataFrame([(f"C{i}", 1, 10.0**i, i) for i in range(buyers)] + [("C9", 0, 0.0, None)],
                                 "customer_id string, total_orders long, customer_lifetime_value double, days_since_last_order int")
    assert accounts.customer_segments(c360).select("segment").distinct().count() == buyers
