"""Reports that follow orders to their source, their payments and their customers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.operators.scan import LastValue, segmented_scan
from quarry.session import cut_lineage

UNKNOWN_SOURCE = "(unknown)"
NO_VISIT = "(no visit)"


def campaign_revenue(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Orders, customers and revenue by the traffic source of the customer's last visit up to the order.

    Visits and orders of a customer are put in order of time and the last source is carried forward, in
    a scan that splits busy customers over tasks.
    """
    source = F.lower(F.trim("utm_source"))
    visits = (clicks.where("event_ts is not null").groupBy("customer_id", "event_id", "event_ts").agg(F.max(source).alias("source"))
              .select("customer_id", F.col("event_ts").alias("at"), F.lit(0).alias("is_order"), F.col("event_id").alias("id"),
                      F.when(F.col("source") != "", F.col("source")).otherwise(F.lit(UNKNOWN_SOURCE)).alias("source"),
                      F.lit(None).cast("double").alias("value")))
    bought = orders.where(~F.coalesce("is_cancelled", F.lit(False))).select(
        "customer_id", F.col("order_ts").alias("at"), F.lit(1).alias("is_order"), F.col("order_id").alias("id"),
        F.lit(None).cast("string").alias("source"), F.col("total_order_value").cast("double").alias("value"))
    credited = segmented_scan(visits.union(bought), "customer_id", ["at", "is_order", "id"], "source", LastValue(True),
                              "utm_source", StringType()).where("is_order = 1")
    per = credited.groupBy(F.coalesce("utm_source", F.lit(NO_VISIT)).alias("utm_source")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
    total = F.sum("value").over(Window.partitionBy())
    return per.withColumn("revenue_share", F.when(total != 0, F.col("value") / total).otherwise(F.lit(0.0))).select(
        "utm_source", "orders", "customers", F.round("value", 2).alias("revenue"), "revenue_share")


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's expected and successfully paid amount, and what is to be done about a difference."""
    paid = payments.where("is_successful_payment").groupBy("order_id").agg(
        F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    cancelled = F.coalesce("is_cancelled", F.lit(False))
    expected = F.when(cancelled, F.lit(0.0)).otherwise(F.coalesce(F.col("total_order_value").cast("double"), F.lit(0.0)))
    both = orders.join(paid, "order_id", "left").select(
        "order_id", "customer_id", cancelled.alias("cancelled"), expected.alias("expected_amount"),
        F.round(F.coalesce(F.col("paid").cast("double"), F.lit(0.0)), 2).alias("paid_amount"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("successful_payments"))
    outcome = (F.when(F.col("cancelled") & (F.col("paid_amount") > 0), "refund_due").when(F.col("difference") == 0, "settled")
               .when(F.col("paid_amount") == 0, "unpaid").when(F.col("difference") < 0, "underpaid").otherwise("overpaid"))
    return both.withColumn("difference", F.round(F.col("paid_amount") - F.col("expected_amount"), 2)).select(
        "order_id", "customer_id", "expected_amount", "paid_amount", "successful_payments", "difference", outcome.alias("outcome"))


def customer_segments(c360: DataFrame, segments: int = 5, seed: int = 42) -> DataFrame:
    """Buying customers in ``segments`` k-means groups by spend and time since the last order.

    Segments are numbered from the highest spending. Customers are dealt out by their id and sorted
    before the fit, so that running again starts from the same centres.
    """
    buyers = c360.where("total_orders > 0").select(
        "customer_id", F.log1p("customer_lifetime_value").alias("spend"), F.col("days_since_last_order").cast("double").alias("recency"))
    buyers = cut_lineage(buyers)
    m = buyers.agg(*[f(c).alias(f"{n}_{c}") for c in ("spend", "recency") for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()

    def scaled(name: str):
        mean, deviation = m[f"mean_{name}"], m[f"sd_{name}"]
        return (F.col(name) - mean) / deviation if deviation else F.lit(0.0)

    tasks = int(buyers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = buyers.select("customer_id", scaled("spend").alias("spend_scaled"), scaled("recency").alias("recency_scaled"))
    points = cut_lineage(VectorAssembler(inputCols=["spend_scaled", "recency_scaled"], outputCol="point").transform(
        points.repartition(tasks, "customer_id").sortWithinPartitions("customer_id")))
    segments = min(segments, points.select("point").distinct().limit(segments).count())
    if segments < 2:
        grouped = points.withColumn("cluster", F.lit(0))
    else:
        model = KMeans(k=segments, seed=seed, maxIter=300, tol=1e-5, featuresCol="point", predictionCol="cluster").fit(points)
        grouped = model.transform(points)
    centres = grouped.groupBy("cluster").agg(F.avg("spend_scaled").alias("centre_spend"), F.avg("recency_scaled").alias("centre_recency"))
    number = F.row_number().over(Window.orderBy(F.desc("centre_spend"), "centre_recency"))
    return grouped.join(centres.withColumn("segment", number), "cluster").select(
        "customer_id", "spend_scaled", "recency_scaled", "segment", "centre_spend", "centre_recency")
