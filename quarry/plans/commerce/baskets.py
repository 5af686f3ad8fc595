"""Product pairs that are often bought together, from clean order items.

Two passes: the first counts single products, and only those frequent enough go into the second, which
counts the pairs of each order. Larger sets are never built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


def _counted_pairs(items: DataFrame, min_support: float) -> DataFrame:
    """Frequent pairs ``item_a`` < ``item_b`` with ``support``, and that of each product in ``sa`` and ``sb``."""
    bought = stored(items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct(), "baskets")
    orders = bought.select("order_id").distinct().count()
    least = math.ceil(min_support * orders)
    single = bought.groupBy("product_id").count().where(F.col("count") >= least).select("product_id", (F.col("count") / orders).alias("s"))
    baskets = (bought.join(single.select("product_id"), "product_id").groupBy("order_id")
               .agg(F.array_sort(F.collect_list("product_id")).alias("items")).where(F.size("items") > 1))
    first = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = first.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    frequent = pairs.groupBy("item_a", "item_b").count().where(F.col("count") >= least)
    return (frequent.select("item_a", "item_b", (F.col("count") / orders).alias("support"))
            .join(single.select(F.col("product_id").alias("item_a"), F.col("s").alias("sa")), "item_a")
            .join(single.select(F.col("product_id").alias("item_b"), F.col("s").alias("sb")), "item_b"))


def _first(rows: DataFrame, order: list, top: int, rank: str) -> DataFrame:
    return rows.orderBy(*order).limit(top).withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def association_rules(items: DataFrame, min_support: float = 0.003, min_confidence: float = 0.2,
                      min_lift: float = 3.0, top: int = 10) -> DataFrame:
    """Single-item rules X -> Y (both directions) passing all thresholds; the ``top`` by lift."""
    pairs = _counted_pairs(items, min_support)
    both = pairs.select(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), "support", "sa", "sb").union(
        pairs.select("item_b", "item_a", "support", "sb", "sa"))
    rules = both.withColumn("confidence", F.col("support") / F.col("sa")).withColumn("lift", F.col("support") / (F.col("sa") * F.col("sb")))
    rules = rules.where((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift))
    order = [F.col("lift").desc(), F.col("support").desc(), F.col("antecedent"), F.col("consequent")]
    return _first(rules, order, top, "rule_rank").select("rule_rank", "antecedent", "consequent", "support", "confidence", "lift")


def frequent_pairs(items: DataFrame, min_support: float = 0.003, min_confidence: float = 0.2,
                   min_lift: float = 3.0, top: int = 10) -> DataFrame:
    """Unordered pairs with support and lift over the thresholds and one direction confident enough."""
    pairs = _counted_pairs(items, min_support)
    lift = F.col("support") / (F.col("sa") * F.col("sb"))
    confidence = F.col("support") / F.least("sa", "sb")
    order = [F.col("support").desc(), F.col("item_a"), F.col("item_b")]
    return _first(pairs.where((lift >= min_lift) & (confidence >= min_confidence)), order, top, "pair_rank").select(
        "pair_rank", "item_a", "item_b", "support")
