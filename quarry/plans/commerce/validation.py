"""Rule-list validation of landed customers with good/bad CSV export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.plans.commerce.silver import SIGNUP_DATE_FORMATS
from quarry.sources.files import write_csv

# Rules in reporting order.
RULES = ["missing_customer_id", "duplicate_customer_id", "missing_name", "invalid_email", "invalid_signup_date"]


def validate_customers(raw: DataFrame) -> DataFrame:
    """One row per landed row with every failed rule, in order, joined by ``; ``.

    Repeated ids are found with a per-id count (an aggregate joined back on
    the id), not a window, so a very common id does not gather in one task.
    """
    df = raw.select(C.clean_id("customer_id").alias("customer_id"),
                    F.concat_ws(" ", F.filter(F.array(C.title("first_name"), C.title("last_name")),
                                              lambda x: x.isNotNull() & (x != ""))).alias("name"),
                    F.lower(F.trim("email")).alias("email"),
                    C.parse_date("signup_date", SIGNUP_DATE_FORMATS).alias("signup_date"))
    counts = (df.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
    df = df.join(counts, "customer_id", "left")
    checks = [
        F.col("customer_id").isNull() | (F.col("customer_id") == ""),
        F.col("_n").isNotNull(),
        F.col("name") == "",
        F.col("email").isNull() | ~F.coalesce(F.col("email").rlike(C.EMAIL_PATTERN), F.lit(False)),
        F.col("signup_date").isNull(),
    ]
    failed = F.array_compact(F.array(*[F.when(ch, F.lit(rule)) for rule, ch in zip(RULES, checks)]))
    return (df.withColumn("errors", F.array_join(failed, "; "))
            .withColumn("is_valid", F.col("errors") == "")
            .select("customer_id", "name", "email", "signup_date", "errors", "is_valid"))


def export_validation(checked: DataFrame, out_dir: str) -> DataFrame:
    """Write good and bad rows as header CSV, and how many there are of each; returns the checked rows read back."""
    stored = os.path.join(out_dir, "checked")
    checked.write.mode("overwrite").parquet(stored)
    rows = checked.sparkSession.read.parquet(stored)
    rows.agg(F.count_if("is_valid").alias("good_rows"), F.count_if(~F.col("is_valid")).alias("bad_rows")).write.parquet(os.path.join(out_dir, "counts"))
    write_csv(rows.filter(F.col("is_valid")).drop("errors"), os.path.join(out_dir, "good_csv"))
    write_csv(rows.filter(~F.col("is_valid")), os.path.join(out_dir, "bad_csv"))
    return rows
