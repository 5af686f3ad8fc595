"""Checked customers and their export."""

from quarry.plans.commerce.validation import export_validation, validate_customers
from quarry.session import shared_dir


def test_every_failed_rule_is_listed_and_counted(spark):
    # Made up: one good customer, a repeated id, and rows that break several rules at once.
    raw = spark.createDataFrame([
        ("C10001", "ann", "lee", "Ann@x.org ", "2024-01-02"), (" c10002", "bo", None, "bo@x.org", "2024-01-02"),
        ("C10002", None, " ", "bo@x.org", "01-02-2024"), (None, "cy", "", "no address", "never"),
    ], "customer_id string, first_name string, last_name string, email string, signup_date string")
    out = shared_dir(spark, "test-validation")
    rows = export_validation(validate_customers(raw), out).collect()
    assert sorted((r["customer_id"] or "", r["name"], r["errors"], r["is_valid"]) for r in rows) == [
        ("", "Cy", "missing_customer_id; invalid_email; invalid_signup_date", False),
        ("C10001", "Ann Lee", "", True), ("C10002", "", "duplicate_customer_id; missing_name", False),
        ("C10002", "Bo", "duplicate_customer_id", False)]
    assert tuple(spark.read.parquet(f"{out}/counts").first()) == (1, 3)
    assert spark.read.option("header", True).csv(f"{out}/good_csv").count() == 1
    assert spark.read.option("header", True).csv(f"{out}/bad_csv").count() == 3
