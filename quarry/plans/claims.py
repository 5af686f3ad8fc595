"""Claims analytics: provider and member views, detection rules, summaries and feature tables.

Functions take the ``claims``, ``providers`` and ``members`` DataFrames; the
``*_job`` wrappers at the bottom read them from a folder of Parquet tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import global_row_number, top_k_per_group
from quarry.operators.stats import describe, exact_median, exact_quantiles, histogram, zscore_outliers
from quarry.session import shared_dir
from quarry.sources.files import read_table

AMOUNTS = ["total_billed_amount", "total_allowed_amount", "total_paid_amount"]


def provider_peer_benchmark(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Per provider totals, rank of mean bill within the specialty and ratio to the peer mean."""
    per = (claims.join(providers.select("provider_id", "provider_name", "specialty"), "provider_id")
           .groupBy("provider_id", "provider_name", "specialty").agg(
               F.count(F.lit(1)).alias("total_claims"),
               F.countDistinct("member_id").alias("total_patients"),
               F.sum("total_billed_amount").cast("decimal(28,2)").alias("total_billed"),
               F.avg(F.col("total_billed_amount").cast("double")).alias("avg_billed_per_claim"),
               F.sum("total_paid_amount").cast("decimal(28,2)").alias("total_paid")))
    w = Window.partitionBy("specialty").orderBy(F.col("avg_billed_per_claim").desc_nulls_last())
    peer = F.avg("avg_billed_per_claim").over(Window.partitionBy("specialty"))
    return (per.withColumn("cost_rank_in_specialty", F.rank().over(w).cast("int"))
            .withColumn("_peer", peer)
            .withColumn("cost_ratio_to_peer",
                        F.when(F.col("_peer") != 0, F.col("avg_billed_per_claim") / F.col("_peer")))
            .select("provider_id", "provider_name", "specialty", "total_claims", "total_patients", "total_billed",
                    "avg_billed_per_claim", "total_paid", "cost_rank_in_specialty", "cost_ratio_to_peer"))


def member_analytics(members: DataFrame, claims: DataFrame, as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """Per member: age (year boundaries crossed), claims, paid total, last claim, E diagnoses, stay.

    The mean stay is truncated toward zero, like an integer average in SQL Server.
    """
    stay = F.when(F.col("discharge_date").isNotNull(), F.datediff("discharge_date", "claim_date"))
    per = claims.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("total_paid_amount").cast("decimal(28,2)").alias("total_cost"),
        F.max("claim_date").alias("last_claim_date"),
        F.count_if(F.upper(F.col("diagnosis_code_1")).startswith("E")).alias("emergency_claims"),
        F.sum(stay).alias("_los_sum"), F.count(stay).alias("_los_n"))
    age = F.lit(as_of.year) - F.year("dob")
    return (members.join(per, "member_id", "left")
            .select("member_id", "state", "gender", age.cast("int").alias("age"),
                    F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"), "total_cost",
                    "last_claim_date", F.coalesce("emergency_claims", F.lit(0)).cast("long").alias("emergency_claims"),
                    F.when(F.col("_los_n") > 0, (F.col("_los_sum") / F.col("_los_n")).cast("int")).alias("avg_los")))


def suspicious_claims_by_specialty(claims: DataFrame, providers: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Claims billed more than ``threshold`` sample deviations above their specialty's mean."""
    df = (claims.join(providers.select("provider_id", "specialty").filter(F.col("specialty").isNotNull()),
                      "provider_id")
          .filter(F.col("total_billed_amount").isNotNull()))
    out = zscore_outliers(df, "total_billed_amount", by=["specialty"], threshold=threshold, sides="upper")
    return out.select("claim_id", "provider_id", "specialty", "total_billed_amount",
                      F.col("avg_value").alias("avg_billed"), F.col("std_value").alias("std_billed"), "z_score")


def claim_amount_outliers(claims: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Claims more than ``threshold`` sample deviations from the overall mean, either side."""
    df = claims.filter(F.col("total_billed_amount").isNotNull() & (F.col("total_billed_amount") >= 0))
    return zscore_outliers(df, "total_billed_amount", threshold=threshold).select(
        "claim_id", "total_billed_amount", "z_score")


def provider_totals(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Count, billed total and mean bill per provider name (names shared by providers merge)."""
    return (claims.join(providers.select("provider_id", "provider_name"), "provider_id")
            .groupBy("provider_name").agg(
                F.count(F.lit(1)).alias("total_claims"),
                F.sum("total_billed_amount").cast("decimal(28,2)").alias("total_billed"),
                F.avg(F.col("total_billed_amount").cast("double")).alias("avg_claim_amount"))
            .orderBy(F.col("total_billed").desc_nulls_last()))


def monthly_trend(df: DataFrame, date_col: str, amount_col: str, month_name: str = "claim_month") -> DataFrame:
    """Count and sum per ``yyyy-MM`` month of ``date_col``."""
    return (df.groupBy(F.date_format(date_col, "yyyy-MM").alias(month_name))
            .agg(F.count(F.lit(1)).alias("claim_count"),
                 F.sum(amount_col).cast("decimal(28,2)").alias("total_amount")))


def top_claims_per_provider(claims: DataFrame, providers: DataFrame, k: int = 3) -> DataFrame:
    top = top_k_per_group(claims.select("provider_id", "claim_id", "total_billed_amount"), ["provider_id"],
                          [F.col("total_billed_amount").desc_nulls_last(), F.col("claim_id")], k, "rank_num")
    return (top.join(providers.select("provider_id", "provider_name"), "provider_id", "left")
            .select("provider_id", "provider_name", "claim_id", "total_billed_amount",
                    F.col("rank_num").cast("int")))


def high_value_claims(claims: DataFrame, threshold: float = 2000) -> DataFrame:
    """Every claim billed over ``threshold`` with its rank (amount desc, id asc); no cap."""
    big = claims.filter(F.col("total_billed_amount") > threshold).select(
        "claim_id", "member_id", "provider_id", "claim_date", "claim_status", "total_billed_amount")
    ranked = global_row_number(big, [F.col("total_billed_amount").desc(), F.col("claim_id")], "value_rank")
    return ranked.select(F.col("value_rank").cast("int"), "claim_id", "member_id", "provider_id", "claim_date", "claim_status",
                         "total_billed_amount")


def duplicate_claims(claims: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of likely resubmissions: equal member, provider, first diagnosis and amount, 0..max_days apart.

    An equi-join on all four attributes (amount included) keeps each join
    group to the copies of one bill, so busy members and providers do not
    produce large groups; the date window is a residual condition.
    """
    keys = ["member_id", "provider_id", "diagnosis_code_1", "total_billed_amount"]
    base = claims.select("claim_id", "claim_date", *keys).dropna(subset=keys)
    a = base.alias("a")
    b = base.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    first_before = ((F.col("a.claim_date") < F.col("b.claim_date"))
                    | ((F.col("a.claim_date") == F.col("b.claim_date")) & (F.col("a.claim_id") < F.col("b.claim_id"))))
    gap = F.datediff(F.col("b.claim_date"), F.col("a.claim_date"))
    pairs = a.join(b, cond + [first_before, gap <= max_days], "inner")
    return pairs.select(F.col("a.claim_id").alias("first_claim_id"), F.col("b.claim_id").alias("second_claim_id"),
                        F.col("a.member_id").alias("member_id"), F.col("a.provider_id").alias("provider_id"),
                        gap.cast("int").alias("days_apart"))


def impossible_travel(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Member-days billed by providers in two or more states."""
    df = claims.join(providers.select("provider_id", "state").filter(F.col("state").isNotNull()), "provider_id")
    return (df.groupBy("member_id", "claim_date").agg(
        F.countDistinct("state").alias("state_count"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.count(F.lit(1)).alias("claim_count"))
        .filter(F.col("state_count") >= 2))


def high_velocity_providers(claims: DataFrame, limit: int = 50) -> DataFrame:
    """Provider-days with more than ``limit`` distinct patients."""
    return (claims.groupBy("provider_id", "claim_date").agg(
        F.countDistinct("member_id").alias("patients"), F.count(F.lit(1)).alias("claims"))
        .filter(F.col("patients") > limit))


def sorted_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """Replace a category (NULL -> Unknown) by its 0-based position among sorted distinct values.

    The code table holds one row per distinct category, a bounded dimension,
    so numbering it in one window is cheap; it joins back on the category.
    """
    filled = F.coalesce(F.col(col), F.lit("Unknown"))
    cats = df.select(filled.alias("_cat")).distinct()
    codes = cats.select("_cat", (F.row_number().over(Window.orderBy(
        F.col("_cat").cast("binary"))) - 1).cast("int").alias(out))
    return df.withColumn("_cat", filled).join(F.broadcast(codes), "_cat", "left").drop("_cat")


def claim_features(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Model features per claim, with provider and status categories as sorted-label codes."""
    df = claims.join(providers.select("provider_id", "specialty", "provider_type"), "provider_id", "left")
    df = (df.withColumn("log_billed_amount", F.log1p(F.col("total_billed_amount").cast("double")))
          .withColumn("days_since_admission",
                      F.coalesce(F.datediff("claim_date", "admission_date"), F.lit(0)).cast("int"))
          .withColumn("length_of_stay", F.datediff("discharge_date", "admission_date").cast("int"))
          .withColumn("is_high_value", F.when(F.col("total_billed_amount") > 2000, 1).otherwise(0))
          .withColumn("dx_count", (F.col("diagnosis_code_1").isNotNull().cast("int")
                                   + F.col("diagnosis_code_2").isNotNull().cast("int")
                                   + F.col("diagnosis_code_3").isNotNull().cast("int")).cast("int")))
    df = sorted_codes(df, "specialty", "specialty_code")
    df = sorted_codes(df, "provider_type", "provider_type_code")
    df = sorted_codes(df, "claim_status", "claim_status_code")
    return df


CLAIM_FEATURE_COLUMNS = ["claim_id", "log_billed_amount", "days_since_admission", "length_of_stay",
                         "is_high_value", "dx_count", "specialty_code", "provider_type_code", "claim_status_code"]


def anomaly_label(claims: DataFrame, q: float = 0.99) -> DataFrame:
    """1 if denied or billed above the interpolated ``q`` quantile (NULL bills take the median)."""
    median = exact_median(claims, "total_billed_amount")
    filled = claims.withColumn("billed_amount", F.coalesce(F.col("total_billed_amount").cast("double"),
                                                           F.lit(median).cast("double")))
    threshold = exact_quantiles(filled, "billed_amount", [q])[0]
    return (filled.withColumn("threshold", F.lit(threshold).cast("double"))
            .withColumn("is_anomaly", F.when((F.col("claim_status") == "DENIED")
                                             | (F.col("billed_amount") > F.col("threshold")), 1).otherwise(0)))


def class_shares(labelled: DataFrame, label: str = "is_anomaly") -> DataFrame:
    """Share of each class."""
    total = F.sum("n").over(Window.partitionBy())
    return (labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share", F.col("n") / total))


def impute(df: DataFrame, numeric: list[str], text: list[str], strategy: str = "median") -> DataFrame:
    """Fill numeric NULLs with the exact median (or mean) and text NULLs with ``Unknown``."""
    out = df
    for c in numeric:
        if strategy == "median":
            stat = exact_median(df, c)
        else:
            stat = df.agg(F.avg(c)).first()[0]
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(stat).cast("double")))
    for c in text:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("Unknown")))
    return out


def standard_scale(train: DataFrame, df: DataFrame, cols: dict[str, str]) -> tuple[DataFrame, dict]:
    """Centre and scale by the training rows' mean and population deviation (sd 0 gives 0)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__m"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s")]
    stats = train.agg(*aggs).first().asDict()
    out = df
    params = {}
    for c, name in cols.items():
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        params[c] = (m, s)
        scaled = F.when(F.lit(s) == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
        out = out.withColumn(name, F.when(F.col(c).isNotNull(), scaled))
    return out, params


def hash_split(df: DataFrame, key: str, share: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Seeded, repeatable holdout: a row's side depends only on its key and the seed."""
    bucket = F.pmod(F.xxhash64(F.col(key).cast("long"), F.lit(seed).cast("long")), F.lit(1_000_000))
    return df.withColumn(name, F.when(bucket < int(share * 1_000_000), "test").otherwise("train"))


# ---------------------------------------------------------------- folder jobs

def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "claims"), read_table(spark, base_dir, "providers"),
            read_table(spark, base_dir, "members"))


def provider_peer_benchmark_job(spark, base_dir):
    c, p, _ = _tables(spark, base_dir)
    return provider_peer_benchmark(c, p)


def member_analytics_job(spark, base_dir):
    c, _, m = _tables(spark, base_dir)
    return member_analytics(m, c)


def suspicious_claims_by_specialty_job(spark, base_dir):
    c, p, _ = _tables(spark, base_dir)
    return suspicious_claims_by_specialty(c, p)


def claim_amount_outliers_job(spark, base_dir):
    return claim_amount_outliers(read_table(spark, base_dir, "claims"))


def provider_totals_job(spark, base_dir):
    c, p, _ = _tables(spark, base_dir)
    return provider_totals(c, p)


def monthly_claim_trend_job(spark, base_dir):
    return monthly_trend(read_table(spark, base_dir, "claims"), "claim_date", "total_billed_amount")


def top_claims_per_provider_job(spark, base_dir):
    c, p, _ = _tables(spark, base_dir)
    return top_claims_per_provider(c, p)


def high_value_claims_job(spark, base_dir):
    return high_value_claims(read_table(spark, base_dir, "claims"))


def duplicate_claims_job(spark, base_dir):
    return duplicate_claims(read_table(spark, base_dir, "claims"))


def impossible_travel_job(spark, base_dir):
    c, p, _ = _tables(spark, base_dir)
    return impossible_travel(c, p)


def high_velocity_providers_job(spark, base_dir):
    return high_velocity_providers(read_table(spark, base_dir, "claims"))


def flagged_claims_union_job(spark, base_dir):
    """One row per claim flagged by any detection rule, with the sorted rule names."""
    c, p, _ = _tables(spark, base_dir)
    flagged = (suspicious_claims_by_specialty(c, p).select("claim_id", F.lit("specialty_outlier").alias("rule"))
               .unionByName(claim_amount_outliers(c).select("claim_id", F.lit("amount_outlier").alias("rule")))
               .unionByName(duplicate_claims(c).select(F.col("second_claim_id").alias("claim_id"),
                                                       F.lit("duplicate").alias("rule")))
               .unionByName(high_value_claims(c).select("claim_id", F.lit("high_value").alias("rule"))))
    return flagged.groupBy("claim_id").agg(F.array_sort(F.collect_set("rule")).alias("rules"))


def claim_features_job(spark, base_dir):
    c, p, _ = _tables(spark, base_dir)
    return claim_features(c, p).select(*CLAIM_FEATURE_COLUMNS)


def claim_anomaly_label_job(spark, base_dir, report_dir: str | None = None):
    """Every claim's label; the share of each class is stored in ``report_dir``."""
    labelled = anomaly_label(read_table(spark, base_dir, "claims"))
    class_shares(labelled).write.parquet(report_dir or shared_dir(spark, "claim_class_shares"))
    return labelled.select("claim_id", "billed_amount", "threshold", "is_anomaly")


def describe_claim_amounts_job(spark, base_dir):
    return describe(read_table(spark, base_dir, "claims"), AMOUNTS)


def claim_amount_histogram_job(spark, base_dir, bins: int = 30):
    return histogram(read_table(spark, base_dir, "claims"), "total_billed_amount", bins)


def impute_features_job(spark, base_dir, strategy: str = "median"):
    c = read_table(spark, base_dir, "claims")
    df = c.select("claim_id", F.col("total_billed_amount").cast("double").alias("total_billed_amount"),
                  F.datediff("claim_date", "admission_date").cast("double").alias("admission_gap_days"),
                  F.datediff("discharge_date", "admission_date").cast("double").alias("length_of_stay"),
                  "diagnosis_code_2", "diagnosis_code_3")
    return impute(df, ["total_billed_amount", "admission_gap_days", "length_of_stay"],
                  ["diagnosis_code_2", "diagnosis_code_3"], strategy)


def label_encode_job(spark, base_dir):
    m = read_table(spark, base_dir, "members").select("member_id", "gender", "state", "plan_type")
    for col in ["gender", "state", "plan_type"]:
        m = sorted_codes(m, col, f"{col}_code")
    return m.select("member_id", "gender_code", "state_code", "plan_type_code")


def one_hot_encode_job(spark, base_dir):
    m = read_table(spark, base_dir, "members").select("member_id", "plan_type")
    coded = sorted_codes(m, "plan_type", "_code")
    n_cats = m.select(F.coalesce("plan_type", F.lit("Unknown"))).distinct().count()
    onehot = F.transform(F.sequence(F.lit(0), F.lit(n_cats - 1)),
                         lambda i: F.when(i == F.col("_code"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return coded.select("member_id", F.coalesce("plan_type", F.lit("Unknown")).alias("plan_type"),
                        onehot.alias("plan_type_onehot"))


def standard_scale_job(spark, base_dir):
    c = read_table(spark, base_dir, "claims")
    train = c.filter(F.col("claim_id") % 5 != 0)
    out, _ = standard_scale(train, c, {"total_allowed_amount": "allowed_scaled", "total_paid_amount": "paid_scaled"})
    return out.select("claim_id", "allowed_scaled", "paid_scaled")


def train_test_split_job(spark, base_dir, share: float = 0.2, seed: int = 42):
    return hash_split(read_table(spark, base_dir, "claims").select("claim_id"), "claim_id", share, seed)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Statements of what several claims queries return, over tables registered
# under their own names; the test suite compares the Spark jobs with them.

PROVIDER_TOTALS_SQL = """
SELECT p.provider_name, count(*) AS total_claims,
       CAST(sum(c.total_billed_amount) AS DECIMAL(28,2)) AS total_billed,
       avg(CAST(c.total_billed_amount AS DOUBLE)) AS avg_claim_amount
FROM claims c JOIN providers p ON c.provider_id = p.provider_id
GROUP BY p.provider_name
"""

MONTHLY_CLAIM_TREND_SQL = """
SELECT strftime(claim_date, '%Y-%m') AS claim_month, count(*) AS claim_count,
       CAST(sum(total_billed_amount) AS DECIMAL(28,2)) AS total_amount
FROM claims GROUP BY 1
"""

HIGH_VALUE_CLAIMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_billed_amount DESC, claim_id) AS INTEGER) AS value_rank,
       claim_id, member_id, provider_id, claim_date, claim_status, total_billed_amount
FROM claims WHERE total_billed_amount > 2000
"""

DUPLICATE_CLAIMS_SQL = """
SELECT a.claim_id AS first_claim_id, b.claim_id AS second_claim_id, a.member_id, a.provider_id,
       CAST(b.claim_date - a.claim_date AS INTEGER) AS days_apart
FROM claims a JOIN claims b
  ON a.member_id = b.member_id AND a.provider_id = b.provider_id
 AND a.diagnosis_code_1 = b.diagnosis_code_1 AND a.total_billed_amount = b.total_billed_amount
 AND (a.claim_date < b.claim_date OR (a.claim_date = b.claim_date AND a.claim_id < b.claim_id))
 AND b.claim_date - a.claim_date <= 3
"""

IMPOSSIBLE_TRAVEL_SQL = """
SELECT c.member_id, c.claim_date, count(DISTINCT p.state) AS state_count,
       list_sort(list_distinct(list(p.state))) AS states, count(*) AS claim_count
FROM claims c JOIN providers p ON c.provider_id = p.provider_id
WHERE p.state IS NOT NULL
GROUP BY c.member_id, c.claim_date HAVING count(DISTINCT p.state) >= 2
"""

HIGH_VELOCITY_PROVIDERS_SQL = """
SELECT provider_id, claim_date, count(DISTINCT member_id) AS patients, count(*) AS claims
FROM claims GROUP BY provider_id, claim_date HAVING count(DISTINCT member_id) > 50
"""

TOP_CLAIMS_PER_PROVIDER_SQL = """
SELECT r.provider_id, p.provider_name, r.claim_id, r.total_billed_amount, CAST(r.rank_num AS INTEGER) AS rank_num
FROM (SELECT provider_id, claim_id, total_billed_amount,
             row_number() OVER (PARTITION BY provider_id
                                ORDER BY total_billed_amount DESC NULLS LAST, claim_id) AS rank_num
      FROM claims) r
LEFT JOIN providers p ON r.provider_id = p.provider_id
WHERE r.rank_num <= 3
"""

MEMBER_ANALYTICS_SQL = """
SELECT m.member_id, m.state, m.gender, CAST(2025 - year(m.dob) AS INTEGER) AS age,
       count(c.claim_id) AS claim_count, CAST(sum(c.total_paid_amount) AS DECIMAL(28,2)) AS total_cost,
       max(c.claim_date) AS last_claim_date,
       count(*) FILTER (WHERE upper(c.diagnosis_code_1) LIKE 'E%') AS emergency_claims,
       CAST(trunc(avg(c.discharge_date - c.claim_date)) AS INTEGER) AS avg_los
FROM members m LEFT JOIN claims c ON m.member_id = c.member_id
GROUP BY m.member_id, m.state, m.gender, m.dob
"""

CLAIM_AMOUNT_OUTLIERS_SQL = """
WITH s AS (SELECT avg(CAST(total_billed_amount AS DOUBLE)) AS m, stddev_samp(CAST(total_billed_amount AS DOUBLE)) AS sd
           FROM claims WHERE total_billed_amount >= 0)
SELECT claim_id, total_billed_amount, (CAST(total_billed_amount AS DOUBLE) - m) / sd AS z_score
FROM claims, s
WHERE total_billed_amount >= 0 AND sd > 0 AND abs((CAST(total_billed_amount AS DOUBLE) - m) / sd) > 3
"""

PROVIDER_PEER_BENCHMARK_SQL = """
WITH per AS (
  SELECT c.provider_id, p.provider_name, p.specialty, count(*) AS total_claims,
         count(DISTINCT c.member_id) AS total_patients,
         CAST(sum(c.total_billed_amount) AS DECIMAL(28,2)) AS total_billed,
         avg(CAST(c.total_billed_amount AS DOUBLE)) AS avg_billed_per_claim,
         CAST(sum(c.total_paid_amount) AS DECIMAL(28,2)) AS total_paid
  FROM claims c JOIN providers p ON c.provider_id = p.provider_id
  GROUP BY c.provider_id, p.provider_name, p.specialty)
SELECT *, CAST(rank() OVER (PARTITION BY specialty ORDER BY avg_billed_per_claim DESC NULLS LAST) AS INTEGER)
          AS cost_rank_in_specialty,
       CASE WHEN avg(avg_billed_per_claim) OVER (PARTITION BY specialty) <> 0
            THEN avg_billed_per_claim / avg(avg_billed_per_claim) OVER (PARTITION BY specialty) END
          AS cost_ratio_to_peer
FROM per
"""
