"""Claims reviews that combine several tables: investigation list, readmissions and plan history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import global_row_number
from quarry.plans import claims as checks
from quarry.sources.files import read_table

CHECKS = ["duplicate", "travel", "burst", "outlier"]


def flagged_claims(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """``claim_id`` and the ``check`` that flags it: resubmissions, travel, busy days and high bills."""
    by_check = {
        "duplicate": checks.duplicate_claims(claims).select(F.col("second_claim_id").alias("claim_id")),
        "travel": claims.join(providers.where("state is not null").select("provider_id"), "provider_id", "left_semi")
        .join(checks.impossible_travel(claims, providers), ["member_id", "claim_date"], "left_semi"),
        "burst": claims.join(checks.high_velocity_providers(claims), ["provider_id", "claim_date"], "left_semi"),
        "outlier": checks.suspicious_claims_by_specialty(claims, providers),
    }
    first, *others = [found.select("claim_id", F.lit(check).alias("check")) for check, found in by_check.items()]
    for other in others:
        first = first.union(other)
    return first


def provider_investigation_list(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Every provider with its claims per check, ranked by the money paid on flagged claims."""
    flags = flagged_claims(claims, providers).groupBy("claim_id").agg(
        *[F.max(F.col("check") == check).alias(check) for check in CHECKS])
    per = claims.join(flags, "claim_id", "left").groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"),
        *[F.count_if(check).alias(f"{check}_count") for check in CHECKS],
        F.count("duplicate").alias("flagged_claims"),
        F.sum(F.when(F.col("duplicate").isNotNull(), F.col("total_paid_amount"))).alias("paid_at_risk"))
    counts = ["claims", *[f"{check}_count" for check in CHECKS], "flagged_claims"]
    listed = providers.select("provider_id", "provider_name").join(per, "provider_id", "left").select(
        "provider_id", "provider_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("paid_at_risk", F.lit(0)).cast("decimal(28,2)").alias("paid_at_risk"))
    order = [F.col("paid_at_risk").desc(), F.col("flagged_claims").desc(), F.col("provider_id")]
    share = F.when(F.col("claims") > 0, F.col("flagged_claims") / F.col("claims")).otherwise(F.lit(0.0))
    return global_row_number(listed, order, "review_rank").select(
        "provider_id", "provider_name", *counts, share.alias("flagged_share"), "paid_at_risk", "review_rank")


def readmission_rates(claims: DataFrame, providers: DataFrame, days: int = 30) -> DataFrame:
    """Per provider: inpatient stays, and those whose member is admitted anywhere 1 to ``days`` days after discharge.

    Later admissions are looked up between calendar days of a member, not between its stays, so the
    window of a member with very many claims stays as small as the calendar.
    """
    stays = (claims.where("discharge_date >= admission_date")
             .select("member_id", "provider_id", "admission_date", "discharge_date").distinct())
    dates = stays.select("member_id", F.explode(F.array(
        F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("admitted")),
        F.struct(F.col("discharge_date").alias("day"), F.lit(0).alias("admitted")))).alias("date")).select("member_id", "date.*")
    by_day = dates.groupBy("member_id", "day").agg(F.max("admitted").alias("admitted"))
    later = Window.partitionBy("member_id").orderBy(F.unix_date("day")).rangeBetween(1, days)
    again = (by_day.withColumn("readmitted", F.max("admitted").over(later)).where("readmitted = 1")
             .select("member_id", F.col("day").alias("discharge_date"), "readmitted"))
    per = stays.join(again, ["member_id", "discharge_date"], "left").groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("stays"), F.count("readmitted").alias("readmitted_stays"),
        F.avg(F.datediff("discharge_date", "admission_date")).alias("mean_stay_days"))
    return per.join(providers.select("provider_id", "provider_name"), "provider_id", "left").select(
        "provider_id", "provider_name", "stays", "readmitted_stays",
        (F.col("readmitted_stays") / F.col("stays")).alias("readmission_rate"), "mean_stay_days")


def member_plan_history(changes: DataFrame, claims: DataFrame) -> DataFrame:
    """Plan periods of each member, with the claims and paid amount that fall under each.

    Of changes at one time the last landed counts. No known plan is a value of its own. A claim belongs
    to the newest period that began on or before its day.
    """
    at_once = changes.groupBy("member_id", "changed_at").agg(F.max_by(F.struct("plan_type"), "change_id").alias("plan"))
    in_order = Window.partitionBy("member_id").orderBy("changed_at")
    starts = at_once.withColumn("before", F.lag("plan").over(in_order)).where(
        F.col("before").isNull() | ~F.col("before.plan_type").eqNullSafe(F.col("plan.plan_type")))
    periods = starts.select("member_id", "plan.plan_type", F.col("changed_at").alias("effective_from"),
                            F.lead("changed_at").over(in_order).alias("effective_to"))
    per_day = claims.groupBy("member_id", "claim_date").agg(F.count(F.lit(1)).alias("n"), F.sum("total_paid_amount").alias("paid"))
    began = F.to_date("effective_from") <= F.col("claim_date")
    went_on = F.col("effective_to").isNull() | (F.to_date("effective_to") > F.col("claim_date"))
    under = (periods.join(per_day, "member_id").where(began & went_on).groupBy("member_id", "effective_from")
             .agg(F.sum("n").alias("claims"), F.sum("paid").alias("paid_total")))
    return periods.join(under, ["member_id", "effective_from"], "left").select(
        "member_id", "plan_type", "effective_from", "effective_to", F.col("effective_to").isNull().alias("is_current"),
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        F.coalesce("paid_total", F.lit(0)).cast("decimal(28,2)").alias("paid_total"))


def provider_investigation_list_job(spark, base_dir):
    return provider_investigation_list(read_table(spark, base_dir, "claims"), read_table(spark, base_dir, "providers"))


def readmission_rates_job(spark, base_dir):
    return readmission_rates(read_table(spark, base_dir, "claims"), read_table(spark, base_dir, "providers"))


def member_plan_history_job(spark, base_dir):
    return member_plan_history(read_table(spark, base_dir, "member_changes"), read_table(spark, base_dir, "claims"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

READMISSION_RATES_SQL = """
WITH s AS (SELECT DISTINCT member_id, provider_id, admission_date, discharge_date FROM claims
           WHERE discharge_date >= admission_date),
     r AS (SELECT s.*, EXISTS (SELECT 1 FROM s t WHERE t.member_id = s.member_id
                               AND t.admission_date - s.discharge_date BETWEEN 1 AND 30) AS again FROM s)
SELECT r.provider_id, p.provider_name, count(*) AS stays, count(*) FILTER (WHERE again) AS readmitted_stays,
       count(*) FILTER (WHERE again) / count(*) AS readmission_rate,
       avg(discharge_date - admission_date) AS mean_stay_days
FROM r LEFT JOIN providers p ON p.provider_id = r.provider_id GROUP BY r.provider_id, p.provider_name
"""

MEMBER_PLAN_HISTORY_SQL = """
WITH c AS (SELECT * FROM member_changes
           QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY change_id DESC) = 1),
     s AS (SELECT *, lag(plan_type) OVER w AS before, row_number() OVER w AS n FROM c
           WINDOW w AS (PARTITION BY member_id ORDER BY changed_at)),
     p AS (SELECT member_id, plan_type, changed_at AS effective_from,
                  lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at) AS effective_to
           FROM s WHERE n = 1 OR plan_type IS DISTINCT FROM before),
     m AS (SELECT c.claim_id, c.total_paid_amount, c.member_id, max(p.effective_from) AS effective_from
           FROM claims c JOIN p ON p.member_id = c.member_id AND CAST(p.effective_from AS DATE) <= c.claim_date
           GROUP BY ALL)
SELECT p.member_id, p.plan_type, p.effective_from, p.effective_to, p.effective_to IS NULL AS is_current,
       count(m.claim_id) AS claims, CAST(coalesce(sum(m.total_paid_amount), 0) AS DECIMAL(28,2)) AS paid_total
FROM p LEFT JOIN m ON m.member_id = p.member_id AND m.effective_from = p.effective_from GROUP BY ALL
"""

PROVIDER_INVESTIGATION_LIST_SQL = """
WITH j AS (SELECT c.*, p.specialty, p.state FROM claims c LEFT JOIN providers p ON p.provider_id = c.provider_id),
     spec AS (SELECT specialty, avg(CAST(total_billed_amount AS DOUBLE)) AS m,
                     stddev_samp(CAST(total_billed_amount AS DOUBLE)) AS sd
              FROM j WHERE specialty IS NOT NULL GROUP BY specialty),
     f AS (SELECT j.claim_id, j.provider_id, j.total_paid_amount,
                  EXISTS (SELECT 1 FROM claims a WHERE a.member_id = j.member_id AND a.provider_id = j.provider_id
                          AND a.diagnosis_code_1 = j.diagnosis_code_1 AND a.total_billed_amount = j.total_billed_amount
                          AND j.claim_date - a.claim_date BETWEEN 0 AND 3
                          AND (a.claim_date < j.claim_date OR a.claim_id < j.claim_id)) AS duplicate,
                  j.state IS NOT NULL AND (j.member_id, j.claim_date) IN (
                      SELECT (member_id, claim_date) FROM j GROUP BY member_id, claim_date
                      HAVING count(DISTINCT state) >= 2) AS travel,
                  (j.provider_id, j.claim_date) IN (
                      SELECT (provider_id, claim_date) FROM j GROUP BY provider_id, claim_date
                      HAVING count(DISTINCT member_id) > 50) AS burst,
                  coalesce((CAST(j.total_billed_amount AS DOUBLE) - s.m) / nullif(s.sd, 0) > 3, false) AS outlier
           FROM j LEFT JOIN spec s ON s.specialty = j.specialty),
     t AS (SELECT *, duplicate OR travel OR burst OR outlier AS flagged FROM f),
     per AS (SELECT p.provider_id, p.provider_name, count(t.claim_id) AS claims,
                    count(*) FILTER (WHERE duplicate) AS duplicate_count, count(*) FILTER (WHERE travel) AS travel_count,
                    count(*) FILTER (WHERE burst) AS burst_count, count(*) FILTER (WHERE outlier) AS outlier_count,
                    count(*) FILTER (WHERE flagged) AS flagged_claims,
                    CAST(coalesce(sum(total_paid_amount) FILTER (WHERE flagged), 0) AS DECIMAL(28,2)) AS paid_at_risk
             FROM providers p LEFT JOIN t ON t.provider_id = p.provider_id GROUP BY p.provider_id, p.provider_name)
SELECT provider_id, provider_name, claims, duplicate_count, travel_count, burst_count, outlier_count, flagged_claims,
       CASE WHEN claims > 0 THEN flagged_claims / claims ELSE 0 END AS flagged_share, paid_at_risk,
       row_number() OVER (ORDER BY paid_at_risk DESC, flagged_claims DESC, provider_id) AS review_rank
FROM per
"""
