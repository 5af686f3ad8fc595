import decimal

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows
from quarry.plans import claims as CL
from quarry.sources.files import read_table

TABLES = ["claims", "providers", "members"]


def _norm(values):
    out = []
    for row in values:
        fixed = []
        for v in row:
            if isinstance(v, float):
                v = round(v, 6)
            elif isinstance(v, decimal.Decimal):
                v = round(float(v), 2)
            elif isinstance(v, list):
                v = tuple(v)
            fixed.append(v)
        out.append(tuple(fixed))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


CASES = [
    (CL.provider_totals_job, CL.PROVIDER_TOTALS_SQL),
    (CL.monthly_claim_trend_job, CL.MONTHLY_CLAIM_TREND_SQL),
    (CL.high_value_claims_job, CL.HIGH_VALUE_CLAIMS_SQL),
    (CL.duplicate_claims_job, CL.DUPLICATE_CLAIMS_SQL),
    (CL.impossible_travel_job, CL.IMPOSSIBLE_TRAVEL_SQL),
    (CL.high_velocity_providers_job, CL.HIGH_VELOCITY_PROVIDERS_SQL),
    (CL.top_claims_per_provider_job, CL.TOP_CLAIMS_PER_PROVIDER_SQL),
    (CL.member_analytics_job, CL.MEMBER_ANALYTICS_SQL),
    (CL.claim_amount_outliers_job, CL.CLAIM_AMOUNT_OUTLIERS_SQL),
    (CL.provider_peer_benchmark_job, CL.PROVIDER_PEER_BENCHMARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_claims_query_matches_reference_sql(spark, medium, job, sql):
    got = _norm(tuple(r) for r in job(spark, medium).collect())
    want = _norm(duck(sql, medium, TABLES))
    assert got == want


def test_duplicate_claims_planted_copies(spark):
    # Made-up claims: three mutual copies and one far-away copy.
    import datetime as dt
    base = (1, 2, "E11", decimal.Decimal("100.00"))
    data = [(10, *base, dt.date(2024, 1, 1)), (11, *base, dt.date(2024, 1, 2)), (12, *base, dt.date(2024, 1, 4)),
            (13, *base, dt.date(2024, 1, 9))]
    df = spark.createDataFrame(data, "claim_id long, member_id long, provider_id long, diagnosis_code_1 string, "
                                     "total_billed_amount decimal(18,2), claim_date date")
    got = sorted((r.first_claim_id, r.second_claim_id, r.days_apart) for r in CL.duplicate_claims(df).collect())
    assert got == [(10, 11, 1), (10, 12, 3), (11, 12, 2)]


def test_anomaly_threshold_is_interpolated_quantile(spark, medium):
    import numpy as np
    c = read_table(spark, medium, "claims")
    lab = CL.anomaly_label(c)
    amounts = [float(r[0]) for r in c.select("total_billed_amount").collect() if r[0] is not None]
    med = float(np.median(amounts))
    filled = [float(r[0]) if r[0] is not None else med for r in c.select("total_billed_amount").collect()]
    assert abs(lab.first().threshold - float(np.quantile(filled, 0.99))) < 1e-6


def test_hash_split_is_stable_and_near_share(spark, medium):
    c = read_table(spark, medium, "claims")
    a = CL.hash_split(c.select("claim_id"), "claim_id")
    b = CL.hash_split(c.select("claim_id").repartition(7), "claim_id")
    assert rows(a) == rows(b)
    share = a.filter(F.col("split") == "test").count() / a.count()
    assert abs(share - 0.2) < 0.02


def test_class_shares_are_stored(spark, small, tmp_path):
    labelled = CL.claim_anomaly_label_job(spark, small, str(tmp_path / "shares"))
    shares = {r.is_anomaly: r.share for r in spark.read.parquet(str(tmp_path / "shares")).collect()}
    assert abs(shares[1] - labelled.where("is_anomaly = 1").count() / labelled.count()) < 1e-12 and abs(sum(shares.values()) - 1) < 1e-12
