import datetime as dt

import pytest

from conftest import duck
from quarry.plans import claims_review as CR
from test_claims import _norm

CASES = [
    (CR.provider_investigation_list_job, CR.PROVIDER_INVESTIGATION_LIST_SQL),
    (CR.readmission_rates_job, CR.READMISSION_RATES_SQL),
    (CR.member_plan_history_job, CR.MEMBER_PLAN_HISTORY_SQL),
]


def _plain(data):
    """Times as UTC without a zone, so both engines' rows compare."""
    def fix(v):
        return v.astimezone(dt.UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
    return _norm(tuple(fix(v) for v in row) for row in data)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_matches_reference_sql(spark, medium, job, sql):
    got = _plain(tuple(r) for r in job(spark, medium).collect())
    assert got == _plain(duck(sql, medium, ["claims", "providers", "member_changes"]))


def test_readmission_starts_the_day_after_discharge(spark):
    # Made-up stays: a transfer on the day of discharge, then a readmission after 30 days, then one after 31.
    def day(n):
        return dt.date(2024, 1, 1) + dt.timedelta(n)
    stays = [(1, 7, day(0), day(2)), (1, 8, day(2), day(4)), (1, 7, day(34), day(34)), (1, 8, day(65), day(66)), (2, 7, day(5), day(3))]
    claims = spark.createDataFrame([(i, *s) for i, s in enumerate(stays)] + [(9, *stays[0])],
                                   "claim_id long, member_id long, provider_id long, admission_date date, discharge_date date")
    providers = spark.createDataFrame([(7, "a"), (8, "b")], "provider_id long, provider_name string")
    got = {r.provider_id: (r.stays, r.readmitted_stays) for r in CR.readmission_rates(claims, providers).collect()}
    assert got == {7: (2, 0), 8: (2, 1)}
