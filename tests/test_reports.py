"""Source checks and business reports against their SQL twins, plus laws and error bounds
for the reports that have no exact twin."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import reports_sql as sql
from tests.compare import assert_same, duck

EXACT = {
    "find_null_required": sql.FIND_NULL_REQUIRED,
    "find_duplicate_keys": sql.FIND_DUPLICATE_KEYS,
    "find_orphan_references": sql.FIND_ORPHAN_REFERENCES,
    "find_unaccepted_values": sql.FIND_UNACCEPTED_VALUES,
    "quarantine_transactions": sql.QUARANTINE_TRANSACTIONS,
    "dedupe_events": sql.DEDUPE_EVENTS,
    "dedupe_transactions": sql.DEDUPE_TRANSACTIONS,
    "spend_key_conflicts": sql.SPEND_KEY_CONFLICTS,
    "spend_gap_days": sql.SPEND_GAP_DAYS,
    "monthly_cohort_retention": sql.MONTHLY_COHORT_RETENTION,
    "weekly_cohort_retention": sql.WEEKLY_COHORT_RETENTION,
    "signups_by_period": sql.SIGNUPS_BY_PERIOD,
    "funnel_conversion_by_channel": sql.FUNNEL_CONVERSION_BY_CHANNEL,
    "funnel_step_durations": sql.FUNNEL_STEP_DURATIONS,
    "kyc_dropoff_users": sql.KYC_DROPOFF_USERS,
    "ltv_curve_by_channel": sql.LTV_CURVE_BY_CHANNEL,
    "channel_payback_day": sql.CHANNEL_PAYBACK_DAY,
    "cohort_revenue_matrix": sql.COHORT_REVENUE_MATRIX,
    "take_rate_by_flow": sql.TAKE_RATE_BY_FLOW,
    "monthly_gmv_by_currency": sql.MONTHLY_GMV_BY_CURRENCY,
    "mom_revenue_growth_by_channel": sql.MOM_REVENUE_GROWTH_BY_CHANNEL,
    "country_monthly_kpis": sql.COUNTRY_MONTHLY_KPIS,
    "high_roi_channel_months": sql.HIGH_ROI_CHANNEL_MONTHS,
    "rolling_7day_kpis": sql.ROLLING_7DAY_KPIS,
    "active_users_wau_mau": sql.ACTIVE_USERS_WAU_MAU,
    "monthly_kpis": sql.MONTHLY_KPIS,
    "spend_weekday_efficiency": sql.SPEND_WEEKDAY_EFFICIENCY,
    "spend_recovery_day": sql.SPEND_RECOVERY_DAY,
    "rfm_segments": sql.RFM_SEGMENTS,
    "top_users_by_gmv": sql.TOP_USERS_BY_GMV,
    "monthly_user_monetization": sql.MONTHLY_USER_MONETIZATION,
    "load_raw_sources": sql.LOAD_RAW_SOURCES,
    "power_user_share": sql.POWER_USER_SHARE,
    "user_lifetime_by_cohort": sql.USER_LIFETIME_BY_COHORT,
    "signup_forecast": sql.SIGNUP_FORECAST,
    "weekly_kpis": sql.WEEKLY_KPIS,
    "conform_sources": sql.CONFORM_SOURCES,
    "convert_transactions": sql.CONVERT_TRANSACTIONS,
    "fraud_modeling_dataset": sql.FRAUD_MODELING_DATASET,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


@pytest.mark.parametrize("name", list(EXACT))
def test_report_matches_sql(spark, source, name):
    assert_same(getattr(jobs, name)(spark, source), source, EXACT[name])


def _exact_counts(source, sql_text):
    return dict(duck(source).execute(sql_text).fetchall())


def test_approx_daily_active_users_error_bound(spark, source):
    exact = _exact_counts(source, """
        WITH a AS (SELECT user_id, CAST(event_timestamp AS DATE) d FROM app_events
                   UNION ALL SELECT user_id, CAST(signup_date AS DATE) FROM app_users)
        SELECT d, count(DISTINCT user_id) FROM a WHERE user_id IS NOT NULL AND d IS NOT NULL GROUP BY d""")
    got = dict(jobs.approx_daily_active_users(spark, source).collect())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= max(0.05 * n, 2)


def test_approx_monthly_active_users_error_bound(spark, source):
    exact = _exact_counts(source, """
        WITH a AS (SELECT user_id, CAST(event_timestamp AS DATE) d FROM app_events
                   UNION ALL SELECT user_id, CAST(signup_date AS DATE) FROM app_users)
        SELECT CAST(date_trunc('month', d) AS DATE), count(DISTINCT user_id) FROM a
        WHERE user_id IS NOT NULL AND d IS NOT NULL GROUP BY 1""")
    got = dict(jobs.approx_monthly_active_users(spark, source).collect())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= max(0.05 * n, 2)


def test_approx_quantiles_rank_bound(spark, source):
    con = duck(source)
    rows = jobs.approx_txn_amount_quantiles(spark, source).collect()
    for r in rows:
        cond = "currency IS NULL" if r.currency is None else f"currency = '{r.currency}'"
        amounts = [a for (a,) in con.execute(
            f"SELECT amount FROM wallet_txns WHERE amount IS NOT NULL AND {cond} ORDER BY amount").fetchall()]
        n = len(amounts)
        assert r.txn_count == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for a in amounts if a < v)
            hi = sum(1 for a in amounts if a <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_user_lifetime_by_cohort_laws(spark, source):
    df = jobs.user_lifetime_by_cohort(spark, source)
    bad = df.filter((F.col("retained_30d") < 0) | (F.col("retained_30d") > F.col("users")) | (F.col("users") <= 0))
    assert bad.count() == 0


def test_timeline_anomalies_reasons(spark, source):
    df = jobs.timeline_anomalies(spark, source)
    assert df.filter("reason is null or reason not in ('before_signup', 'after_calendar')").count() == 0


def test_payback_of_large_cohorts_is_exact(spark, monkeypatch):
    import datetime as dt
    from decimal import Decimal

    from ledgerlens.plans import marketing
    month = dt.date(2024, 1, 1)
    ltv = spark.createDataFrame([("organic", month, *[Decimal(10**12)] * 3)], (
        "acquisition_channel string, signup_date date, ltv_30d decimal(18,2), ltv_90d decimal(18,2), ltv_total decimal(18,2)"))
    spend = spark.createDataFrame([("organic", month, 10**7, 10**7, Decimal(3 * 10**12))], (
        "channel string, month date, signups long, activations long, spend decimal(28,2)"))
    monkeypatch.setattr(marketing, "_monthly_acquisition", lambda attribution: attribution)
    row = marketing.payback_recovery(ltv, spend).first()
    assert row.payback_ratio == Decimal("3333333.333") and row.roi_tier == "High ROI"
