"""The warehouse on a miniature whose results were derived by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.plans.warehouse import Warehouse
from tests.fixtures import example_sources


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, example_sources(spark))


def rows(df, key="user_id"):
    return {r[key]: r for r in df.collect()}


def test_milestones(wh):
    m = rows(wh.int_events_pivot)
    assert len(m) == 4
    assert m["u1"].kyc_start_ts == dt.datetime(2024, 1, 3, 1)
    assert all(m["u3"][c] is None for c in ("kyc_start_ts", "kyc_complete_ts", "add_money_click_ts", "activation_ts"))


def test_daily_activity(wh):
    a = {(r.user_id, r.event_date): r for r in wh.int_user_activity.collect()}
    assert len(a) == 8
    first = a[("u1", dt.date(2024, 1, 1))]
    assert (first.total_events, first.android_events, first.ios_events, first.web_events) == (1, 0, 0, 0)
    assert first.is_first_active_day
    third = a[("u1", dt.date(2024, 1, 3))]
    assert (third.total_events, third.android_events) == (3, 2)


def test_user_transactions(wh):
    t = rows(wh.int_user_txn_agg)
    assert (t["u1"].total_txn_count, t["u1"].gmv, t["u1"].total_fees, t["u1"].avg_txn_amount) == (
        3, D("7000.00"), D("105.00"), D("2333.33"))
    assert (t["u2"].total_txn_count, t["u2"].gmv, t["u2"].total_fees, t["u2"].avg_txn_amount) == (
        0, D("0.00"), D("0.00"), None)


def test_spend_calendar(wh):
    s = [r for r in wh.int_marketing_daily.collect() if r.date == dt.date(2024, 3, 1)][0]
    assert (s.is_weekend, s.week, s.month, s.quarter) == (False, 9, 3, 1)


def test_funnel(wh):
    f = rows(wh.user_funnel)
    u1 = f["u1"]
    assert (u1.time_to_kyc_start_days, u1.time_to_kyc_complete_days, u1.time_to_add_money_days,
            u1.time_to_activation_days) == (1, 0, 3, -1)
    assert f["u2"].funnel_stage == "activated" and f["u2"].time_to_activation_days is None
    assert f["u3"].funnel_stage == "signed_up_only"
    assert f["u4"].funnel_stage == "kyc_started"


def test_cohorts(wh):
    c = {(r.cohort_date, r.days_since_signup): r for r in wh.cohorts.collect()}
    assert len(c) == 7
    jan = {k[1]: v for k, v in c.items() if k[0] == dt.date(2024, 1, 1)}
    assert {d: (v.cohort_size, v.retention_rate) for d, v in jan.items()} == {
        0: (2, D("1.000")), 2: (2, D("0.500")), 4: (2, D("0.500")), 5: (2, D("0.500"))}


def test_daily_kpis(wh):
    k = rows(wh.daily_kpis, "calendar_day")
    assert len(k) == 366
    d1 = k[dt.date(2024, 1, 1)]
    assert (d1.new_signups, d1.new_activations, d1.conversion_rate) == (2, 1, D("0.00"))
    d2 = k[dt.date(2024, 1, 2)]
    assert d2.dau == 0 and d2.active_users_android is None
    d3 = k[dt.date(2024, 1, 3)]
    assert (d3.dau, d3.active_users_android) == (1, 2)


def test_attribution(wh):
    a = rows(wh.marketing_attribution, "date")
    assert len(a) == 3
    d1 = a[dt.date(2024, 1, 1)]
    assert (d1.signups_per_channel, d1.kyc_per_channel, d1.activations_per_channel, d1.cac, d1.cpa) == (
        2, 1, 2, D("10.00"), D("10.00"))
    for day in (dt.date(2024, 1, 2), dt.date(2024, 3, 1)):
        assert a[day].signups_per_channel is None and a[day].activations_per_channel is None


def test_user_value(wh):
    v = rows(wh.user_value)
    u1 = v["u1"]
    assert (u1.total_events, u1.active_days, u1.lifetime_days, u1.gmv_per_active_days, u1.avg_fee_per_txn) == (
        6, 4, 5, D("1750.00"), D("35.00"))
    assert v["u2"].gmv_per_active_days is None and v["u2"].avg_fee_per_txn is None


def test_revenue_summary(wh):
    r = rows(wh.revenue_summary)
    assert r["u1"].take_rate == pytest.approx(0.015) and r["u1"].days_between_first_last_txn == 60
    assert [u for u, x in r.items() if x.is_active_customer] == ["u4"]


def test_customer_ltv(wh):
    r = rows(wh.customer_ltv)
    assert (r["u1"].ltv_30d, r["u1"].ltv_90d, r["u1"].ltv_total) == (D("15.00"), D("45.00"), D("105.00"))
    assert (r["u3"].ltv_30d, r["u3"].ltv_90d, r["u3"].ltv_total) == (D("0.00"), D("0.00"), D("15.00"))


def test_revenue_trends(wh):
    t = wh.revenue_trends.collect()
    assert len(t) == 13 and sum(1 for r in t if r.acquisition_channel == "n/a") == 10
    jan = [r for r in t if r.cal_month == dt.date(2024, 1, 1)][0]
    assert (jan.total_gmv, jan.month_over_month_growth_gmv, jan.active_contributing_customers) == (
        D("7000.00"), D("7000.00"), 2)


@pytest.mark.parametrize("model,achieved", [("payback_recovery", "90D Payback Not Achieved"),
                                            ("roi_efficiency", "Not Achieved")])
def test_payback(wh, model, achieved):
    p = rows(wh.model(model), "signup_month")
    assert len(p) == 2
    jan = p[dt.date(2024, 1, 1)]
    assert (jan.cac, jan.payback_ratio_30d, jan.payback_ratio_90d, jan.payback_ratio) == (
        D("30.00"), D("0.250"), D("0.750"), D("1.750"))
    assert jan.payback_status_90d == achieved and jan.roi_tier == "High ROI"
    mar = p[dt.date(2024, 3, 1)]
    assert mar.cac is None and mar.roi_tier == "Underperforming"


def test_profitability(wh):
    p = wh.profitability_dashboard.collect()
    assert len(p) == 13
    jan = [r for r in p if r.month == dt.date(2024, 1, 1)][0]
    assert (jan.mkt_spend, jan.roi, jan.profit_margin) == (D("20.00"), D("5.250"), D("0.810"))
    mar = [r for r in p if r.month == dt.date(2024, 3, 1)][0]
    assert (mar.prev_month_revenue, mar.revenue_growth_rate) == (D("105.00"), D("-0.857"))


def test_channel_performance(wh):
    c = rows(wh.channel_performance, "month")
    assert len(c) == 2
    jan = c[dt.date(2024, 1, 1)]
    assert (jan.mkt_spend, jan.roi, jan.profit_margin) == (D("60.00"), D("1.750"), D("0.429"))
    mar = c[dt.date(2024, 3, 1)]
    assert (mar.roi, mar.roi_tier) == (D("0.500"), "Near Breakeven")
