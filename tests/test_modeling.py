"""Scores and forecasts meet their quality bars on held-out users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import modeling


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return jobs.warehouse(spark, sf001)


def test_activation_propensity(spark, wh):
    result = modeling.activation_propensity(wh.stg_users, wh.stg_events)
    assert result.metrics["heldout_roc_auc"] >= 0.60
    scores = result.scores
    assert scores.count() == wh.stg_users.filter("signup_date IS NOT NULL").count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_repeated_events_do_not_change_scores(spark, sf0001):
    small = jobs.warehouse(spark, sf0001)
    a = modeling.activation_propensity(small.stg_users, small.stg_events).scores
    b = modeling.activation_propensity(small.stg_users, small.stg_events.unionByName(small.stg_events)).scores
    got = {r.user_id: r.score for r in a.collect()}
    again = {r.user_id: r.score for r in b.collect()}
    assert got.keys() == again.keys()
    assert all(abs(got[k] - again[k]) < 1e-9 for k in got)


def test_ltv_prediction_beats_channel_mean(spark, wh):
    result = modeling.ltv_90d_prediction(wh.stg_users, wh.stg_events, wh.stg_txns, wh.customer_ltv)
    assert result.metrics["heldout_mae"] < result.metrics["baseline_mae"]
    assert result.scores.filter("predicted_ltv_90d < 0").count() == 0


def test_segments_forecasts_and_shares(spark, sf001, wh):
    seg = jobs.kmeans_user_segments(spark, sf001)
    assert seg.count() == wh.user_value.filter("signup_date IS NOT NULL").count()
    assert jobs.signup_forecast(spark, sf001).filter("forecast_signups < 0").count() == 0
    assert jobs.revenue_forecast(spark, sf001).filter("forecast_revenue < 0").count() == 0
    share = jobs.power_user_share(spark, sf001)
    assert share.filter("power_users > users").count() == 0
    churn = jobs.churn_risk_scores(spark, sf001)
    assert churn.filter("churn_risk < 0 OR churn_risk > 1").count() == 0


def test_revenue_forecast_matches_least_squares(spark, sf001, wh):
    import datetime as dt

    import numpy as np

    users = {r.user_id: "unknown" if r.acquisition_channel is None else r.acquisition_channel.strip(" ").lower()
             for r in wh.stg_users.select("user_id", "acquisition_channel").collect()}
    monthly: dict = {}
    for r in wh.stg_txns.select("user_id", "transaction_timestamp", "fee").collect():
        if r.user_id is None or r.transaction_timestamp is None or r.user_id not in users or r.fee is None:
            continue
        m = dt.date(r.transaction_timestamp.year, r.transaction_timestamp.month, 1)
        if m > dt.date(2024, 12, 1):
            continue
        key = (users[r.user_id], m)
        monthly[key] = monthly.get(key, 0.0) + float(r.fee)
    got = {(r.acquisition_channel, r.month): float(r.forecast_revenue)
           for r in jobs.revenue_forecast(spark, sf001).collect()}
    for channel in {c for c, _ in monthly}:
        pts = [((m.year - 2024) * 12 + m.month - 12, y) for (c, m), y in monthly.items()
               if c == channel and m > dt.date(2024, 6, 1)]
        xs, ys = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float)
        slope, intercept = np.polyfit(xs, ys, 1) if len(set(xs)) > 1 else (0.0, ys.mean())
        for h, month in ((1, dt.date(2025, 1, 1)), (2, dt.date(2025, 2, 1)), (3, dt.date(2025, 3, 1))):
            assert got[(channel, month)] == pytest.approx(max(intercept + slope * h, 0.0), abs=0.011)
