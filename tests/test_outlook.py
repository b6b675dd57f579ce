"""Predictions beat plain means on what came later, and see nothing of it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import outlook
from tests.conftest import data_root


def test_customer_value_beats_the_channel_mean(spark, sf001):
    wh, day = jobs.warehouse(spark, sf001), dt.date(2024, 10, 1)
    found = outlook.future_customer_value(wh.stg_users, wh.stg_txns, day)
    errors = outlook.value_errors(found, wh.stg_users, wh.stg_txns, day)
    assert errors["txns_error"] < errors["txns_error_of_mean"] and errors["fees_error"] < errors["fees_error_of_mean"], errors
    known = outlook.future_customer_value(wh.stg_users.where("signup_date < '2024-10-01'"), wh.stg_txns.where("transaction_timestamp < '2024-10-01'"), day)
    assert found.exceptAll(known).count() == 0 and found.count() == known.count()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_revenue_forecast_beats_the_weekday_mean(spark, folder):
    wh, day = jobs.warehouse(spark, os.path.join(data_root(), folder)), dt.date(2024, 11, 4)
    revenue = outlook.daily_channel_revenue(wh.stg_users, wh.stg_txns).checkpoint()
    found = outlook.daily_revenue_forecast(spark, revenue, day)
    errors = outlook.forecast_errors(found, revenue, day)
    assert errors["error"] < errors["error_of_weekday_mean"], errors
    known = revenue.where((F.col("day") < F.lit(day)) & (F.col("signup_day") < F.lit(day)))
    again = {tuple(r)[:3]: r.expected_revenue for r in outlook.daily_revenue_forecast(spark, known, day).collect()}
    assert again == pytest.approx({tuple(r)[:3]: r.expected_revenue for r in found.collect()})


@pytest.mark.parametrize("job, key, rows", [("future_customer_value", ["as_of", "user_id"], None),
                                            ("daily_revenue_forecast", ["first_day", "acquisition_channel", "day"], 2 * 6 * 56)])
def test_odd_and_small_tables(spark, sf0001, odd_dir, job, key, rows):
    for source in (sf0001, odd_dir):
        found = getattr(jobs, job)(spark, source)
        bad = " or ".join(f"{c} is null or not {c} >= 0" for c in found.columns if c.startswith("expected"))
        n = found.count()
        assert found.where(bad).count() == 0 and found.select(key).distinct().count() == n and rows in (None, n)
