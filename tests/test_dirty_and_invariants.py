"""Dirty variants of the miniature, laws on generated data, and independence from partition
count and session time zone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators.quality import check_accepted_values, check_relationship, check_unique
from ledgerlens.plans.warehouse import Warehouse, quality_report
from tests.compare import rows_of_spark
from tests.fixtures import EVENT_ROWS, SPEND_ROWS, TXN_ROWS, USERS_ROWS, example_sources, ts


def test_repeated_event_reports_one_key(spark):
    src = example_sources(spark, events=EVENT_ROWS + [EVENT_ROWS[0]])
    assert check_unique(src.events, "event_id").count() == 1


def test_null_signup_is_reported(spark):
    users = [r if r[0] != "u3" else ("u3", None, "KE", "organic") for r in USERS_ROWS]
    wh = Warehouse(spark, example_sources(spark, users=users))
    report = {(r.model, r.column_name, r.test): r.failures for r in quality_report(spark, wh).collect()}
    assert report[("stg_users", "signup_date", "not_null")] == 1
    assert report[("int_user_activity", "event_date", "not_null")] == 1
    assert len(report) == 21


def test_unknown_user_event(spark):
    events = EVENT_ROWS + [("e9", "u9", "app_open", ts("2024-02-01 10:00"), "ios", "mobile")]
    wh = Warehouse(spark, example_sources(spark, events=events))
    assert check_relationship(wh.stg_events, "user_id", wh.stg_users, "user_id").count() == 1
    assert wh.int_user_activity.filter("user_id = 'u9'").count() == 1
    assert wh.user_value.filter("user_id = 'u9'").count() == 1
    assert wh.int_events_pivot.filter("user_id = 'u9'").count() == 0


def test_null_user_transaction(spark):
    txns = TXN_ROWS + [("t9", None, ts("2024-05-05 10:00"), 250.0, "NGN", "transfer", 0.0)]
    wh = Warehouse(spark, example_sources(spark, txns=txns))
    assert check_relationship(wh.stg_txns, "user_id", wh.stg_users, "user_id").count() == 0
    day = wh.daily_kpis.filter(F.col("calendar_day") == dt.date(2024, 5, 5)).first()
    assert day.gmv == D("250.00")
    assert wh.int_user_txn_agg.agg(F.sum("total_txn_count")).first()[0] == 5


def test_unaccepted_platform(spark):
    events = [r if r[0] != "e1" else r[:4] + ("tv", "mobile") for r in EVENT_ROWS]
    wh = Warehouse(spark, example_sources(spark, events=events))
    assert check_accepted_values(wh.stg_events, "platform", ["android", "ios", "web"]).count() == 1
    d = wh.int_user_activity.filter((F.col("user_id") == "u1") & (F.col("event_date") == dt.date(2024, 1, 3))).first()
    assert (d.total_events, d.android_events) == (3, 1)


def test_repeated_spend_row(spark):
    base = Warehouse(spark, example_sources(spark))
    wh = Warehouse(spark, example_sources(spark, spend=SPEND_ROWS + [SPEND_ROWS[0]]))
    assert rows_of_spark(wh.marketing_attribution) == rows_of_spark(base.marketing_attribution)
    day = wh.daily_kpis.filter(F.col("calendar_day") == dt.date(2024, 1, 1)).first()
    assert day.marketing_spend == D("40.00")


def test_zero_spend_gives_no_error(spark):
    spend = [(i, d, c, 0.0 if i in ("s1", "s2") else a) for i, d, c, a in SPEND_ROWS]
    wh = Warehouse(spark, example_sources(spark, spend=spend))
    jan = wh.payback_recovery.filter(F.col("signup_month") == dt.date(2024, 1, 1)).first()
    assert jan.payback_ratio is None and jan.payback_ratio_30d is None
    p = wh.profitability_dashboard.filter(F.col("month") == dt.date(2024, 1, 1)).first()
    assert p.roi == D("0.000")


def test_empty_sources(spark):
    wh = Warehouse(spark, example_sources(spark, users=[], events=[], txns=[], spend=[]))
    assert wh.daily_kpis.count() == 366
    assert wh.revenue_trends.count() == 13
    assert wh.profitability_dashboard.count() == 13
    for m in ("int_events_pivot", "int_user_activity", "cohorts", "marketing_attribution", "payback_recovery"):
        assert wh.model(m).count() == 0


def test_laws_on_generated_data(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    assert wh.cohorts.filter("days_since_signup = 0 AND cohort_date IS NOT NULL AND retention_rate <> 1").count() == 0
    assert wh.customer_ltv.filter("ltv_30d > ltv_90d").count() == 0
    events = wh.sources.events.count() + wh.sources.users.count()
    assert wh.int_user_activity.agg(F.sum("total_events")).first()[0] == events
    shared = ["acquisition_channel", "signup_month", "avg_ltv_30d", "avg_ltv_90d", "cac", "payback_ratio_30d",
              "payback_ratio_90d", "payback_ratio", "roi_tier"]
    assert rows_of_spark(wh.payback_recovery.select(shared)) == rows_of_spark(wh.roi_efficiency.select(shared))
    wau = jobs.active_users_wau_mau(spark, sf001)
    assert wau.filter("dau > wau OR wau > mau").count() == 0


@pytest.mark.parametrize("model", ["daily_kpis", "customer_ltv", "cohorts", "profitability_dashboard"])
def test_independent_of_partitions_and_time_zone(spark, sf001, model):
    expected = rows_of_spark(jobs.warehouse(spark, sf001).model(model))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows_of_spark(jobs.warehouse(spark, sf001).model(model)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
