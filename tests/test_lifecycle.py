"""Lifecycle reports against their SQL, worked examples and the exact counts that summaries estimate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import lifecycle
from ledgerlens.plans import lifecycle_sql as sql
from tests.compare import assert_same
from tests.fixtures import example_sources, ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement", [
    ("user_survival_curves", sql.USER_SURVIVAL_CURVES), ("ordered_funnel", sql.ORDERED_FUNNEL),
    ("user_sessions", sql.USER_SESSIONS), ("dashboard_cube", sql.DASHBOARD_CUBE)])
def test_report_matches_sql(spark, sf001, odd_dir, folder, job, statement):
    source = sf001 if folder == "sf0.01" else odd_dir
    assert_same(getattr(jobs, job)(spark, source), source, statement)


def test_outcomes_of_the_ordered_funnel(spark):
    """Made-up users: in order, late, out of order, one step short, and without a signup date."""
    steps = ("kyc_start", "kyc_complete", "add_money_click", "activation")
    days = {"a": (2, 2, 5, 11), "b": (2, 3, 4, 12), "c": (3, 2, 4, 5), "d": (2, 3, None, 4), "e": (2, 3, 4, 5)}
    events = [(f"{u}{k}", u, s, ts(f"2024-01-{d:02}"), "web", "mobile") for u, x in days.items()
              for k, (s, d) in enumerate(zip(steps, x, strict=True)) if d]
    users = [(u, None if u == "e" else ts("2024-01-01"), "NG", "organic") for u in days]
    src = example_sources(spark, users=users, events=events)
    found = {r.user_id: (r.outcome, r.steps_in_order) for r in lifecycle.ordered_funnel(src.users, src.events).collect()}
    assert found == {"a": ("in_order", 4), "b": ("late", 3), "c": ("out_of_order", 1), "d": ("incomplete", 2), "e": (None, 0)}


def test_sessions_go_on_over_midnight(spark):
    times = ["2024-01-01 23:20", "2024-01-01 23:50", "2024-01-02 00:20", "2024-01-02 00:51", "2024-01-05 10:00"]
    events = [(f"e{k}", "u", "app_open", ts(t), "web", "mobile") for k, t in enumerate([*times, times[0]])]
    found = lifecycle.user_sessions(example_sources(spark, events=events).events).orderBy("session_number").collect()
    assert [(r.session_number, r.duration_secs, r.event_count) for r in found] == [(1, 3600, 4), (2, 0, 1), (3, 0, 1)]


def exact_counts(users, events):
    acts = (events.select("user_id", "event_timestamp", "platform")
            .unionByName(users.select("user_id", F.col("signup_date").alias("event_timestamp"), F.lit(None).cast("string").alias("platform")))
            .where("user_id is not null and event_timestamp is not null"))
    out = {}
    for period in ("day", "week", "month"):
        dated = acts.withColumn("start", F.date_trunc(period, "event_timestamp").cast("date"))
        for keys in (["start"], ["start", "platform"]):
            for r in dated.groupBy(*keys).agg(F.count_distinct("user_id").alias("n")).collect():
                out[period, r.start, len(keys) == 1, None if len(keys) == 1 else r.platform] = r.n
    return out


def test_active_users_from_summaries(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    exact = exact_counts(wh.stg_users, wh.stg_events)
    # The events come in two loads, the second of them twice.
    early = F.col("event_timestamp") < "2024-06-15"
    lifecycle.add_activity(wh.stg_users, wh.stg_events.where(early), "activity_in_parts")
    for _ in range(2):
        lifecycle.add_activity(wh.stg_users.limit(0), wh.stg_events.where(~early), "activity_in_parts")
    for rows in (jobs.active_user_sketches(spark, sf001), lifecycle.active_users_by_period(spark.table("activity_in_parts"))):
        found = {tuple(r)[:4]: r.approx_users for r in rows.collect()}
        assert found.keys() == exact.keys()
        off = [max(0, abs(found[k] - n) - 2) / n for k, n in exact.items()]
        assert max(off) <= 0.1 and sum(x > 0.05 for x in off) <= 0.01 * len(off)
