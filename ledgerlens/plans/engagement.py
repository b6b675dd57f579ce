"""Engagement models: onboarding milestones, daily activity, funnel, retention, daily KPIs
and the per-user engagement profile.

Scale notes.  ``user_id`` is the common key and may be heavily skewed (one account can hold
a large share of all events).  Every per-user or per-user-day figure is therefore computed
with an aggregation first, which Spark combines map-side before the shuffle, and only the
aggregated rows (at most one per user, or per user and day) are joined.  Anything keyed by a
calendar day is cut to the calendar before it is joined, so it is small and broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import (
    MONEY,
    calendar_days,
    elapsed_days,
    integer_ratio,
    round_ratio,
    round_to,
    to_day,
)
from ledgerlens.operators.relational import (
    case_ladder,
    gap_fill_join,
    partition_min,
    pivot_count,
    pivot_first_time,
    presence_flags,
    unified_events,
)
from ledgerlens.sources.calendar import day_spine
from ledgerlens.sources.schemas import DEVICES, FUNNEL_STEPS, PLATFORMS


def event_milestones(users: DataFrame, events: DataFrame,
                     steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per user, the earliest time of each funnel event (``<step>_ts``).

    Every user is kept; events of NULL or unknown users are dropped.  Step order is not
    enforced.  Repeated event rows cannot change a minimum.
    """
    firsts = (events
              .filter(F.col("user_id").isNotNull() & F.col("event_name").isin(list(steps)))
              .groupBy("user_id")
              .agg(*pivot_first_time("event_name", steps, "event_timestamp")))
    return (users.select("user_id", F.col("signup_date").alias("signup_ts"))
            .join(firsts, "user_id", "left")
            .select("user_id", "signup_ts", *[f"{s}_ts" for s in steps]))


def daily_activity(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per user and calendar day, event counts by platform and device.

    Each signup counts as one more event with NULL platform and device.  Events of unknown
    or NULL users stay; a NULL user or date forms its own group.  Platform and device counts
    take exact spellings only.  ``is_first_active_day`` marks the user's earliest day.
    """
    daily = (unified_events(users, events)
             .withColumn("event_date", to_day("event_timestamp"))
             .groupBy("user_id", "event_date")
             .agg(F.count(F.lit(1)).alias("total_events"),
                  F.min("event_timestamp").alias("first_event_ts"),
                  F.max("event_timestamp").alias("last_event_ts"),
                  *pivot_count("platform", PLATFORMS, suffix="_events"),
                  *pivot_count("device_type", DEVICES, suffix="_events")))
    # The window runs over aggregated rows: at most one per user and day.
    first_day = partition_min("event_date", "user_id")
    return daily.withColumn("is_first_active_day",
                            F.coalesce(F.col("event_date") == first_day, F.lit(False)))


def user_funnel(users: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per user: step flags, whole days between consecutive steps and the furthest stage."""
    m = milestones.drop("signup_ts") if "signup_ts" in milestones.columns else milestones
    base = (users.select("user_id", F.col("signup_date").alias("signup_ts"), "country",
                         "acquisition_channel")
            .join(m, "user_id", "left"))
    ks, kc = F.col("kyc_start_ts"), F.col("kyc_complete_ts")
    am, ac, su = F.col("add_money_click_ts"), F.col("activation_ts"), F.col("signup_ts")

    def gap(later, earlier):
        return F.when(presence_flags([later, earlier]), elapsed_days(earlier, later))

    stage = case_ladder([(ac.isNotNull(), "activated"), (am.isNotNull(), "add_money_stage"),
                         (kc.isNotNull(), "kyc_completed"), (ks.isNotNull(), "kyc_started")],
                        "signed_up_only")
    return base.select(
        "user_id", "signup_ts", to_day(su).alias("signup_date"), "country", "acquisition_channel",
        "kyc_start_ts", "kyc_complete_ts", "add_money_click_ts", "activation_ts",
        ks.isNotNull().alias("kyc_started_flag"),
        kc.isNotNull().alias("kyc_completed_flag"),
        am.isNotNull().alias("add_money_clicked_flag"),
        ac.isNotNull().alias("activated_flag"),
        gap(ks, su).alias("time_to_kyc_start_days"),
        gap(kc, ks).alias("time_to_kyc_complete_days"),
        gap(am, kc).alias("time_to_add_money_days"),
        gap(ac, am).alias("time_to_activation_days"),
        stage.alias("funnel_stage"),
    )


def cohort_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Day-N retention of daily signup cohorts.

    A known user's activity row lands at ``days_since_signup`` = calendar days from the
    signup date (negatives kept; NULL when a date is NULL).  ``cohort_size`` counts the
    cohort's users; the signup itself is activity, so day 0 of a dated cohort is 1.000.
    """
    cohorts = users.select("user_id", to_day("signup_date").alias("cohort_date"))
    # One row per signup day: bounded by the calendar, never by the number of users.
    sizes = cohorts.groupBy("cohort_date").agg(F.count_distinct("user_id").alias("cohort_size"))
    active = (activity.filter(F.col("user_id").isNotNull()).select("user_id", "event_date")
              .join(cohorts, "user_id")
              .withColumn("days_since_signup", calendar_days("cohort_date", "event_date"))
              .groupBy("cohort_date", "days_since_signup")
              .agg(F.count_distinct("user_id").alias("active_users")))
    return (active.join(F.broadcast(sizes), active.cohort_date.eqNullSafe(sizes.cohort_date))
            .select(active.cohort_date, "days_since_signup", "active_users", "cohort_size",
                    round_ratio("active_users", "cohort_size", 3, operand_scale=0,
                                type_="decimal(10,3)").alias("retention_rate")))


# Per-day measures of the daily KPIs and their types.  Every input contributes rows of
# (day, measures...) with NULL in the measures it does not feed; one group-by over the union
# then sums them, so all inputs share a single shuffle.
_DAY_MEASURES = {
    "signups": "long", "kyc_starts": "long", "activations": "long", "gmv": "decimal(18,2)",
    "fees": "decimal(18,2)", "spend": "decimal(18,2)", "activity_rows": "long", "dau": "long",
    "android": "long", "ios": "long", "web": "long",
    "android_users": "long", "ios_users": "long", "web_users": "long",
}


def _day_rows(df: DataFrame, day, **measures) -> DataFrame:
    return df.select(day.alias("day"), *[
        (measures[m] if m in measures else F.lit(None)).cast(t).alias(m) for m, t in _DAY_MEASURES.items()])


def _day_measures(funnel: DataFrame, activity: DataFrame, stg_txns: DataFrame, spend_cal: DataFrame,
                  events: DataFrame | None, start: dt.date, end: dt.date) -> DataFrame:
    """All per-day measures of the daily KPIs from one union and one partially aggregated
    group-by; days outside the calendar are dropped before the shuffle."""
    stacked = funnel.select(F.explode(F.array(
        F.struct(F.lit("signup").alias("kind"), to_day("signup_ts").alias("day")),
        F.struct(F.lit("kyc").alias("kind"), to_day("kyc_start_ts").alias("day")),
        F.struct(F.lit("activation").alias("kind"), to_day("activation_ts").alias("day")),
    )).alias("s")).select("s.kind", "s.day")
    one = F.lit(1)
    parts = [
        _day_rows(stacked, F.col("day"), signups=F.when(F.col("kind") == "signup", one),
                  kyc_starts=F.when(F.col("kind") == "kyc", one),
                  activations=F.when(F.col("kind") == "activation", one)),
        # daily_activity holds one row per (user, day): counting non-NULL users is the
        # distinct count without a distinct aggregation.
        _day_rows(activity, F.col("event_date"), activity_rows=one,
                  dau=F.when(F.col("user_id").isNotNull(), one),
                  android=F.col("android_events"), ios=F.col("ios_events"), web=F.col("web_events")),
        _day_rows(stg_txns, to_day("transaction_timestamp"), gmv=F.col("amount"), fees=F.col("fee")),
        _day_rows(spend_cal, F.col("date"), spend=F.coalesce("spend", F.lit(0))),
    ]
    if events is not None:
        pairs = (events.filter(F.col("user_id").isNotNull() & F.col("platform").isin(list(PLATFORMS)))
                 .select(to_day("event_timestamp").alias("day"), "platform", "user_id")
                 .filter(F.col("day").between(F.lit(start), F.lit(end))).distinct())
        parts.append(_day_rows(pairs, F.col("day"), **{
            f"{p}_users": F.when(F.col("platform") == p, one) for p in PLATFORMS}))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (union.filter(F.col("day").between(F.lit(start), F.lit(end)))
            .groupBy("day").agg(*[F.sum(m).alias(m) for m in _DAY_MEASURES]))


def daily_kpis(spark: SparkSession, funnel: DataFrame, activity: DataFrame, stg_txns: DataFrame,
               spend_cal: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31",
               corrected: bool = False, events: DataFrame | None = None) -> DataFrame:
    """Twelve KPIs for every day from ``start`` to ``end``, idle days included.

    Signups, KYC starts and activations count each user on the day the step first happened.
    GMV and fees cover every transaction row of the day (any user); spend every spend row.
    DAU counts distinct users of the daily activity.  As the warehouse computes them, the
    platform columns sum events (NULL on a day without activity) and the conversion rate is
    an integer division; ``corrected=True`` counts platform users instead (needs ``events``)
    and uses a true ratio.
    """
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if corrected and events is None:
        raise ValueError("corrected daily KPIs need the event log")
    spine = day_spine(spark, s, e)
    measures = _day_measures(funnel, activity, stg_txns, spend_cal, events if corrected else None, s, e)
    joined = gap_fill_join(spine, "calendar_day", (measures, "day"))
    signups = F.coalesce("signups", F.lit(0))
    activations = F.coalesce("activations", F.lit(0))
    dau = F.coalesce("dau", F.lit(0))
    if corrected:
        platform_cols = [F.coalesce(f"{p}_users", F.lit(0)).alias(f"active_users_{p}") for p in PLATFORMS]
        conversion = F.when((signups > 0) & (activations > 0),
                            round_ratio(activations, signups, 2, operand_scale=0))
    else:
        platform_cols = [F.when(F.col("activity_rows") > 0, F.col(p)).alias(f"active_users_{p}")
                         for p in PLATFORMS]
        conversion = F.when((signups > 0) & (activations > 0),
                            integer_ratio(activations, signups)).cast("decimal(18,2)")
    return joined.select(
        "calendar_day",
        signups.cast("long").alias("new_signups"),
        F.coalesce("kyc_starts", F.lit(0)).cast("long").alias("new_kyc_starts"),
        activations.cast("long").alias("new_activations"),
        round_to(F.coalesce("gmv", F.lit(0)), 2, MONEY).alias("gmv"),
        round_to(F.coalesce("fees", F.lit(0)), 2, MONEY).alias("fees"),
        round_to(F.coalesce("spend", F.lit(0)), 2, MONEY).alias("marketing_spend"),
        dau.cast("long").alias("dau"),
        *platform_cols,
        conversion.alias("conversion_rate"),
        F.when(dau > 0, round_ratio("gmv", dau, 2)).alias("gmv_per_active_user"),
    )


def user_value(activity: DataFrame, funnel: DataFrame, user_txns: DataFrame) -> DataFrame:
    """Engagement and money profile of every user with activity, unknown users included."""
    # (user_id, event_date) is unique in daily_activity, so counting dates counts distinct days.
    rolled = (activity.groupBy("user_id")
              .agg(F.count("event_date").alias("active_days"),
                   F.min("first_event_ts").alias("first_event_ts"),
                   F.max("last_event_ts").alias("last_event_ts"),
                   F.sum("total_events").alias("total_events")))
    f = funnel.select("user_id", "country", "acquisition_channel", "signup_date",
                      "activated_flag", "funnel_stage")
    t = user_txns.select("user_id", "total_txn_count", "gmv", "total_fees", "avg_txn_amount",
                         "first_transaction_ts", "last_transaction_ts")
    j = rolled.join(f, "user_id", "left").join(t, "user_id", "left")
    return j.select(
        "user_id", "country", "acquisition_channel", "signup_date", "activated_flag",
        "funnel_stage", "total_txn_count", "gmv", "total_fees", "avg_txn_amount",
        "first_transaction_ts", "last_transaction_ts", "total_events", "first_event_ts",
        "last_event_ts", "active_days",
        elapsed_days(F.col("signup_date").cast("timestamp_ntz"), "last_event_ts").alias("lifetime_days"),
        round_ratio(F.nullif("gmv", F.lit(0)), "active_days", 2).alias("gmv_per_active_days"),
        round_ratio("total_fees", "total_txn_count", 2).alias("avg_fee_per_txn"),
    )
