"""How users live with the app: how long they stay, in which order they start, and how they visit.

Scale notes.  Whatever is kept per user and day is aggregated first, so a busy account is many small
groups rather than one.  Groups that a window or a curve runs over are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY, elapsed_days, to_day, truncate_period
from ledgerlens.operators.relational import case_ladder, presence_flags, unified_events
from ledgerlens.sources.schemas import FUNNEL_STEPS
from ledgerlens.sources.sinks import append_rows

#: Size of an activity summary as a power of two; the usual error is about 1.2 percent.
SKETCH_BITS = 13


def user_survival_curves(users: DataFrame, activity: DataFrame, cutoff: str = "2024-12-31", active_days: int = 30) -> DataFrame:
    """Per signup month, the share of users still active after each number of days (product-limit estimate).

    A user is lost if their last activity is at or before midnight of ``cutoff`` minus ``active_days`` days.
    All others are only known to have stayed that long: they count as at risk until then and never as lost.
    Users without a signup date are left out.
    """
    since = dt.datetime.combine(dt.date.fromisoformat(cutoff) - dt.timedelta(days=active_days), dt.time())
    last = activity.where("user_id is not null").groupBy("user_id").agg(F.max("last_event_ts").alias("last_ts"))
    ages = (users.where("signup_date is not null").select("user_id", to_day("signup_date").alias("day")).join(last, "user_id")
            .select(truncate_period("day", "month").alias("cohort_month"),
                    elapsed_days(F.col("day").cast("timestamp_ntz"), "last_ts").cast("long").alias("lifetime_days"),
                    (F.col("last_ts") <= F.lit(since).cast("timestamp_ntz")).alias("lost")))
    counted = ages.groupBy("cohort_month", "lifetime_days").agg(
        F.count_if("lost").alias("lost_users"), F.count_if(~F.col("lost")).alias("still_active_users"))
    cohort = Window.partitionBy("cohort_month")
    later = cohort.orderBy(F.desc("lifetime_days")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = cohort.orderBy("lifetime_days").rowsBetween(Window.unboundedPreceding, 0)
    return (counted.withColumn("at_risk", F.sum(F.col("lost_users") + F.col("still_active_users")).over(later))
            .withColumn("survival", F.product(1 - F.col("lost_users") / F.col("at_risk")).over(earlier))
            .select("cohort_month", "lifetime_days", "at_risk", "lost_users", "still_active_users", "survival"))


def ordered_funnel(users: DataFrame, events: DataFrame, within_hours: int = 240, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per user, the onboarding steps passed one after the other within some hours of the signup.

    Each step's time is the user's earliest such event at or after the step before.  The chain is followed
    without the limit first: its times never fall, so the limit only cuts its end off, and what it would
    have been tells the late from those out of order.
    """
    funnel = events.where(F.col("user_id").isNotNull() & F.col("event_name").isin(list(steps))).select("user_id", "event_name", "event_timestamp")
    chain = users.select("user_id", F.col("signup_date").alias("signup_ts"))
    ever = funnel.groupBy("user_id").agg(F.count_distinct(F.when(F.col("event_timestamp").isNotNull(), F.col("event_name"))).alias("seen"))
    before = "signup_ts"
    for step in steps:
        reached = (funnel.where(F.col("event_name") == step).join(chain.select("user_id", before), "user_id")
                   .where(F.col("event_timestamp") >= F.col(before)).groupBy("user_id").agg(F.min("event_timestamp").alias(f"{step}_ts")))
        chain = chain.join(reached, "user_id", "left")
        before = f"{step}_ts"
    limit = F.col("signup_ts") + F.make_dt_interval(hours=F.lit(within_hours))
    in_time = [F.when(F.col(f"{s}_ts") <= limit, F.col(f"{s}_ts")) for s in steps]
    outcome = case_ladder([(presence_flags(in_time), "in_order"), (F.col(before).isNotNull(), "late"),
                           (F.col("seen") == len(steps), "out_of_order")], "incomplete")
    return chain.join(ever, "user_id", "left").select(
        "user_id", *[t.alias(f"{s}_ts") for s, t in zip(steps, in_time, strict=True)],
        sum(t.isNotNull().cast("int") for t in in_time).alias("steps_in_order"),
        F.when(F.col("signup_ts").isNotNull(), outcome).alias("outcome"))


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of one user's events in which none comes more than ``gap_minutes`` after the one before.

    Events are put in order within a user's day, and days are linked by their first and last event.  So no
    task holds more of a busy account than one day, and sessions still go on over midnight.
    """
    seen = (events.where("user_id is not null and event_timestamp is not null")
            .select("user_id", to_day("event_timestamp").alias("day"), F.col("event_timestamp").alias("ts"), "event_id", "event_name"))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    in_day, in_user = Window.partitionBy("user_id", "day").orderBy("ts"), Window.partitionBy("user_id").orderBy("day")
    starts = F.col("ts") > F.lag("ts").over(in_day) + gap
    # Sessions begun within the day; what the day's first event belongs to depends on the day before.
    within = seen.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("long")).withColumn(
        "nth", F.sum("starts").over(in_day.rangeBetween(Window.unboundedPreceding, 0)))
    days = within.groupBy("user_id", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("starts").alias("begun"))
    new = F.coalesce(F.col("first") > F.lag("last").over(in_user) + gap, F.lit(True)).cast("long")
    offsets = (days.withColumn("new", new)
               .withColumn("so_far", F.sum(F.col("new") + F.col("begun")).over(in_user.rowsBetween(Window.unboundedPreceding, 0)) - F.col("begun"))
               .select("user_id", "day", "so_far"))
    # One row per event first, as a session of a busy account may hold most of its events.
    single = (within.join(offsets, ["user_id", "day"]).withColumn("session_number", F.col("so_far") + F.col("nth"))
              .groupBy("user_id", "session_number", "event_id")
              .agg(F.min("ts").alias("from"), F.max("ts").alias("to"), F.max(F.col("event_name") == "activation").alias("activation")))
    return (single.groupBy("user_id", "session_number")
            .agg(F.min("from").alias("session_start"), F.max("to").alias("session_end"), F.count("event_id").alias("event_count"),
                 F.coalesce(F.max("activation"), F.lit(False)).alias("has_activation"))
            .select("user_id", "session_number", "session_start", "session_end",
                    F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")).alias("duration_secs"),
                    "event_count", "has_activation"))


# -- stored activity summaries ---------------------------------------------------------------
def activity_sketches(users: DataFrame, events: DataFrame) -> DataFrame:
    """For each day and platform with activity, a small summary of its distinct users (``users``)."""
    return (unified_events(users, events).where("user_id is not null and event_timestamp is not null")
            .groupBy(to_day("event_timestamp").alias("day"), "platform")
            .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users")))


def add_activity(new_users: DataFrame, new_events: DataFrame, table: str) -> None:
    """Append the summaries of new signups and events to the stored ones, which are neither read nor changed.

    A day may so have several summaries, which every count merges.  Adding the same rows again changes no count.
    """
    append_rows(activity_sketches(new_users, new_events), table)


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct users per day, week and month, by platform and over all, estimated from daily summaries alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), truncate_period("day", p).alias("period_start"))
                                  for p in ("day", "week", "month")]))
    scopes = F.explode(F.array(F.struct(F.lit(False).alias("all_platforms"), "platform"),
                               F.struct(F.lit(True).alias("all_platforms"), F.lit(None).cast("string").alias("platform"))))
    return (sketches.select("users", "platform", periods.alias("p")).select("users", "p.*", scopes.alias("s"))
            .select("users", "period", "period_start", "s.*").groupBy("period", "period_start", "all_platforms", "platform")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")))


# -- dashboards ------------------------------------------------------------------------------
def dashboard_cube(users: DataFrame, activity: DataFrame, txns: DataFrame, year: int = 2024) -> DataFrame:
    """Users and money of a year for every mix of month, country and channel, each split or taken as a whole.

    Facts are added up per user and month before the mixes are formed, so each user is a dozen rows at most.
    """
    in_year = F.year("day") == year
    active = (activity.select("user_id", F.col("event_date").alias("day")).where(in_year)
              .select("user_id", truncate_period("day", "month").alias("month"), F.lit(1).alias("active"), F.lit(0).alias("paying"),
                      F.lit(0).cast(MONEY).alias("gmv"), F.lit(0).cast(MONEY).alias("fees")))
    paid = (txns.select("user_id", to_day("transaction_timestamp").alias("day"), "amount", "fee").where(in_year)
            .select("user_id", truncate_period("day", "month").alias("month"), F.lit(0).alias("active"), F.lit(1).alias("paying"),
                    F.coalesce("amount", F.lit(0)).cast(MONEY).alias("gmv"), F.coalesce("fee", F.lit(0)).cast(MONEY).alias("fees")))
    monthly = (active.unionByName(paid).where("user_id is not null").groupBy("user_id", "month")
               .agg(F.max("active").alias("active"), F.max("paying").alias("paying"), F.sum("gmv").alias("gmv"), F.sum("fees").alias("fees")))
    facts = monthly.join(users.select("user_id", "country", "acquisition_channel"), "user_id")
    whole = [F.grouping(c).cast("boolean").alias(f"all_{name}") for c, name in
             (("month", "months"), ("country", "countries"), ("acquisition_channel", "channels"))]
    cube = facts.cube("month", "country", "acquisition_channel").agg(
        *whole, F.count_distinct(F.when(F.col("active") == 1, F.col("user_id"))).alias("active_users"),
        F.count_distinct(F.when(F.col("paying") == 1, F.col("user_id"))).alias("transacting_users"),
        F.sum("gmv").cast(MONEY).alias("gmv"), F.sum("fees").cast(MONEY).alias("fees"))
    return cube.select("month", "all_months", "country", "all_countries", "acquisition_channel", "all_channels",
                       "active_users", "transacting_users", "gmv", "fees")
