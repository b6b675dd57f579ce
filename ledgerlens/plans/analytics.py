"""Reports answering the warehouse's business questions beyond its stored models: retention
at weekly and monthly grain, signups by period, funnel conversion and step times, LTV curves
and payback timing, revenue matrices and growth, rolling and sliding-window activity,
country roll-ups, RFM scores and approximate counts.

Scale notes.  Inputs are reduced to per-user or per-user-day rows before they meet the users
table, windows are partitioned by channel, cohort or user (bounded by the calendar), and
the few windows without a partition run over calendar-sized frames only.  Distinct counts
over sliding windows are computed from per-user activity runs, not by exploding each day
into its window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    MONEY,
    calendar_days,
    is_weekend,
    months_between_periods,
    round_ratio,
    safe_ratio,
    to_day,
    truncate_period,
)
from ledgerlens.operators.relational import group_percentile, rank_score
from ledgerlens.plans.finance import user_day_fees
from ledgerlens.sources.calendar import day_spine


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# -- retention ------------------------------------------------------------------------
def period_cohort_retention(users: DataFrame, activity: DataFrame, unit: str) -> DataFrame:
    """Retention of weekly (Monday) or monthly signup cohorts: distinct users active N weeks
    or months after the cohort's start.  Users without a signup date, unknown users and NULL
    dates are left out; negatives are kept."""
    cohorts = (users.filter(F.col("signup_date").isNotNull())
               .select("user_id", truncate_period("signup_date", unit).alias("cohort")))
    sizes = cohorts.groupBy("cohort").agg(F.count_distinct("user_id").alias("cohort_size"))
    acts = (activity.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
            .select("user_id", truncate_period("event_date", unit).alias("period"))
            .distinct()
            .join(cohorts, "user_id"))
    if unit == "month":
        offset = months_between_periods("cohort", "period")
    else:
        offset = F.floor(calendar_days("cohort", "period") / 7).cast("int")
    active = (acts.withColumn("n", offset.cast("int"))
              .groupBy("cohort", "n").agg(F.count_distinct("user_id").alias("active_users")))
    name = "months_since_signup" if unit == "month" else "weeks_since_signup"
    return (active.join(F.broadcast(sizes), "cohort")
            .select(F.col("cohort").alias(f"cohort_{unit}"), F.col("n").alias(name),
                    "active_users", "cohort_size",
                    round_ratio("active_users", "cohort_size", 3, 0, "decimal(10,3)").alias("retention_rate")))


def signups_by_period(funnel: DataFrame) -> DataFrame:
    """Signups and eventual activations per signup day, ISO week and month."""
    grains = F.explode(F.array(
        F.struct(F.lit("day").alias("grain"), truncate_period("signup_ts", "day").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), truncate_period("signup_ts", "week").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), truncate_period("signup_ts", "month").alias("period_start")),
    ))
    return (funnel.filter(F.col("signup_ts").isNotNull())
            .select(grains.alias("g"), "activated_flag")
            .groupBy("g.grain", "g.period_start")
            .agg(F.count(F.lit(1)).alias("signups"), F.count_if("activated_flag").alias("activations"))
            .withColumn("activation_rate",
                        round_ratio("activations", "signups", 3, 0, "decimal(10,3)")))


# -- funnel ---------------------------------------------------------------------------
FUNNEL_FLAGS = (("kyc_started", "kyc_started_flag", "kyc_start_rate"),
                ("kyc_completed", "kyc_completed_flag", "kyc_complete_rate"),
                ("add_money_clicked", "add_money_clicked_flag", "add_money_rate"),
                ("activated", "activated_flag", "activation_rate"))

# Each funnel step and the step before it, by their first-time columns.
STEP_PAIRS = (("kyc_start", "signup_ts", "kyc_start_ts"),
              ("kyc_complete", "kyc_start_ts", "kyc_complete_ts"),
              ("add_money_click", "kyc_complete_ts", "add_money_click_ts"),
              ("activation", "add_money_click_ts", "activation_ts"))


def funnel_conversion_by_channel(funnel: DataFrame) -> DataFrame:
    """Per acquisition channel as stored: users reaching each step and their share."""
    agg = funnel.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("users"), *[F.count_if(flag).alias(n) for n, flag, _ in FUNNEL_FLAGS])
    return agg.select("acquisition_channel", "users", *[n for n, _, _ in FUNNEL_FLAGS],
                      *[round_ratio(n, "users", 3, 0, "decimal(10,3)").alias(r) for n, _, r in FUNNEL_FLAGS])


def funnel_step_durations(funnel: DataFrame) -> DataFrame:
    """Per channel and step: users, median and mean hours from the previous step.

    Durations are exact (microsecond) elapsed times.  The median is exact, with linear
    interpolation, and is computed by a range-partitioned ranking so that a channel holding
    most users is never gathered into one task.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(step).alias("step"),
                 F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                        F.timestamp_diff("MICROSECOND", F.col(a), F.col(b))).alias("micros"))
        for step, a, b in STEP_PAIRS]))
    durations = (funnel.select("acquisition_channel", pairs.alias("p"))
                 .select("acquisition_channel", "p.step", "p.micros")
                 .filter(F.col("micros").isNotNull()))
    counted = durations.groupBy("acquisition_channel", "step", "micros").agg(F.count(F.lit(1)).alias("k"))
    hour = 3_600_000_000
    stats = (counted.groupBy("acquisition_channel", "step")
             .agg(F.sum("k").alias("users"),
                  F.sum(F.col("micros").cast("decimal(38,0)") * F.col("k")).alias("total_micros")))
    median = group_percentile(counted, ["acquisition_channel", "step"], "micros", "k", 0.5, "median_micros")
    j = stats.join(median, stats.acquisition_channel.eqNullSafe(median.acquisition_channel)
                   & (stats.step == median.step))
    return j.select(stats.acquisition_channel, stats.step, F.col("users").cast("long"),
                    (F.col("median_micros") / hour).alias("median_hours"),
                    (F.col("total_micros").cast("double") / F.col("users") / hour).alias("mean_hours"))


def kyc_dropoff_users(funnel: DataFrame, events: DataFrame) -> DataFrame:
    """Users who started identity checks but never completed them, with their attempts
    (distinct kyc_start event ids; re-delivered copies count once)."""
    attempts = (events.filter(F.col("user_id").isNotNull() & (F.col("event_name") == "kyc_start"))
                .groupBy("user_id").agg(F.count_distinct("event_id").alias("kyc_attempts")))
    stuck = funnel.filter(F.col("kyc_started_flag") & ~F.col("kyc_completed_flag"))
    return (stuck.join(attempts, "user_id", "left")
            .select("user_id", "country", "acquisition_channel", "signup_ts", "kyc_start_ts",
                    F.coalesce("kyc_attempts", F.lit(0)).cast("long").alias("kyc_attempts")))


# -- lifetime value and payback -------------------------------------------------------
def _signup_offsets(users: DataFrame, stg_txns: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Per user and day: fees, GMV and count with the day's offset from signup and user
    attributes.  Users without a signup date are dropped."""
    u = users.filter(F.col("signup_date").isNotNull()).select(
        "user_id", to_day("signup_date").alias("signup_day"), *attrs)
    return (user_day_fees(stg_txns).join(u, "user_id")
            .withColumn("offset", calendar_days("signup_day", "txn_date")))


def ltv_curve_by_channel(users: DataFrame, stg_txns: DataFrame, days: int = 90) -> DataFrame:
    """Per channel, mean cumulative fees per user for each day 0..``days`` after signup."""
    dated = users.filter(F.col("signup_date").isNotNull())
    sizes = dated.groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("users"))
    daily = (_signup_offsets(users, stg_txns, ["acquisition_channel"])
             .filter(F.col("offset").between(0, days))
             .groupBy(F.col("acquisition_channel").alias("f_channel"), F.col("offset").alias("f_offset"))
             .agg(F.sum("fees").alias("fees")))
    grid = sizes.select("acquisition_channel", "users",
                        F.explode(F.sequence(F.lit(0), F.lit(days))).alias("days_since_signup"))
    j = grid.join(daily, grid.acquisition_channel.eqNullSafe(daily.f_channel)
                  & (grid.days_since_signup == daily.f_offset), "left")
    w = (Window.partitionBy("acquisition_channel").orderBy("days_since_signup")
         .rowsBetween(Window.unboundedPreceding, 0))
    cum = F.coalesce(F.sum("fees").over(w), F.lit(0)).cast(MONEY)
    return (j.select("acquisition_channel", "days_since_signup", F.col("users").cast("long"),
                     cum.alias("cumulative_fees"))
            .withColumn("avg_ltv", round_ratio("cumulative_fees", "users", 2)))


def channel_payback_day(ltv: DataFrame, attribution: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """For each channel and signup month paired in payback, the first day after signup on
    which the cohort's cumulative fees cover that month's attributed spend."""
    cohort_users = (ltv.filter(F.col("signup_date").isNotNull())
                    .select("user_id", "acquisition_channel", "signup_date",
                            truncate_period("signup_date", "month").alias("signup_month")))
    sizes = cohort_users.groupBy("acquisition_channel", "signup_month").agg(
        F.count(F.lit(1)).alias("cohort_users"))
    spend = (attribution.groupBy(F.col("channel").alias("acquisition_channel"),
                                 truncate_period("date", "month").alias("signup_month"))
             .agg(F.sum("mkt_spend").alias("cohort_spend")))
    pairs = sizes.join(spend, ["acquisition_channel", "signup_month"])
    daily = (user_day_fees(stg_txns)
             .join(cohort_users, "user_id")
             .withColumn("offset", calendar_days("signup_date", "txn_date"))
             .filter(F.col("offset") >= 0)
             .groupBy("acquisition_channel", "signup_month", "offset")
             .agg(F.sum("fees").alias("fees")))
    w = (Window.partitionBy("acquisition_channel", "signup_month").orderBy("offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    cum = daily.withColumn("cum", F.sum("fees").over(w))
    j = cum.join(pairs.select("acquisition_channel", "signup_month", "cohort_spend"),
                 ["acquisition_channel", "signup_month"])
    reached = (j.groupBy("acquisition_channel", "signup_month")
               .agg(F.min(F.when(F.col("cum") >= F.col("cohort_spend"), F.col("offset"))).alias("first_day"),
                    F.sum("fees").alias("fees_total"),
                    F.sum(F.when(F.col("offset") == 0, F.col("fees"))).alias("day0")))
    out = pairs.join(reached, ["acquisition_channel", "signup_month"], "left")
    spend_c = F.col("cohort_spend")
    payback = (F.when(spend_c.isNull() | (spend_c == 0), F.lit(0))
               .when(F.coalesce("day0", F.lit(0)) >= spend_c, F.lit(0))
               .otherwise(F.col("first_day")))
    return out.select("acquisition_channel", "signup_month", F.col("cohort_users").cast("long"),
                      spend_c.cast(MONEY).alias("cohort_spend"),
                      F.coalesce("fees_total", F.lit(0)).cast(MONEY).alias("fees_to_date"),
                      payback.cast("int").alias("payback_day"))


def spend_recovery_day(spark: SparkSession, users: DataFrame, stg_txns: DataFrame, spend: DataFrame,
                       start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Per spend channel: the first day of the calendar on which cumulative fee revenue of its
    users covers its cumulative spend, with the year's totals."""
    s, e = _d(start), _d(end)
    day_spend = (spend.filter(F.col("date").between(F.lit(s), F.lit(e)))
                 .groupBy(F.col("channel").alias("c"), F.col("date").alias("day"))
                 .agg(F.sum(F.coalesce(F.col("amount_spent").cast(MONEY), F.lit(0).cast(MONEY))).alias("sp")))
    u = users.select("user_id", F.col("acquisition_channel").alias("c"))
    day_rev = (user_day_fees(stg_txns).filter(F.col("txn_date").between(F.lit(s), F.lit(e)))
               .join(u, "user_id")
               .groupBy("c", F.col("txn_date").alias("day")).agg(F.sum("fees").alias("rv")))
    channels = spend.select(F.col("channel").alias("c")).distinct()
    grid = channels.select("c", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("day"))
    j = (grid.join(day_spend, ["c", "day"], "left").join(day_rev, ["c", "day"], "left"))
    w = Window.partitionBy("c").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = j.select("c", "day", F.coalesce(F.sum("sp").over(w), F.lit(0)).alias("cs"),
                   F.coalesce(F.sum("rv").over(w), F.lit(0)).alias("cr"),
                   F.col("sp"), F.col("rv"))
    return (cum.groupBy(F.col("c").alias("channel"))
            .agg(F.coalesce(F.sum("sp"), F.lit(0)).cast(MONEY).alias("total_spend"),
                 F.coalesce(F.sum("rv"), F.lit(0)).cast(MONEY).alias("total_revenue"),
                 F.min(F.when((F.col("cs") > 0) & (F.col("cr") >= F.col("cs")), F.col("day"))).alias("recovery_day")))


# -- revenue --------------------------------------------------------------------------
def cohort_revenue_matrix(users: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """Fees, GMV and paying users of each signup-month cohort in each transaction month."""
    dated = users.filter(F.col("signup_date").isNotNull()).select(
        "user_id", truncate_period("signup_date", "month").alias("cohort_month"))
    sizes = dated.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_user_month = (stg_txns.filter(F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
                      .groupBy("user_id", truncate_period("transaction_timestamp", "month").alias("txn_month"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("gmv"), F.sum("fee").alias("fees")))
    cells = (per_user_month.join(dated, "user_id")
             .groupBy("cohort_month", "txn_month")
             .agg(F.count(F.lit(1)).alias("payers"), F.sum("n").alias("txn_count"),
                  F.sum("gmv").alias("gmv"), F.sum("fees").alias("fees")))
    return (cells.join(F.broadcast(sizes), "cohort_month")
            .select("cohort_month", "txn_month", F.col("cohort_size").cast("long"),
                    F.col("payers").cast("long"), F.col("txn_count").cast("long"),
                    F.coalesce("gmv", F.lit(0)).cast(MONEY).alias("gmv"),
                    F.coalesce("fees", F.lit(0)).cast(MONEY).alias("fees")))


def take_rate_by_flow(stg_txns: DataFrame) -> DataFrame:
    """GMV, fees and take rate (fees / GMV) per transaction type and currency as stored, every
    row counted."""
    return (stg_txns.groupBy(F.col("txn_type").alias("type"), "currency")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("gmv"),
                 F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("fees"))
            .withColumn("take_rate", safe_ratio("fees", "gmv")))


def monthly_gmv_by_currency(stg_txns: DataFrame) -> DataFrame:
    """Monthly GMV, fees, transactions and paying users per currency as stored."""
    return (stg_txns.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(truncate_period("transaction_timestamp", "month").alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.count_distinct("user_id").alias("payers"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("gmv"),
                 F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("fees")))


def mom_revenue_growth_by_channel(users: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """Fee revenue per channel and transaction month with growth over the calendar month
    just before (NULL when that month has no row or no revenue)."""
    per_user_month = (stg_txns.filter(F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
                      .groupBy("user_id", truncate_period("transaction_timestamp", "month").alias("month"))
                      .agg(F.sum("fee").alias("fees")))
    monthly = (per_user_month.join(users.select("user_id", "acquisition_channel"), "user_id")
               .groupBy("acquisition_channel", "month").agg(F.sum("fees").alias("rev")))
    w = Window.partitionBy("acquisition_channel").orderBy("month")
    prev_month, prev_rev = F.lag("month").over(w), F.lag("rev").over(w)
    out = monthly.select("acquisition_channel", "month", F.col("rev").cast(MONEY).alias("revenue"),
                         F.when(prev_month == F.add_months("month", -1), prev_rev).cast(MONEY).alias("prev_revenue"))
    return out.withColumn("growth_rate", F.when(F.col("prev_revenue") != 0, round_ratio(
        F.col("revenue") - F.col("prev_revenue"), "prev_revenue", 3)))


def monthly_user_monetization(stg_txns: DataFrame) -> DataFrame:
    """Per transaction month: paying users and GMV, fees and transactions per paying user.

    Every row with a user and a time counts (repeats and unknown users included); each user's
    month is aggregated first, so a busy account adds one row to the monthly roll-up.
    """
    per_user_month = (stg_txns.filter(F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
                      .groupBy("user_id", truncate_period("transaction_timestamp", "month").alias("month"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("gmv"), F.sum("fee").alias("fees")))
    monthly = per_user_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("paying_users"), F.sum("n").alias("txn_count"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        F.coalesce(F.sum("fees"), F.lit(0)).cast(MONEY).alias("fees"))
    return monthly.select(
        "month", F.col("paying_users").cast("long"), F.col("txn_count").cast("long"), "gmv", "fees",
        round_ratio("txn_count", "paying_users", 3, 0).alias("txns_per_payer"),
        round_ratio("gmv", "paying_users", 2).alias("gmv_per_payer"),
        round_ratio("fees", "paying_users", 2).alias("fees_per_payer"))


def country_monthly_kpis(funnel: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """Per user country and month: signups, activations, GMV and fees of known users."""
    people = funnel.select("user_id", "country", "signup_ts", "activation_ts")
    su = people.filter(F.col("signup_ts").isNotNull()).select(
        "country", truncate_period("signup_ts", "month").alias("month"),
        F.lit(1).alias("s"), F.lit(0).alias("a"), F.lit(None).cast(MONEY).alias("g"),
        F.lit(None).cast(MONEY).alias("f"), F.lit(0).alias("t"))
    ac = people.filter(F.col("activation_ts").isNotNull()).select(
        "country", truncate_period("activation_ts", "month").alias("month"),
        F.lit(0).alias("s"), F.lit(1).alias("a"), F.lit(None).cast(MONEY).alias("g"),
        F.lit(None).cast(MONEY).alias("f"), F.lit(0).alias("t"))
    tx = (stg_txns.filter(F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
          .groupBy("user_id", truncate_period("transaction_timestamp", "month").alias("month"))
          .agg(F.sum("amount").alias("g"), F.sum("fee").alias("f"), F.count(F.lit(1)).alias("t"))
          .join(people.select("user_id", "country"), "user_id")
          .select("country", "month", F.lit(0).alias("s"), F.lit(0).alias("a"), "g", "f", "t"))
    allp = su.unionByName(ac).unionByName(tx)
    agg = allp.groupBy("country", "month").agg(
        F.sum("s").cast("long").alias("signups"), F.sum("a").cast("long").alias("activations"),
        F.coalesce(F.sum("g"), F.lit(0)).cast(MONEY).alias("gmv"),
        F.coalesce(F.sum("f"), F.lit(0)).cast(MONEY).alias("fees"), F.sum("t").alias("t"))
    return (agg.filter((F.col("signups") > 0) | (F.col("activations") > 0) | (F.col("t") > 0)
                       | (F.col("gmv") != 0) | (F.col("fees") != 0))
            .drop("t"))


def high_roi_channel_months(performance: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Channel-months whose rounded ROI exceeds ``threshold``."""
    return (performance.filter(F.col("roi") > F.lit(threshold))
            .select("channel", "month", "mkt_spend", "total_revenue", "roi"))


def top_users_by_gmv(user_txns: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest GMV, ranked 1..k (ties broken by user id).

    Spark keeps a per-partition top ``k`` and merges them, so only k rows per partition move.
    """
    order = [F.desc("gmv"), F.asc("user_id")]
    return (user_txns.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select(F.col("rank").cast("int"), "user_id", "gmv", "total_txn_count", "total_fees"))


def user_lifetime_by_cohort(value: DataFrame) -> DataFrame:
    """Per signup month: users, their mean, median and longest lifetime (whole days from signup to
    the last event), and how many were still active 30 or more days after signup."""
    life = (value.filter(F.col("signup_date").isNotNull() & F.col("lifetime_days").isNotNull())
            .select(truncate_period("signup_date", "month").alias("cohort_month"), "lifetime_days"))
    counted = life.groupBy("cohort_month", "lifetime_days").agg(F.count(F.lit(1)).alias("k"))
    return (counted.groupBy("cohort_month")
            .agg(F.sum("k").cast("long").alias("users"),
                 F.sum(F.col("lifetime_days") * F.col("k")).alias("total_days"),
                 F.percentile(F.col("lifetime_days").cast("double"), 0.5, F.col("k")).alias("median_lifetime_days"),
                 F.sum(F.when(F.col("lifetime_days") >= 30, F.col("k")).otherwise(0)).cast("long").alias("retained_30d"),
                 F.max("lifetime_days").cast("long").alias("max_lifetime_days"))
            .select("cohort_month", "users",
                    round_ratio("total_days", "users", 3, 0).alias("avg_lifetime_days"),
                    "median_lifetime_days", "retained_30d", "max_lifetime_days"))


def device_mix_by_channel(users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Per month and acquisition channel: active users, and those on mobile and on desktop.

    A user's month is one row before channels are looked up, so busy accounts don't weigh more.
    """
    on = {d: F.max((F.coalesce("device_type", F.lit("")) == d).cast("int")).alias(d) for d in ("mobile", "desktop")}
    per_user = (stg_events.filter(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("user_id", truncate_period("event_timestamp", "month").alias("month")).agg(*on.values()))
    counted = (per_user.join(users.select("user_id", "acquisition_channel"), "user_id")
               .groupBy("month", "acquisition_channel")
               .agg(F.count(F.lit(1)).alias("active_users"), *[F.sum(d).cast("long").alias(f"{d}_users") for d in on]))
    return counted.select("*", *[round_ratio(f"{d}_users", "active_users", 3, 0, "decimal(10,3)").alias(f"{d}_share") for d in on])


def reversal_rate_by_currency(stg_txns: DataFrame) -> DataFrame:
    """Per month and currency as stored: the share of transactions, and of their absolute value,
    that are reversals (a negative amount, or the type ``reversal``)."""
    reversal = F.coalesce(F.col("amount") < 0, F.lit(False)) | F.coalesce(F.col("txn_type") == "reversal", F.lit(False))
    value = F.abs("amount")
    return (stg_txns.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(truncate_period("transaction_timestamp", "month").alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.count_if(reversal).alias("reversal_count"),
                 F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias("total_value"),
                 F.coalesce(F.sum(F.when(reversal, value)), F.lit(0)).cast(MONEY).alias("reversed_value"))
            .select("*", safe_ratio("reversal_count", "txn_count").alias("reversal_txn_share"),
                    safe_ratio("reversed_value", "total_value").alias("reversal_value_share")))


def monthly_growth_accounting(activity: DataFrame, year: int = 2024) -> DataFrame:
    """Per month of ``year``: active users split into new, retained and resurrected ones, and how many
    of the month before's were lost.

    Each active month of a user is compared with the user's previous and next one, so a month's
    counts come from one sum over user-months; idle months are filled in from the calendar.
    """
    months = (activity.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
              .select("user_id", truncate_period("event_date", "month").alias("month")).distinct())
    own = Window.partitionBy("user_id").orderBy("month")
    near = months.select("month", F.lag("month").over(own).alias("before"), F.lead("month").over(own).alias("after"))
    following = F.add_months("month", 1)
    kept = F.coalesce(F.col("before") == F.add_months("month", -1), F.lit(False))
    here = near.select("month", F.lit(1).alias("active_users"), F.col("before").isNull().cast("int").alias("new_users"),
                       kept.cast("int").alias("retained_users"),
                       (F.col("before").isNotNull() & ~kept).cast("int").alias("resurrected_users"), F.lit(0).alias("churned_users"))
    lost = near.filter(F.coalesce(F.col("after") != following, F.lit(True))).select(
        following.alias("month"), *[F.lit(0).alias(c) for c in here.columns[1:-1]], F.lit(1).alias("churned_users"))
    calendar = activity.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(_d(f"{year}-01-01")), F.lit(_d(f"{year}-12-01")), F.expr("interval 1 month"))).alias("month"),
        *[F.lit(0).alias(c) for c in here.columns[1:]])
    return (here.unionByName(lost).unionByName(calendar).filter(F.year("month") == year)
            .groupBy("month").agg(*[F.sum(c).cast("long").alias(c) for c in here.columns[1:]]))


# -- rolling and sliding activity -----------------------------------------------------
def rolling_7day_kpis(daily: DataFrame) -> DataFrame:
    """Trailing seven-day sums of the daily KPIs and mean DAU (a calendar-sized frame)."""
    w = Window.orderBy("calendar_day").rowsBetween(-6, 0)
    return daily.select(
        "calendar_day",
        F.count(F.lit(1)).over(w).cast("int").alias("window_days"),
        F.sum("new_signups").over(w).cast("long").alias("signups_7d"),
        F.sum("new_activations").over(w).cast("long").alias("activations_7d"),
        F.sum("gmv").over(w).cast(MONEY).alias("gmv_7d"),
        F.sum("fees").over(w).cast(MONEY).alias("fees_7d"),
        F.sum("marketing_spend").over(w).cast(MONEY).alias("spend_7d"),
        F.sum("dau").over(w).alias("dau_sum"),
    ).withColumn("avg_dau_7d", round_ratio("dau_sum", "window_days", 3, 0)).drop("dau_sum")


def _coverage(active_days: DataFrame, calendar: DataFrame, width: int, out: str) -> DataFrame:
    """Per calendar day, the number of users active on that day or the ``width - 1`` days
    before.

    Each user's active days are merged into runs whose windows touch; a run covering days
    d1..dm adds one user to days d1 .. dm + width - 1.  Summing the +1/-1 marks per day and
    accumulating them in day order gives the distinct count without exploding days.  The
    calendar days join as zero marks so every day gets a value; the running sum is over
    distinct days only, a calendar-sized frame.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    prev, nxt = F.lag("day").over(w), F.lead("day").over(w)
    marks = active_days.select(
        "day",
        F.when(prev.isNull() | (F.datediff("day", prev) > width), 1).otherwise(0).alias("starts"),
        F.when(nxt.isNull() | (F.datediff(nxt, "day") > width), 1).otherwise(0).alias("ends"))
    plus = marks.groupBy("day").agg(F.sum("starts").alias("delta"))
    minus = marks.groupBy(F.date_add("day", width).alias("day")).agg((-F.sum("ends")).alias("delta"))
    zero = calendar.select(F.col("calendar_day").alias("day"), F.lit(0).cast("long").alias("delta"))
    deltas = plus.unionByName(minus).unionByName(zero).groupBy("day").agg(F.sum("delta").alias("delta"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (deltas.select(F.col("day").alias("calendar_day"), F.sum("delta").over(running).alias(out))
            .join(calendar, "calendar_day"))


def active_users_wau_mau(spark: SparkSession, activity: DataFrame, start: str = "2024-01-01",
                         end: str = "2024-12-31") -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for each calendar day, and stickiness."""
    s, e = _d(start), _d(end)
    days = (activity.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()
                            & (F.col("event_date") <= F.lit(e)))
            .select("user_id", F.col("event_date").alias("day")))
    dau = days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    spine = day_spine(spark, s, e, "calendar_day")
    wau = _coverage(days, spine, 7, "wau")
    mau = _coverage(days, spine, 30, "mau")
    out = (spine.join(F.broadcast(dau.filter(F.col("day") >= F.lit(s))), spine.calendar_day == dau.day, "left")
           .select("calendar_day", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"))
           .join(wau, "calendar_day").join(mau, "calendar_day"))
    return out.select("calendar_day", "dau", F.col("wau").cast("long"), F.col("mau").cast("long"),
                      F.when(F.col("mau") > 0, round_ratio("dau", "mau", 3, 0, "decimal(10,3)")).alias("stickiness"))


def period_kpis(daily: DataFrame, activity: DataFrame, unit: str = "month", start: str = "2024-01-01",
                end: str = "2024-12-31") -> DataFrame:
    """Roll-up of the daily KPIs by month or Monday week, with the period's distinct active
    users (activity inside the calendar) and a true conversion ratio.

    Keyed by period, the active-user side has one row per week or month of the calendar.
    """
    s, e = _d(start), _d(end)
    key = "month" if unit == "month" else "week_start"
    active = "mau" if unit == "month" else "wau"
    sums = (daily.groupBy(truncate_period("calendar_day", unit).alias(key))
            .agg(*[F.sum(c).alias(c) for c in ("new_signups", "new_kyc_starts", "new_activations",
                                               "gmv", "fees", "marketing_spend")]))
    users = (activity.filter(F.col("user_id").isNotNull() & F.col("event_date").between(F.lit(s), F.lit(e)))
             .groupBy(truncate_period("event_date", unit).alias(key))
             .agg(F.count_distinct("user_id").alias(active)))
    j = sums.join(F.broadcast(users), key, "left")
    m = F.coalesce(active, F.lit(0))
    return j.select(key, F.col("new_signups").cast("long"), F.col("new_kyc_starts").cast("long"),
                    F.col("new_activations").cast("long"), F.col("gmv").cast(MONEY),
                    F.col("fees").cast(MONEY), F.col("marketing_spend").cast(MONEY),
                    m.cast("long").alias(active),
                    round_ratio("new_activations", "new_signups", 3, 0, "decimal(10,3)").alias("conversion_rate"),
                    F.when(m > 0, round_ratio("gmv", m, 2)).alias("gmv_per_active_user"))


def monthly_kpis(daily: DataFrame, activity: DataFrame, start: str = "2024-01-01",
                 end: str = "2024-12-31") -> DataFrame:
    """Monthly roll-up of the daily KPIs with monthly active users and true conversion."""
    return period_kpis(daily, activity, "month", start, end)


def weekly_kpis(daily: DataFrame, activity: DataFrame, start: str = "2024-01-01",
                end: str = "2024-12-31") -> DataFrame:
    """Weekly (Monday) roll-up of the daily KPIs with weekly active users and true conversion."""
    return period_kpis(daily, activity, "week", start, end)


def spend_weekday_efficiency(spend_cal: DataFrame, users: DataFrame) -> DataFrame:
    """Per channel and weekday/weekend: spend, signups and cost per signup."""
    sp = (spend_cal.filter(F.col("date").isNotNull())
          .groupBy(F.col("channel").alias("sc"), F.col("is_weekend").alias("sw"))
          .agg(F.sum("spend").alias("spend")))
    su = (users.filter(F.col("signup_date").isNotNull())
          .groupBy(F.col("acquisition_channel").alias("uc"), is_weekend(to_day("signup_date")).alias("uw"))
          .agg(F.count(F.lit(1)).alias("signups")))
    j = sp.join(su, sp.sc.eqNullSafe(su.uc) & (sp.sw == su.uw), "full")
    spend = F.coalesce("spend", F.lit(0)).cast(MONEY)
    signups = F.coalesce("signups", F.lit(0)).cast("long")
    return j.select(F.coalesce("sc", "uc").alias("channel"), F.coalesce("sw", "uw").alias("is_weekend"),
                    spend.alias("spend"), signups.alias("signups"),
                    round_ratio(spend, signups, 2).alias("cost_per_signup"))


# -- segmentation ---------------------------------------------------------------------
def rfm_segments(user_txns: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Recency, frequency and monetary scores (1-5) of every paying user.

    A score is 1 + floor(5 (r - 1) / n), r being the user's rank from the worst value (ties
    share the smallest rank).  Only distinct values are ranked, so users who share one are never
    gathered, and every user is scored in place.
    """
    paying = (user_txns.filter((F.col("total_txn_count") > 0) & F.col("last_transaction_ts").isNotNull())
              .select("user_id",
                      F.datediff(F.lit(_d(as_of)), to_day("last_transaction_ts")).alias("recency_days"),
                      F.col("total_txn_count").cast("long").alias("frequency"), F.col("gmv").cast(MONEY).alias("monetary"))
              .withColumn("freshness", -F.col("recency_days")).checkpoint())
    n = paying.count()
    scores = {out: rank_score(paying, value, 5, n)
              for out, value in (("r_score", "freshness"), ("f_score", "frequency"), ("m_score", "monetary"))}
    return (paying.withColumns(scores).drop("freshness")
            .withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score")))


# -- approximate counts ---------------------------------------------------------------
def approx_daily_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct active users per day (relative error ``rsd``).

    ``activity`` may hold a user's day many times: tasks send sketches, not users."""
    return (activity.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).alias("approx_dau")))


def approx_monthly_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct active users per calendar month."""
    return (activity.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
            .groupBy(truncate_period("event_date", "month").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_mau")))


def approx_txn_amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per currency as stored (rank error
    at most n / ``accuracy``), with the exact row count."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (txns.filter(F.col("amount").isNotNull()).groupBy("currency")
            .agg(F.count(F.lit(1)).alias("txn_count"), q.alias("q"))
            .select("currency", "txn_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
