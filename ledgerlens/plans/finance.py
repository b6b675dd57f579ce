"""Money models: per-user transaction profile, revenue summary, lifetime value, revenue
trends by signup cohort and monthly profitability.

Scale notes.  Transactions are the largest table and one account may hold a large share of
them.  Per-user figures are aggregated before any join (map-side partial aggregation
absorbs the hot account), and row-level needs such as "fees within N days of signup" are
first reduced to one row per user and day, so the join with users never sees more than a
few hundred rows for any account.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    MONEY,
    calendar_days,
    elapsed_days,
    round_ratio,
    round_to,
    to_day,
    truncate_period,
)
from ledgerlens.sources.calendar import month_spine
from ledgerlens.sources.schemas import TXN_TYPES


def _zero():
    return F.lit(0).cast(MONEY)


def user_transactions(users: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """Per user: counts by type, GMV, fees, mean amount, first and last transaction time.

    Every user is kept (zeros and NULL times without transactions); every transaction row
    of a known user counts, repeats included.  Currencies are summed as they are.
    """
    per_user = (stg_txns.filter(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("amount").alias("amount_sum"),
                     F.count("amount").alias("amount_n"),
                     F.sum("fee").alias("fee_sum"),
                     *[F.count_if(F.col("txn_type") == t).alias(f"{t}_txn_count") for t in TXN_TYPES],
                     F.min("transaction_timestamp").alias("first_transaction_ts"),
                     F.max("transaction_timestamp").alias("last_transaction_ts")))
    j = users.select("user_id").join(per_user, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("total_txn_count"),
        round_to(F.coalesce("amount_sum", _zero()), 2, MONEY).alias("gmv"),
        round_to(F.coalesce("fee_sum", _zero()), 2, MONEY).alias("total_fees"),
        *[F.coalesce(f"{t}_txn_count", F.lit(0)).cast("long").alias(f"{t}_txn_count") for t in TXN_TYPES],
        round_ratio("amount_sum", "amount_n", 2).alias("avg_txn_amount"),
        "first_transaction_ts", "last_transaction_ts",
    )


def revenue_summary(funnel: DataFrame, user_txns: DataFrame, cutoff: str = "2024-12-31",
                    active_days: int = 30) -> DataFrame:
    """Per user: GMV, revenue, count, take rate, engagement span and recent activity.

    ``is_active_customer``: last transaction strictly after midnight of ``cutoff`` minus
    ``active_days`` days (no upper bound); false without transactions.
    """
    since = dt.datetime.combine(dt.date.fromisoformat(cutoff) - dt.timedelta(days=active_days),
                                dt.time())
    j = funnel.select("user_id", "country", "acquisition_channel", "signup_date").join(
        user_txns, "user_id")
    return j.select(
        "user_id", "country", "acquisition_channel", "signup_date",
        F.col("gmv").alias("gmv_per_user"),
        F.col("total_fees").alias("revenue_per_user"),
        F.col("total_txn_count").alias("txn_per_user"),
        F.try_divide(F.col("total_fees"), F.col("gmv")).cast("double").alias("take_rate"),
        F.try_divide(F.col("gmv"), F.col("total_txn_count").cast("decimal(20,0)"))
        .cast("double").alias("avg_gmv_per_txn"),
        elapsed_days("first_transaction_ts", "last_transaction_ts").alias("days_between_first_last_txn"),
        F.coalesce(F.col("last_transaction_ts") > F.lit(since).cast("timestamp_ntz"),
                   F.lit(False)).alias("is_active_customer"),
    )


def user_day_fees(stg_txns: DataFrame) -> DataFrame:
    """Fees per user and calendar day (NULL users and times dropped, repeats counted).

    This is the compact form of the transaction log used by every signup-relative revenue
    figure: at most one row per account and day, whatever the account's volume.
    """
    return (stg_txns.filter(F.col("user_id").isNotNull()
                            & F.col("transaction_timestamp").isNotNull())
            .groupBy("user_id", to_day("transaction_timestamp").alias("txn_date"))
            .agg(F.sum("fee").alias("fees"), F.sum("amount").alias("gmv"),
                 F.count(F.lit(1)).alias("txn_count")))


def customer_ltv(revenue: DataFrame, stg_txns: DataFrame, horizons: Sequence[int] = (30, 90),
                 signups: DataFrame | None = None) -> DataFrame:
    """Per user, fees on calendar days 0..N after signup for each horizon N (ends included,
    repeats counted, 0.00 when none) and ``ltv_total`` = lifetime revenue.

    ``signups`` (user_id, signup_date as a date) may be given to read signup dates from a
    narrower table than the revenue summary; it must hold the same dates.
    """
    dates = signups if signups is not None else revenue
    signup = dates.select("user_id", "signup_date").filter(F.col("signup_date").isNotNull())
    offsets = (user_day_fees(stg_txns).join(signup, "user_id")
               .withColumn("offset", calendar_days("signup_date", "txn_date")))
    sums = offsets.groupBy("user_id").agg(
        *[F.sum(F.when(F.col("offset").between(0, n), F.col("fees"))).alias(f"ltv_{n}d_raw")
          for n in horizons])
    j = revenue.join(sums, "user_id", "left")
    return j.select(
        "user_id", "country", "acquisition_channel", "signup_date", "gmv_per_user",
        "revenue_per_user", "days_between_first_last_txn",
        *[round_to(F.coalesce(f"ltv_{n}d_raw", _zero()), 2, MONEY).alias(f"ltv_{n}d") for n in horizons],
        F.col("revenue_per_user").alias("ltv_total"),
    )


def _signup_cohorts(revenue: DataFrame) -> DataFrame:
    """revenue_summary rolled up by signup month and channel (NULL signups dropped)."""
    return (revenue.filter(F.col("signup_date").isNotNull())
            .groupBy(truncate_period("signup_date", "month").alias("signup_month"),
                     "acquisition_channel")
            .agg(F.sum("gmv_per_user").alias("total_gmv"),
                 F.sum("revenue_per_user").alias("total_revenue"),
                 F.sum(F.try_divide(F.col("revenue_per_user").cast("decimal(18,2)"),
                                    F.col("gmv_per_user").cast("decimal(18,2)"))
                       .cast("decimal(38,18)")).alias("take_rate_sum"),
                 F.count(F.try_divide(F.col("revenue_per_user"), F.col("gmv_per_user")))
                 .alias("take_rate_n"),
                 F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("txn_per_user") > 0).alias("paying_customers"),
                 F.sum("days_between_first_last_txn").alias("span_sum"),
                 F.count("days_between_first_last_txn").alias("span_n")))


def revenue_trends(spark: SparkSession, revenue: DataFrame, start: str = "2024-01-01",
                   end: str = "2025-01-31", corrected: bool = False) -> DataFrame:
    """Lifetime GMV and revenue of each signup month and channel on a gap-free month calendar.

    A month without signups keeps one ``n/a`` row of zeros.  As the warehouse computes it,
    customers count every signup and the two growth columns repeat the month's totals;
    ``corrected=True`` counts paying users only and computes real growth over the channel's
    previous row.
    """
    cal = month_spine(spark, start, end)
    cohorts = _signup_cohorts(revenue)
    # Keyed by month and channel text; adaptive execution broadcasts it when it is small.
    j = cal.join(cohorts, cal.cal_month == cohorts.signup_month, "left")
    channel = F.coalesce("acquisition_channel", F.lit("n/a"))
    gmv = F.coalesce("total_gmv", _zero()).cast(MONEY)
    rev = F.coalesce("total_revenue", _zero()).cast(MONEY)
    # Mean of exact per-user take rates (18 places), rounded once.
    mean_take = F.try_divide(F.col("take_rate_sum"), F.col("take_rate_n").cast("decimal(20,0)"))
    take = F.coalesce(round_to(mean_take, 3, "decimal(10,3)"), F.lit(0).cast("decimal(10,3)"))
    span = F.coalesce(round_ratio("span_sum", "span_n", 3, operand_scale=0),
                      F.lit(0).cast("decimal(18,3)"))
    base = j.select("cal_month", channel.alias("acquisition_channel"), gmv.alias("total_gmv"),
                    rev.alias("total_revenue"), take.alias("avg_take_rate_per_period"),
                    F.coalesce("paying_customers" if corrected else "customers", F.lit(0))
                    .cast("long").alias("active_contributing_customers"),
                    span.alias("avg_engagement_span"))
    if not corrected:
        return base.select("*", F.col("total_gmv").alias("month_over_month_growth_gmv"),
                           F.col("total_revenue").alias("month_over_month_growth_revenue"))
    w = Window.partitionBy("acquisition_channel").orderBy("cal_month")

    def growth(c):
        prev = F.lag(c).over(w)
        return F.when(prev != 0, round_ratio(F.col(c) - prev, prev, 3))

    return base.select("*", growth("total_gmv").alias("month_over_month_growth_gmv"),
                       growth("total_revenue").alias("month_over_month_growth_revenue"))


def _profit_columns(month_col: str, channel_col: str, spend, revenue, part_col: str) -> list:
    """Profit, ROI, margin, flag and growth on summed spend and revenue, with the dashboard's
    NULL rules: ratios read 0 when undefined, the flag false, growth NULL without a previous
    non-zero revenue of the same channel row sequence."""
    w = Window.partitionBy(part_col).orderBy(month_col)
    prev = F.lag(F.nullif(revenue, F.lit(0))).over(w)
    ratio = F.try_divide(revenue.cast("decimal(20,2)"), spend.cast("decimal(20,2)"))
    return [
        F.col(month_col).alias("month"),
        F.col(channel_col).alias("acq_channel"),
        round_to(F.coalesce(spend, _zero()), 2, MONEY).alias("mkt_spend"),
        round_to(F.coalesce(revenue, _zero()), 2, MONEY).alias("curr_mon_revenue"),
        prev.cast(MONEY).alias("prev_month_revenue"),
        round_to(F.coalesce(revenue - spend, _zero()), 2, MONEY).alias("net_profit"),
        F.coalesce(round_ratio(revenue, spend, 3), F.lit(0).cast("decimal(18,3)")).alias("roi"),
        F.coalesce(round_ratio(revenue - spend, revenue, 3),
                   F.lit(0).cast("decimal(18,3)")).alias("profit_margin"),
        F.coalesce(ratio > F.lit(1.5), F.lit(False)).alias("high_roi_flag"),
        round_ratio(F.coalesce(revenue, _zero()) - prev, prev, 3).alias("revenue_growth_rate"),
    ]


def profitability_dashboard(spark: SparkSession, trends: DataFrame, attribution: DataFrame,
                            start: str = "2024-01-01", end: str = "2025-01-31") -> DataFrame:
    """Monthly revenue against spend per channel, as the warehouse computes it.

    A trends row meets the spend rows dated on the 1st of its month with its exact channel;
    matches are summed per month and matched channel (so revenue repeats per matched spend
    row) and unmatched rows merge into one ``n/a`` row per month.
    """
    a = attribution.select(F.col("date").alias("a_date"), F.col("channel").alias("a_channel"),
                           "mkt_spend")
    t = trends.select("cal_month", "acquisition_channel", "total_revenue")
    ig = (t.join(a, (t.cal_month == a.a_date) & (t.acquisition_channel == a.a_channel), "left")
          .groupBy("cal_month", F.col("a_channel").alias("raw_channel"))
          .agg(F.sum("mkt_spend").alias("spend"), F.sum("total_revenue").alias("revenue")))
    cal = month_spine(spark, start, end, "month_key")
    j = cal.join(ig, cal.month_key == ig.cal_month, "left").withColumn(
        "acq", F.coalesce("raw_channel", F.lit("n/a")))
    return j.select(*_profit_columns("month_key", "acq", F.col("spend"), F.col("revenue"),
                                     "raw_channel"))


def profitability_corrected(spark: SparkSession, trends: DataFrame, attribution: DataFrame,
                            start: str = "2024-01-01", end: str = "2025-01-31") -> DataFrame:
    """Monthly profitability per channel on each month's whole spend.

    Revenue is the trends' revenue per month and channel; spend sums every attribution row
    of the month and channel.  Rows exist for every month and channel present on either side.
    """
    rev = (trends.groupBy(F.col("cal_month").alias("r_month"), F.col("acquisition_channel").alias("r_channel"))
           .agg(F.sum("total_revenue").alias("revenue")))
    spend = (attribution.filter(F.col("date").isNotNull())
             .groupBy(truncate_period("date", "month").alias("s_month"), F.col("channel").alias("s_channel"))
             .agg(F.sum("mkt_spend").alias("spend")))
    both = rev.join(spend, (rev.r_month == spend.s_month) & (rev.r_channel == spend.s_channel), "full")
    both = both.select(F.coalesce("r_month", "s_month").alias("m"),
                       F.coalesce("r_channel", "s_channel").alias("ch"), "revenue", "spend")
    cal = month_spine(spark, start, end, "month_key")
    j = (cal.join(both, cal.month_key == both.m, "left")
         .withColumn("acq", F.coalesce("ch", F.lit("n/a"))))
    return j.select(*_profit_columns("month_key", "acq", F.col("spend"),
                                     F.coalesce("revenue", _zero()), "acq"))
