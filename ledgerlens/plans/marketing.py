"""Marketing models: spend calendar, attribution of signups to spend, channel performance
and payback of acquisition spend.

Scale notes.  Spend has one row per day and channel, so everything keyed by (channel, day)
or (channel, month) is bounded by the calendar times the number of channel spellings.  User
level inputs are first reduced to those keys by aggregation; only then are they joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    calendar_parts,
    is_weekend,
    round_ratio,
    to_day,
    truncate_period,
)
from ledgerlens.operators.relational import case_ladder


def spend_calendar(stg_spend: DataFrame) -> DataFrame:
    """Staged spend rows (repeats included) with the calendar attributes of their day:
    weekend flag, ISO week, month, quarter and calendar year (NULL for a NULL date)."""
    parts = calendar_parts("date")
    return stg_spend.select("date", "channel", "spend", is_weekend("date").alias("is_weekend"),
                            *[c.alias(n) for n, c in parts.items()])


def marketing_attribution(spend_cal: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per spend row: signups, KYC completions and activations credited to the row's channel
    and signup day, with CAC and CPA.

    Spend drives the join, so signups of a day or channel without spend appear nowhere; zero
    or unmatched counts are NULL.  Output rows equal in every column collapse to one.
    """
    counts = (funnel.groupBy(F.col("acquisition_channel").alias("c_channel"),
                             to_day("signup_ts").alias("c_day"))
              .agg(F.count("signup_ts").alias("signups"),
                   F.count("kyc_complete_ts").alias("kycs"),
                   F.count("activation_ts").alias("activations")))
    s = spend_cal.select("date", "channel", "spend")
    j = s.join(counts, (s.channel == counts.c_channel) & (s.date == counts.c_day), "left")
    return j.select(
        "date", "channel",
        F.nullif("signups", F.lit(0)).alias("signups_per_channel"),
        F.nullif("kycs", F.lit(0)).alias("kyc_per_channel"),
        F.nullif("activations", F.lit(0)).alias("activations_per_channel"),
        F.col("spend").alias("mkt_spend"),
        F.when(F.col("signups") > 0, round_ratio("spend", "signups", 2)).alias("cac"),
        F.when(F.col("activations") > 0, round_ratio("spend", "activations", 2)).alias("cpa"),
    ).distinct()


def _monthly_acquisition(attribution: DataFrame) -> DataFrame:
    return (attribution.groupBy("channel", truncate_period("date", "month").alias("month"))
            .agg(F.sum("signups_per_channel").alias("signups"),
                 F.sum("activations_per_channel").alias("activations"),
                 F.sum("mkt_spend").alias("spend")))


def channel_performance(attribution: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per channel and month of attribution: CAC, CPA, conversion, revenue of the month's
    signups, ROI, margin and an ROI tier taken on the rounded ROI."""
    ma = _monthly_acquisition(attribution)
    ra = (revenue.groupBy(F.col("acquisition_channel").alias("r_channel"),
                          truncate_period("signup_date", "month").alias("r_month"))
          .agg(F.sum("revenue_per_user").alias("total_revenue")))
    j = ma.join(ra, (ma.channel == ra.r_channel) & (ma.month == ra.r_month), "left")
    roi = round_ratio("total_revenue", "spend", 3)
    tier = case_ladder([(roi > 1.5, "High ROI"), (roi >= 0.5, "Near Breakeven")], "Negative ROI")
    return j.select(
        "channel", "month",
        F.col("signups").cast("long").alias("signups_per_channel"),
        F.col("activations").cast("long").alias("activations_per_channel"),
        F.col("spend").cast("decimal(18,2)").alias("mkt_spend"),
        round_ratio("spend", "signups", 2).alias("avg_cac"),
        round_ratio("spend", "activations", 2).alias("avg_cpa"),
        F.col("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
        roi.alias("roi"),
        round_ratio("activations", "signups", 3, operand_scale=0).alias("conversion_rate"),
        round_ratio(F.col("total_revenue") - F.col("spend"), "total_revenue", 3).alias("profit_margin"),
        tier.alias("roi_tier"),
    )


def _payback_core(ltv: DataFrame, attribution: DataFrame) -> DataFrame:
    """Cohort LTV sums against monthly CAC for pairs present on both sides."""
    lm = (ltv.groupBy("acquisition_channel",
                      truncate_period("signup_date", "month").alias("signup_month"))
          .agg(F.count(F.lit(1)).alias("users"),
               F.sum("ltv_30d").alias("ltv30"), F.sum("ltv_90d").alias("ltv90"),
               F.sum("ltv_total").alias("ltvt")))
    ma = _monthly_acquisition(attribution).select(
        F.col("channel").alias("m_channel"), F.col("month").alias("m_month"), "signups", "spend")
    return lm.join(ma, (lm.acquisition_channel == ma.m_channel) & (lm.signup_month == ma.m_month))


def _cents(money: str) -> F.Column:
    return (F.col(money) * 100).cast("decimal(38,0)")


def _payback_terms(ltv_sum: str) -> tuple[F.Column, F.Column]:
    """Mean LTV over CAC as one fraction of whole numbers: (LTV sum x signups) / (users x spend)."""
    whole = "decimal(18,0)"
    return (_cents(ltv_sum) * F.col("signups").cast(whole),
            F.when(F.col("signups") > 0, F.nullif(F.col("users").cast(whole) * _cents("spend"), F.lit(0))))


def _payback_ratio(ltv_sum: str) -> F.Column:
    """The fraction to three places, half away from zero; sums of any size stay exact."""
    num, den = _payback_terms(ltv_sum)
    size = F.call_function("div", F.abs(num) * 2000 + den, den * 2).cast("decimal(18,0)")
    return (F.when(num < 0, -size).otherwise(size) / 1000).cast("decimal(18,3)")


def _payback_columns(with_total: bool, achieved: str, not_achieved: str, corrected: bool) -> list:
    cac = round_ratio("spend", F.nullif("signups", F.lit(0)), 2)
    # Thresholds hold for the exact fractions: mean 90-day LTV >= CAC is ltv90 * signups >= users * spend.
    num90, num = _payback_terms("ltv90")[0], _payback_terms("ltvt")[0]
    den = _payback_terms("ltvt")[1]
    reached = (F.col("signups") > 0) & (num90 >= F.col("users").cast("decimal(18,0)") * _cents("spend"))
    high, above_low = num * 2 >= den * 3, num * 5 > den * 4
    if corrected:
        tier = case_ladder([(high, "High ROI"), (above_low, "Near Breakeven")], "Underperforming")
    else:
        tier = case_ladder([(high, "High ROI"), (~above_low, "Near Breakeven")], "Underperforming")
    cols = [
        "acquisition_channel", "signup_month",
        round_ratio("ltv30", "users", 2).alias("avg_ltv_30d"),
        round_ratio("ltv90", "users", 2).alias("avg_ltv_90d"),
    ]
    if with_total:
        cols.append(round_ratio("ltvt", "users", 2).alias("avg_ltv_total"))
    cols += [
        cac.alias("cac"),
        _payback_ratio("ltv30").alias("payback_ratio_30d"),
        _payback_ratio("ltv90").alias("payback_ratio_90d"),
        _payback_ratio("ltvt").alias("payback_ratio"),
        F.when(F.coalesce(reached, F.lit(False)), F.lit(achieved))
        .otherwise(F.lit(not_achieved)).alias("payback_status_90d"),
        tier.alias("roi_tier"),
    ]
    return cols


def payback_recovery(ltv: DataFrame, attribution: DataFrame, corrected: bool = False) -> DataFrame:
    """Per channel and signup month: mean LTV over CAC, 90-day payback status and ROI tier.

    LTV is averaged over all of the cohort's users, zeros included; CAC is the month's spend
    over the month's attributed signups.  The tier is taken on the unrounded total ratio; as
    the warehouse labels them, ratios at or below 0.8 read ``Near Breakeven``, and
    ``corrected=True`` puts the two lower tiers in their intended order.
    """
    return _payback_core(ltv, attribution).select(
        *_payback_columns(False, "90D Payback Achieved", "90D Payback Not Achieved", corrected))


def roi_efficiency(ltv: DataFrame, attribution: DataFrame) -> DataFrame:
    """payback_recovery's rows and numbers plus mean total LTV, with short status labels."""
    return _payback_core(ltv, attribution).select(
        *_payback_columns(True, "Achieved", "Not Achieved", False))
