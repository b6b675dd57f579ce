"""What lies beyond the observed days: each user's coming transactions and fees, and each channel's daily revenue.

Every prediction for a date rests only on what is stamped before it, and is measured against what came
after, beside a plain mean.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import to_day
from ledgerlens.sources.schemas import CHANNELS


def _midnight(day: dt.date) -> F.Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


# -- users -----------------------------------------------------------------------------------
def future_customer_value(users: DataFrame, txns: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Transactions and fees that each user signed up before ``as_of`` will still bring in the next ``days`` days.

    Users transact at steady rates of their own, which are spread over all users as a gamma distribution
    fitted to the history.  A user's expected rate lies between what they did so far and the usual rate,
    nearer to the first the longer they are known; so does their mean fee.
    """
    past = (txns.where(F.col("transaction_timestamp") < _midnight(as_of)).where("user_id is not null")
            .groupBy("user_id").agg(F.count("*").alias("n"), F.sum("fee").cast("double").alias("fees")))
    age = F.timestamp_diff("SECOND", F.col("signup_date"), _midnight(as_of)) / 86_400
    known = (users.where(F.col("signup_date") < _midnight(as_of)).select("user_id", age.alias("age")).join(past, "user_id", "left")
             .select("user_id", "age", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("fees", F.lit(0.0)).alias("fees")))
    # The few accounts far above all others would make every rate seem possible.
    usual = F.col("n") <= (known.select(F.percentile_approx("n", 0.99)).first()[0] or 0)
    s = known.where(usual).agg(F.sum("n").alias("n"), F.sum("age").alias("t"), F.sum(F.col("age") ** 2).alias("tt"), F.sum("fees").alias("fees")).first()
    rate = (s.n or 0) / s.t if s.t else 0.0
    excess = known.where(usual).agg(F.sum((F.col("n") - rate * F.col("age")) ** 2 - rate * F.col("age"))).first()[0] or 0.0
    shape = min(rate**2 * (s.tt or 0.0) / excess, 1e6) if excess > 0 and rate else 1e6
    prior_days = shape / rate if rate else 1.0
    fee, weight = (s.fees / s.n if s.n else 0.0), 10.0
    expected = days * (F.lit(shape if rate else 0.0) + F.col("n")) / (F.lit(prior_days) + F.col("age"))
    return known.select(F.lit(as_of).alias("as_of"), "user_id", expected.alias("expected_txns"),
                        F.greatest(expected * (F.col("fees") + weight * fee) / (F.col("n") + weight), F.lit(0.0)).alias("expected_fees"))


def value_errors(predicted: DataFrame, users: DataFrame, txns: DataFrame, as_of: dt.date, days: int = 90) -> dict[str, float]:
    """Mean absolute errors of both predictions, and those of giving everyone their channel's actual mean."""
    later = (F.col("transaction_timestamp") >= _midnight(as_of)) & (F.col("transaction_timestamp") < _midnight(as_of + dt.timedelta(days=days)))
    actual = txns.where(later).groupBy("user_id").agg(F.count("*").alias("n"), F.sum("fee").cast("double").alias("f"))
    both = (predicted.where(F.col("as_of") == F.lit(as_of)).join(users.select("user_id", "acquisition_channel"), "user_id").join(actual, "user_id", "left")
            .fillna(0, ["n", "f"]).checkpoint())
    means = both.groupBy("acquisition_channel").agg(F.avg("n").alias("mean_n"), F.avg("f").alias("mean_f"))
    row = both.alias("b").join(means.alias("m"), F.col("b.acquisition_channel").eqNullSafe(F.col("m.acquisition_channel"))).agg(
        F.avg(F.abs(F.col("n") - F.col("expected_txns"))).alias("txns_error"), F.avg(F.abs(F.col("n") - F.col("mean_n"))).alias("txns_error_of_mean"),
        F.avg(F.abs(F.col("f") - F.col("expected_fees"))).alias("fees_error"), F.avg(F.abs(F.col("f") - F.col("mean_f"))).alias("fees_error_of_mean")).first()
    return {k: v or 0.0 for k, v in row.asDict().items()}


# -- channels --------------------------------------------------------------------------------
#: Weights of the newest day in level, trend and weekday season; how much of the trend is left after a day; and
#: what the forecast is multiplied by, as the middle of skewed revenues is below their mean.
SETTINGS = np.array(list(itertools.product((0.02, 0.05, 0.1, 0.2), (0.0, 0.01), (0.02, 0.1), (0.98,), (0.7, 0.8, 0.9, 1.0)))).T


def smooth(y: np.ndarray, days: int, settings: np.ndarray) -> np.ndarray:
    """Forecasts for the ``days`` days after a daily series, a column for each of the settings."""
    level_weight, trend_weight, season_weight, damping, factor = settings
    head = y[:28]
    level, trend = np.full(settings.shape[1], head.mean() if len(head) else 0.0), np.zeros(settings.shape[1])
    season = np.zeros((7, settings.shape[1]))
    for k, value in enumerate(y):
        s, before = season[k % 7], level
        level = level_weight * (value - s) + (1 - level_weight) * (level + damping * trend)
        trend = trend_weight * (level - before) + (1 - trend_weight) * damping * trend
        season[k % 7] = season_weight * (value - level) + (1 - season_weight) * s
    ahead = np.arange(1, days + 1)[:, None]
    growth = trend * damping * (1 - damping**ahead) / (1 - damping)
    return np.maximum(level + growth + season[(len(y) + ahead[:, 0] - 1) % 7], 0) * factor


def daily_channel_revenue(users: DataFrame, txns: DataFrame) -> DataFrame:
    """Fees by the user's channel, signup day and the day of the transaction, for the known channels."""
    per_user = (txns.where("user_id is not null and fee is not null and transaction_timestamp is not null")
                .groupBy("user_id", to_day("transaction_timestamp").alias("day")).agg(F.sum("fee").cast("double").alias("revenue")))
    return (per_user.join(users.where(F.col("acquisition_channel").isin(list(CHANNELS))), "user_id")
            .groupBy("acquisition_channel", to_day("signup_date").alias("signup_day"), "day").agg(F.sum("revenue").alias("revenue")))


def daily_revenue_forecast(spark: SparkSession, revenue: DataFrame, first_day: dt.date, days: int = 56) -> DataFrame:
    """Each channel's expected revenue on each of the ``days`` days from ``first_day`` on, by exponential smoothing.

    How fast level, trend and weekday season follow new days is chosen per channel: the settings that would
    have forecast the last ``days`` days best.  A series has one value a day, so one task can hold it.
    """
    past = (revenue.where((F.col("signup_day") < F.lit(first_day)) & (F.col("day") < F.lit(first_day)))
            .groupBy("acquisition_channel", "day").agg(F.sum("revenue").alias("revenue")))
    empty = spark.createDataFrame([(c,) for c in CHANNELS], "acquisition_channel string").select(
        "acquisition_channel", F.lit(first_day - dt.timedelta(days=1)).alias("day"), F.lit(0.0).alias("revenue"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        dates = pd.to_datetime(rows["day"])
        y = rows.groupby(dates)["revenue"].sum().reindex(pd.date_range(dates.min(), dates.max()), fill_value=0.0).to_numpy()
        chosen = SETTINGS[:, -1:]
        if len(y) >= 2 * days:
            errors = np.abs(smooth(y[:-days], days, SETTINGS) - y[-days:, None]).sum(axis=0)
            chosen = SETTINGS[:, [int(errors.argmin())]]
        return pd.DataFrame({"first_day": first_day, "acquisition_channel": rows["acquisition_channel"].iloc[0],
                             "day": [first_day + dt.timedelta(days=k) for k in range(days)], "expected_revenue": smooth(y, days, chosen)[:, 0]})

    return past.unionByName(empty).groupBy("acquisition_channel").applyInPandas(
        forecast, "first_day date, acquisition_channel string, day date, expected_revenue double")


def forecast_errors(forecast: DataFrame, revenue: DataFrame, first_day: dt.date, days: int = 56) -> dict[str, float]:
    """Sums of the absolute errors of the forecast and of each weekday's mean over the ``days`` days before."""
    totals = revenue.groupBy("acquisition_channel", "day").agg(F.sum("revenue").alias("revenue"))
    before = totals.where((F.col("day") < F.lit(first_day)) & (F.col("day") >= F.lit(first_day - dt.timedelta(days=days))))
    means = before.groupBy("acquisition_channel", F.weekday("day").alias("weekday")).agg((F.sum("revenue") / (days / 7)).alias("mean"))
    row = (forecast.where(F.col("first_day") == F.lit(first_day)).withColumn("weekday", F.weekday("day"))
           .join(totals, ["acquisition_channel", "day"], "left").join(means, ["acquisition_channel", "weekday"], "left").fillna(0.0, ["revenue", "mean"])
           .agg(F.sum(F.abs(F.col("revenue") - F.col("expected_revenue"))).alias("error"), F.sum(F.abs(F.col("revenue") - F.col("mean"))).alias("error_of_weekday_mean")).first())
    return {k: v or 0.0 for k, v in row.asDict().items()}
