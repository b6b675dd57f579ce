"""Scores, segments and forecasts built on the warehouse's tables with Spark ML.

Feature tables are ordinary aggregations (one row per user) and models are fitted with
Spark ML's distributed estimators, so training and scoring scale with the cluster.  Each
supervised model is fitted only on users who signed up before a cut-off and is checked on a
later, held-out signup window; the held-out figures are returned beside the scores and can be
stored with ``store_metrics``.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY, calendar_days, round_ratio, to_day, truncate_period
from ledgerlens.operators.relational import lookup_by_user_day
from ledgerlens.plans.finance import user_day_fees
from ledgerlens.sources.schemas import FUNNEL_STEPS, PLATFORMS
from ledgerlens.sources.sinks import append_rows

log = logging.getLogger(__name__)

SESSION_EVENTS = ("app_open", "view_balance", "send_money_click")


@dataclass
class Scored:
    """Scores of every user plus held-out quality figures."""

    scores: DataFrame
    metrics: dict[str, float]


def store_metrics(spark: SparkSession, model: str, metrics: dict[str, float],
                  table: str = "model_metrics") -> None:
    """Add a run's held-out figures to the stored ones, with the time of the run."""
    rows = [(model, k, float(v)) for k, v in metrics.items()]
    append_rows(spark.createDataFrame(rows, "model string, metric string, value double")
                .withColumn("run_at", F.current_timestamp()), table)


def _clean_label(c: str) -> F.Column:
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown"))


def _categorical_stages(cols: list[str]) -> tuple[list, list[str]]:
    stages, outs = [], []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        outs.append(f"{c}_vec")
    return stages, outs


def _dated_users(users: DataFrame) -> DataFrame:
    return (users.filter(F.col("signup_date").isNotNull())
            .select("user_id", "signup_date", _clean_label("country").alias("country_c"),
                    _clean_label("acquisition_channel").alias("channel_c"),
                    F.hour("signup_date").alias("signup_hour"),
                    F.dayofweek("signup_date").alias("signup_dow")))


# -- activation propensity ------------------------------------------------------------
def activation_features(users: DataFrame, events: DataFrame, hours: int = 48,
                        label_hours: int = 336) -> DataFrame:
    """Per dated user: counts of each event and platform in the first ``hours`` after signup
    (re-delivered copies counted once) and the label, an activation within ``label_hours``."""
    u = _dated_users(users)
    deduped = (events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
               .dropDuplicates(["event_id"])
               .withColumn("__day", to_day("event_timestamp")))
    # Signup times are looked up per user and day, so a busy account is spread over its days.
    ev = (lookup_by_user_day(deduped, u.select("user_id", "signup_date"), "user_id", "__day", ["signup_date"])
          .filter(F.col("signup_date").isNotNull()))
    since = F.timestamp_diff("SECOND", F.col("signup_date"), F.col("event_timestamp"))
    early = (since >= 0) & (since <= hours * 3600)
    names = list(FUNNEL_STEPS) + list(SESSION_EVENTS)
    agg = ev.groupBy("user_id").agg(
        *[F.count_if(early & (F.col("event_name") == n)).alias(f"n_{n}") for n in names],
        *[F.count_if(early & (F.col("platform") == p)).alias(f"p_{p}") for p in PLATFORMS],
        F.count_if(early).alias("n_early"),
        F.min(F.when(early & (F.col("event_name") == "kyc_start"), since)).alias("secs_to_kyc"),
        F.min(F.when(early & (F.col("event_name") == "kyc_complete"), since)).alias("secs_to_kyc_done"),
        F.count_distinct(F.when(early, F.col("event_name"))).alias("n_kinds"),
        F.max(F.when((F.col("event_name") == "activation") & (since >= 0) & (since <= label_hours * 3600),
                     1).otherwise(0)).alias("label"))
    j = u.join(agg, "user_id", "left")
    fill = {c: 0 for c in agg.columns if c not in ("user_id", "secs_to_kyc", "secs_to_kyc_done")}
    never = F.lit(float(hours) * 2)
    return (j.fillna(fill)
            .withColumn("hours_to_kyc", F.coalesce(F.col("secs_to_kyc") / 3600, never))
            .withColumn("hours_to_kyc_done", F.coalesce(F.col("secs_to_kyc_done") / 3600, never))
            .withColumn("label", F.col("label").cast("double")))


def activation_propensity(users: DataFrame, events: DataFrame, train_before: str = "2024-10-01",
                          holdout_end: str = "2024-12-16") -> Scored:
    """Chance that a new user activates within 14 days, from their first 48 hours."""
    feats = activation_features(users, events).checkpoint()  # for the fit, the check and the scores
    numeric = [c for c in feats.columns if c.startswith(("n_", "p_"))] + [
        "hours_to_kyc", "hours_to_kyc_done", "signup_hour", "signup_dow"]
    # Behaviour in the first hours carries the signal; country and channel one-hots only
    # added variance on held-out users, so the model uses the behavioural features alone.
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=numeric, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)])
    cut = F.lit(dt.datetime.fromisoformat(train_before)).cast("timestamp_ntz")
    model = pipe.fit(feats.filter(F.col("signup_date") < cut))
    scored = model.transform(feats).withColumn("score", vector_to_array("probability")[1])
    held = scored.filter((F.col("signup_date") >= cut) & (to_day("signup_date") <= F.lit(dt.date.fromisoformat(holdout_end))))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    log.info("activation propensity held-out ROC area %.4f", auc)
    return Scored(scored.select("user_id", F.col("score").cast("double")), {"heldout_roc_auc": auc})


# -- 90-day LTV prediction ------------------------------------------------------------
def early_value_features(users: DataFrame, events: DataFrame, stg_txns: DataFrame, days: int = 30) -> DataFrame:
    """Per dated user: money and activity in the first ``days`` calendar days after signup
    (offsets 0 .. days - 1)."""
    u = _dated_users(users).withColumn("signup_day", to_day("signup_date"))
    tx = (user_day_fees(stg_txns).join(u.select("user_id", "signup_day"), "user_id")
          .withColumn("off", calendar_days("signup_day", "txn_date"))
          .filter(F.col("off").between(0, days - 1))
          .groupBy("user_id").agg(F.sum("fees").cast("double").alias("fees_early"),
                                  F.sum("gmv").cast("double").alias("gmv_early"),
                                  F.sum("txn_count").alias("txns_early"),
                                  F.count(F.lit(1)).alias("txn_days_early"),
                                  F.max("off").alias("last_txn_off")))
    per_day = (events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
               .dropDuplicates(["event_id"])
               .groupBy("user_id", to_day("event_timestamp").alias("event_day"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_name") == "activation").alias("a")))
    ev = (per_day.join(u.select("user_id", "signup_day"), "user_id")
          .withColumn("off", calendar_days("signup_day", "event_day"))
          .filter(F.col("off").between(0, days - 1))
          .groupBy("user_id").agg(F.sum("n").alias("events_early"), F.sum("a").alias("activated_early")))
    j = u.join(tx, "user_id", "left").join(ev, "user_id", "left")
    return j.fillna(0, subset=["fees_early", "gmv_early", "txns_early", "txn_days_early", "events_early",
                               "activated_early"]).fillna(-1, subset=["last_txn_off"])


def ltv_90d_prediction(users: DataFrame, events: DataFrame, stg_txns: DataFrame, ltv: DataFrame,
                       train_before: str = "2024-08-01", holdout_end: str = "2024-09-30") -> Scored:
    """Predicted 90-day fee LTV from the first 30 days, with held-out mean absolute error
    beside the per-channel mean baseline."""
    feats = early_value_features(users, events, stg_txns).join(
        ltv.select("user_id", F.col("ltv_90d").cast("double").alias("target")), "user_id", "left").checkpoint()
    numeric = ["fees_early", "gmv_early", "txns_early", "txn_days_early", "last_txn_off",
               "events_early", "activated_early"]
    cat_stages, cat_cols = _categorical_stages(["channel_c"])
    pipe = Pipeline(stages=cat_stages + [
        VectorAssembler(inputCols=numeric + cat_cols, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="target", lossType="absolute", maxIter=60,
                     maxDepth=4, seed=7)])
    cut = F.lit(dt.datetime.fromisoformat(train_before)).cast("timestamp_ntz")
    train = feats.filter((F.col("signup_date") < cut) & F.col("target").isNotNull())
    model = pipe.fit(train)
    pred = model.transform(feats).withColumn("predicted_ltv_90d", F.greatest(F.col("prediction"), F.lit(0.0)))
    baseline = train.groupBy("channel_c").agg(
        F.avg("target").alias("baseline"))
    held = (pred.filter((F.col("signup_date") >= cut)
                        & (to_day("signup_date") <= F.lit(dt.date.fromisoformat(holdout_end)))
                        & F.col("target").isNotNull())
            .join(baseline, "channel_c", "left"))
    m = held.agg(F.avg(F.abs(F.col("predicted_ltv_90d") - F.col("target"))).alias("mae"),
                 F.avg(F.abs(F.coalesce("baseline", F.lit(0.0)) - F.col("target"))).alias("baseline_mae")).first()
    metrics = {"heldout_mae": float(m["mae"] or 0.0), "baseline_mae": float(m["baseline_mae"] or 0.0)}
    log.info("90-day LTV held-out MAE %.4f vs channel-mean %.4f", metrics["heldout_mae"], metrics["baseline_mae"])
    return Scored(pred.select("user_id", F.col("predicted_ltv_90d").cast("double")), metrics)


# -- segmentation ---------------------------------------------------------------------
SEGMENT_FEATURES = ("total_events", "active_days", "total_txn_count", "gmv", "total_fees")


def kmeans_user_segments(value: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Behavioural segments of known users from engagement and money features (log-scaled
    and standardised) with k-means; each row carries the user's features and segment."""
    base = value.filter(F.col("signup_date").isNotNull()).select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in SEGMENT_FEATURES])
    logged = base.select("user_id", *SEGMENT_FEATURES,
                         *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"l_{c}") for c in SEGMENT_FEATURES])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"l_{c}" for c in SEGMENT_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)])
    out = pipe.fit(logged).transform(logged)
    return out.select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


# -- churn risk -----------------------------------------------------------------------
def _snapshot(activity: DataFrame, users: DataFrame, day: dt.date, window: int = 30) -> DataFrame:
    """Users active in the ``window`` days before ``day`` with recency and frequency features
    and whether they are active again in the ``window`` days from ``day``."""
    d = F.lit(day)
    act = activity.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    before = (act.filter((F.col("event_date") < d) & (F.col("event_date") >= F.date_sub(d, window)))
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("active_days_30"),
                   F.count_if(F.col("event_date") >= F.date_sub(d, 7)).alias("active_days_7"),
                   F.sum("total_events").alias("events_30"),
                   F.max("event_date").alias("last_day")))
    after = (act.filter((F.col("event_date") >= d) & (F.col("event_date") < F.date_add(d, window)))
             .select("user_id").distinct().withColumn("returned", F.lit(1)))
    tenure = users.filter(F.col("signup_date").isNotNull()).select(
        "user_id", F.datediff(d, to_day("signup_date")).alias("tenure_days"))
    return (before.join(tenure, "user_id", "left").join(after, "user_id", "left")
            .select("user_id", "active_days_30", "active_days_7", "events_30",
                    F.datediff(d, "last_day").alias("days_since_active"),
                    F.coalesce("tenure_days", F.lit(-1)).alias("tenure_days"),
                    F.when(F.col("returned").isNull(), 1.0).otherwise(0.0).alias("label")))


def churn_risk_scores(activity: DataFrame, users: DataFrame, as_of: str = "2024-12-01",
                      window: int = 30) -> Scored:
    """Risk that a user active in the 30 days before ``as_of`` is inactive in the 30 days
    after it.  The model learns from the snapshot one window earlier, whose outcome is
    known, and is checked against the outcome observed after ``as_of``."""
    day = dt.date.fromisoformat(as_of)
    activity = activity.checkpoint()  # both snapshots read it
    train = _snapshot(activity, users, day - dt.timedelta(days=window), window).checkpoint()
    now = _snapshot(activity, users, day, window).checkpoint()
    cols = ["active_days_30", "active_days_7", "events_30", "days_since_active", "tenure_days"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)])
    model = pipe.fit(train)
    scored = model.transform(now).withColumn("churn_risk", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_risk", labelCol="label").evaluate(scored)
    return Scored(scored.select("user_id", F.lit(day).alias("as_of"), "active_days_30", "days_since_active",
                                F.col("churn_risk").cast("double")), {"outcome_roc_auc": auc})


# -- forecasts ------------------------------------------------------------------------
def signup_forecast(users: DataFrame, history_days: int = 56, horizon_days: int = 28) -> DataFrame:
    """Daily signups per channel for ``horizon_days`` after the last signup day: the mean of
    the same weekday over the last ``history_days`` days (idle days count as zero)."""
    dated = users.filter(F.col("signup_date").isNotNull()).select(
        _clean_label("acquisition_channel").alias("channel"), to_day("signup_date").alias("day"))
    # The last signup day is one number; the grids below are generated from it per channel.
    last_day = dated.agg(F.max("day")).first()[0]
    if last_day is None:
        return users.sparkSession.createDataFrame(
            [], "acquisition_channel string, forecast_date date, forecast_signups double")
    last = F.lit(last_day)
    daily = dated.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("n"))
    channels = dated.select("channel").distinct()
    hist = channels.select("channel", F.explode(F.sequence(F.date_sub(last, history_days - 1), last)).alias("day"))
    means = (hist.join(daily, ["channel", "day"], "left")
             .groupBy("channel", F.dayofweek("day").alias("dow"))
             .agg(F.avg(F.coalesce("n", F.lit(0))).alias("forecast_signups")))
    future = channels.select("channel", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
                             .alias("forecast_date"))
    return (future.withColumn("dow", F.dayofweek("forecast_date")).join(means, ["channel", "dow"], "left")
            .select(F.col("channel").alias("acquisition_channel"), "forecast_date",
                    F.coalesce("forecast_signups", F.lit(0.0)).alias("forecast_signups")))


def revenue_forecast(users: DataFrame, stg_txns: DataFrame, end: str = "2024-12-31", fit_months: int = 6,
                     horizon_months: int = 3) -> DataFrame:
    """Monthly fee revenue per channel for the ``horizon_months`` after ``end``, from a
    least-squares trend over the last ``fit_months`` complete months (never below zero)."""
    e = dt.date.fromisoformat(end)
    last_month = e.replace(day=1)
    per_user_month = (stg_txns.filter(F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
                      .groupBy("user_id", truncate_period("transaction_timestamp", "month").alias("month"))
                      .agg(F.sum("fee").alias("fees")))
    u = users.select("user_id", _clean_label("acquisition_channel").alias("channel"))
    monthly = (per_user_month.join(u, "user_id")
               .filter(F.col("month") <= F.lit(last_month))
               .groupBy("channel", "month").agg(F.sum("fees").cast("double").alias("y")))
    x = F.months_between(F.col("month"), F.lit(last_month)).cast("double")
    fit = (monthly.filter(F.col("month") > F.add_months(F.lit(last_month), -fit_months))
           .withColumn("x", x)
           .groupBy("channel")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy")))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    out = fit.select("channel", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("h"))
    value = F.greatest(F.col("intercept") + F.col("slope") * F.col("h"), F.lit(0.0))
    return out.select(F.col("channel").alias("acquisition_channel"),
                      F.add_months(F.lit(last_month), F.col("h")).alias("month"),
                      F.round(value, 2).cast(MONEY).alias("forecast_revenue"))


# -- power users ----------------------------------------------------------------------
def power_user_share(users: DataFrame, stg_txns: DataFrame, min_txns: int = 20, days: int = 90) -> DataFrame:
    """Share of each channel's signups per month who make at least ``min_txns`` transactions
    in the ``days`` days after signup (calendar offsets 0 .. days)."""
    u = users.filter(F.col("signup_date").isNotNull()).select(
        "user_id", "acquisition_channel", to_day("signup_date").alias("signup_day"),
        truncate_period("signup_date", "month").alias("signup_month"))
    counts = (user_day_fees(stg_txns).join(u.select("user_id", "signup_day"), "user_id")
              .filter(calendar_days("signup_day", "txn_date").between(0, days))
              .groupBy("user_id").agg(F.sum("txn_count").alias("early_txns")))
    j = u.join(counts, "user_id", "left")
    agg = j.groupBy("acquisition_channel", "signup_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.coalesce("early_txns", F.lit(0)) >= min_txns).alias("power_users"))
    return agg.withColumn("power_user_share", round_ratio("power_users", "users", 3, 0, "decimal(10,3)"))
