"""Runnable jobs: each takes a Spark session and the folder holding the four raw sources
(``app_users``, ``app_events``, ``wallet_txns``, ``marketing_spend`` as Parquet), reads and
validates the sources, runs one model or report and returns its DataFrame.

Jobs whose model the warehouse stores write it as a catalog table under the model's stored
name and return the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import (
    analytics, conforming, data_checks, engagement, finance, fraud, lifecycle, loading, marketing, modeling, monitoring, outlook,
    staging)
from ledgerlens.plans.warehouse import USER_BUCKETED, Warehouse, build_warehouse as _build, current_models, quality_report
from ledgerlens.sources.readers import load_sources, read_rates
from ledgerlens.functions import to_day
from ledgerlens.operators.relational import unified_events
from ledgerlens.sources.sinks import materialize_table, materialize_view


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """All models over the sources in ``source_dir``, computed on demand, nothing stored."""
    return Warehouse(spark, load_sources(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str, model: str) -> DataFrame:
    """Compute one model from the sources and store it the way the full rebuild does."""
    df = warehouse(spark, source_dir).model(model)
    return materialize_table(df, model, bucket_by="user_id" if model in USER_BUCKETED else None)


# -- staging ---------------------------------------------------------------------------
def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_view(warehouse(spark, source_dir).stg_users, "stg_users")


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_view(warehouse(spark, source_dir).stg_events, "stg_events")


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_view(warehouse(spark, source_dir).stg_txns, "stg_txns")


def stage_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_view(warehouse(spark, source_dir).stg_marketing, "stg_marketing")


def apply_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.apply_fees(load_sources(spark, source_dir).transactions)


# -- models ----------------------------------------------------------------------------
def event_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "int_events_pivot")


def daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "int_user_activity")


def user_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "int_user_txn_agg")


def spend_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "int_marketing_daily")


def user_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "user_funnel")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "cohorts")


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "daily_kpis")


def marketing_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "marketing_attribution")


def user_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "user_value")


def revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "revenue_summary")


def customer_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "customer_ltv")


def revenue_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "revenue_trends")


def payback_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "payback_recovery")


def profitability_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "profitability_dashboard")


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "channel_performance")


def roi_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "roi_efficiency")


# -- corrected variants ----------------------------------------------------------------
def daily_kpis_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return engagement.daily_kpis(spark, wh.user_funnel, wh.int_user_activity, wh.stg_txns,
                                 wh.int_marketing_daily, corrected=True, events=wh.stg_events)


def revenue_trends_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.revenue_trends(spark, warehouse(spark, source_dir).revenue_summary, corrected=True)


def profitability_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return finance.profitability_corrected(spark, wh.revenue_trends, wh.marketing_attribution)


def payback_recovery_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return marketing.payback_recovery(wh.customer_ltv, wh.marketing_attribution, corrected=True)


# -- warehouse -------------------------------------------------------------------------
def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, load_sources(spark, source_dir), source_dir=source_dir)


def run_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the models that the last rebuild stored, and compute those it didn't.  No table changes."""
    return quality_report(spark, current_models(spark, load_sources(spark, source_dir), source_dir))


# -- source checks and clean-up --------------------------------------------------------
def find_null_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_checks.find_null_required(load_sources(spark, source_dir))


def find_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_checks.find_duplicate_keys(load_sources(spark, source_dir))


def find_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_checks.find_orphan_references(load_sources(spark, source_dir))


def find_unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_checks.find_unaccepted_values(load_sources(spark, source_dir))


def quarantine_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Screen every transaction once into a stored table, then split it into the clean table
    (valid rows, source columns) and the quarantine table (failed rows with reasons)."""
    screened = materialize_table(data_checks.screen_transactions(load_sources(spark, source_dir)),
                                 "wallet_txns_screened")
    source_cols = [c for c in screened.columns if c not in ("reasons", "is_valid")]
    materialize_table(screened.filter("is_valid").select(*source_cols), "wallet_txns_clean")
    materialize_table(screened.filter("NOT is_valid").select(*source_cols, "reasons"),
                      "wallet_txns_quarantine")
    return screened.select("transaction_id", "user_id", "is_valid", "reasons")


def dedupe_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_table(data_checks.dedupe_events(load_sources(spark, source_dir).events),
                             "app_events_deduped")


def dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_table(data_checks.dedupe_transactions(load_sources(spark, source_dir).transactions),
                             "wallet_txns_deduped")


def spend_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_checks.spend_key_conflicts(load_sources(spark, source_dir).spend)


def spend_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_checks.spend_gap_days(spark, load_sources(spark, source_dir).spend)


def timeline_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_checks.timeline_anomalies(load_sources(spark, source_dir))


# -- reports ---------------------------------------------------------------------------
def weekly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.period_cohort_retention(wh.stg_users, wh.int_user_activity, "week")


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.period_cohort_retention(wh.stg_users, wh.int_user_activity, "month")


def signups_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.signups_by_period(warehouse(spark, source_dir).user_funnel)


def funnel_conversion_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.funnel_conversion_by_channel(warehouse(spark, source_dir).user_funnel)


def funnel_step_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.funnel_step_durations(warehouse(spark, source_dir).user_funnel)


def kyc_dropoff_users(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.kyc_dropoff_users(wh.user_funnel, wh.stg_events)


def ltv_curve_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.ltv_curve_by_channel(wh.stg_users, wh.stg_txns)


def channel_payback_day(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.channel_payback_day(wh.customer_ltv, wh.marketing_attribution, wh.stg_txns)


def spend_recovery_day(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.spend_recovery_day(spark, wh.stg_users, wh.stg_txns, wh.sources.spend)


def cohort_revenue_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.cohort_revenue_matrix(wh.stg_users, wh.stg_txns)


def take_rate_by_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.take_rate_by_flow(warehouse(spark, source_dir).stg_txns)


def monthly_gmv_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_gmv_by_currency(warehouse(spark, source_dir).stg_txns)


def mom_revenue_growth_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.mom_revenue_growth_by_channel(wh.stg_users, wh.stg_txns)


def monthly_user_monetization(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_user_monetization(warehouse(spark, source_dir).stg_txns)


def country_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.country_monthly_kpis(wh.user_funnel, wh.stg_txns)


def high_roi_channel_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.high_roi_channel_months(warehouse(spark, source_dir).channel_performance)


def top_users_by_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_users_by_gmv(warehouse(spark, source_dir).int_user_txn_agg)


def user_lifetime_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.user_lifetime_by_cohort(warehouse(spark, source_dir).user_value)


def rolling_7day_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rolling_7day_kpis(warehouse(spark, source_dir).daily_kpis)


def active_users_wau_mau(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.active_users_wau_mau(spark, warehouse(spark, source_dir).int_user_activity)


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.monthly_kpis(wh.daily_kpis, wh.int_user_activity)


def weekly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.weekly_kpis(wh.daily_kpis, wh.int_user_activity)


def spend_weekday_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.spend_weekday_efficiency(wh.int_marketing_daily, wh.stg_users)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rfm_segments(warehouse(spark, source_dir).int_user_txn_agg)


def device_mix_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return analytics.device_mix_by_channel(wh.stg_users, wh.stg_events)


def reversal_rate_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.reversal_rate_by_currency(warehouse(spark, source_dir).stg_txns)


def monthly_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_growth_accounting(_event_days(spark, source_dir))


def _event_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """User and day of every event and signup, not yet grouped."""
    wh = warehouse(spark, source_dir)
    return unified_events(wh.stg_users, wh.stg_events).select("user_id", to_day("event_timestamp").alias("event_date"))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_active_users(_event_days(spark, source_dir))


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_monthly_active_users(_event_days(spark, source_dir))


def approx_txn_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_txn_amount_quantiles(load_sources(spark, source_dir).transactions)


# -- loading ---------------------------------------------------------------------------
def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_raw_sources(spark, source_dir)


# -- scores, segments and forecasts ----------------------------------------------------
def activation_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    result = modeling.activation_propensity(wh.stg_users, wh.stg_events)
    modeling.store_metrics(spark, "activation_propensity", result.metrics)
    return result.scores


def ltv_90d_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    result = modeling.ltv_90d_prediction(wh.stg_users, wh.stg_events, wh.stg_txns, wh.customer_ltv)
    modeling.store_metrics(spark, "ltv_90d_prediction", result.metrics)
    return result.scores


def kmeans_user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.kmeans_user_segments(warehouse(spark, source_dir).user_value)


def churn_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    result = modeling.churn_risk_scores(wh.int_user_activity, wh.stg_users)
    modeling.store_metrics(spark, "churn_risk_scores", result.metrics)
    return result.scores


def signup_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.signup_forecast(warehouse(spark, source_dir).stg_users)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return modeling.revenue_forecast(wh.stg_users, wh.stg_txns)


def power_user_share(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return modeling.power_user_share(wh.stg_users, wh.stg_txns)


# -- conformed sources -----------------------------------------------------------------
def conform_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the four sources with repaired spellings (``conformed_<source>``); returns the changes."""
    sources = load_sources(spark, source_dir)
    for name, df in conforming.conform_sources(sources).as_dict().items():
        materialize_table(df, f"conformed_{name}")
    return conforming.spelling_changes(sources)


def convert_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    txns = load_sources(spark, source_dir).transactions
    return materialize_table(conforming.convert_transactions(txns, read_rates(spark, source_dir)), "transactions_ngn")


def fraud_modeling_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    latest = data_checks.dedupe_transactions(src.transactions).drop("copies")
    return materialize_table(fraud.fraud_modeling_dataset(src.users, src.events, latest), "fraud_modeling_dataset")


# -- user lifecycle --------------------------------------------------------------------
def user_survival_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return lifecycle.user_survival_curves(wh.stg_users, wh.int_user_activity)


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return lifecycle.ordered_funnel(wh.stg_users, wh.stg_events)


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_table(lifecycle.user_sessions(warehouse(spark, source_dir).stg_events), "user_sessions")


def active_user_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each day's summaries anew, then count the users of all periods from them."""
    wh = warehouse(spark, source_dir)
    return lifecycle.active_users_by_period(materialize_table(
        lifecycle.activity_sketches(wh.stg_users, wh.stg_events), "active_user_sketches"))


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return materialize_table(lifecycle.dashboard_cube(wh.stg_users, wh.int_user_activity, wh.stg_txns), "dashboard_cube")


# -- monitoring ------------------------------------------------------------------------
def load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary of each month's load, then compare each with the month before."""
    return monitoring.load_drift(materialize_table(monitoring.summarise_sources(load_sources(spark, source_dir)), "load_summaries"))


def kpi_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.kpi_breaks(warehouse(spark, source_dir).daily_kpis)


# -- beyond the observed days ----------------------------------------------------------
def future_customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions as of October and the end of 2024; the errors of the first are stored with the models' figures."""
    wh = warehouse(spark, source_dir)
    measured, latest = dt.date(2024, 10, 1), dt.date(2024, 12, 31)
    found = outlook.future_customer_value(wh.stg_users, wh.stg_txns, measured).unionByName(
        outlook.future_customer_value(wh.stg_users, wh.stg_txns, latest))
    modeling.store_metrics(spark, "future_customer_value", outlook.value_errors(found, wh.stg_users, wh.stg_txns, measured))
    return found


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts from November and the end of 2024 on; the errors of the first are stored with the models' figures."""
    wh = warehouse(spark, source_dir)
    revenue = outlook.daily_channel_revenue(wh.stg_users, wh.stg_txns).checkpoint()
    measured, latest = dt.date(2024, 11, 4), dt.date(2024, 12, 31)
    found = outlook.daily_revenue_forecast(spark, revenue, measured).unionByName(outlook.daily_revenue_forecast(spark, revenue, latest))
    modeling.store_metrics(spark, "daily_revenue_forecast", outlook.forecast_errors(found, revenue, measured))
    return found
