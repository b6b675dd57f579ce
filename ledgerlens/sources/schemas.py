"""Declared schemas of the four raw sources, as the loader lands them.

Ids are opaque strings, timestamps carry no zone and money arrives as a 2-decimal float;
staging turns money into exact decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("signup_date", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("platform", T.StringType()),
    T.StructField("device_type", T.StringType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("fee", T.DoubleType()),
])

SPEND = T.StructType([
    T.StructField("spend_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("amount_spent", T.DoubleType()),
])

# Source name -> declared schema.
SOURCES: dict[str, T.StructType] = {
    "app_users": USERS,
    "app_events": EVENTS,
    "wallet_txns": TRANSACTIONS,
    "marketing_spend": SPEND,
}

# Schema of the manual CSV export of marketing spend: money is read as exact decimals.
SPEND_CSV = T.StructType([
    T.StructField("spend_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("amount_spent", T.DecimalType(18, 2)),
])

# Units of the reporting currency for one unit of another, per day on which a rate was issued.
FX_RATES = T.StructType([
    T.StructField("rate_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("ngn_per_unit", T.DoubleType()),
])

# Accepted values of the enumerated columns.
COUNTRIES = ("NG", "GH", "KE", "ZA", "UK", "PT", "PL")
CURRENCIES = ("NGN", "USD", "GBP", "EUR")
CHANNELS = ("organic", "referral", "google_ads", "instagram_ads", "partnerships", "tiktok_ads")
PLATFORMS = ("android", "ios", "web")
DEVICES = ("mobile", "desktop")
TXN_TYPES = ("deposit", "withdrawal", "transfer", "merchant_payment")
FUNNEL_STEPS = ("kyc_start", "kyc_complete", "add_money_click", "activation")
