"""A hand-checked miniature of the four sources (names and amounts are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerlens.sources.readers import Sources
from ledgerlens.sources.schemas import EVENTS, SPEND, TRANSACTIONS, USERS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


USERS_ROWS = [
    ("u1", ts("2024-01-01 23:00"), "NG", "organic"),
    ("u2", ts("2024-01-01 10:00"), "GH", "organic"),
    ("u3", ts("2024-03-15 08:00"), "KE", "organic"),
    ("u4", ts("2024-12-31 00:00"), "UK", "referral"),
]
EVENT_ROWS = [
    ("e1", "u1", "kyc_start", ts("2024-01-03 01:00"), "android", "mobile"),
    ("e2", "u1", "kyc_start", ts("2024-01-03 02:00"), "android", "mobile"),
    ("e3", "u1", "kyc_complete", ts("2024-01-03 05:00"), "ios", "mobile"),
    ("e4", "u1", "add_money_click", ts("2024-01-06 05:00"), "web", "desktop"),
    ("e5", "u1", "activation", ts("2024-01-05 03:00"), "ios", "mobile"),
    ("e6", "u2", "activation", ts("2024-01-01 12:00"), "web", "desktop"),
    ("e7", "u4", "kyc_start", ts("2025-01-01 06:00"), "ios", "mobile"),
]
TXN_ROWS = [
    ("t1", "u1", ts("2024-01-31 23:59"), 1000.00, "NGN", "deposit", 15.00),
    ("t2", "u1", ts("2024-02-01 00:00"), 2000.00, "USD", "deposit", 30.00),
    ("t3", "u1", ts("2024-04-01 00:00"), 4000.00, "NGN", "deposit", 60.00),
    ("t4", "u3", ts("2024-12-01 00:00"), 1000.00, "NGN", "deposit", 15.00),
    ("t5", "u4", ts("2024-12-31 00:00"), 500.00, "GBP", "transfer", 0.00),
]
SPEND_ROWS = [
    ("s1", dt.date(2024, 1, 1), "organic", 20.00),
    ("s2", dt.date(2024, 1, 2), "organic", 40.00),
    ("s3", dt.date(2024, 3, 1), "organic", 30.00),
]


def example_sources(spark: SparkSession, users=None, events=None, txns=None, spend=None) -> Sources:
    return Sources(
        users=spark.createDataFrame(USERS_ROWS if users is None else users, USERS),
        events=spark.createDataFrame(EVENT_ROWS if events is None else events, EVENTS),
        transactions=spark.createDataFrame(TXN_ROWS if txns is None else txns, TRANSACTIONS),
        spend=spark.createDataFrame(SPEND_ROWS if spend is None else spend, SPEND),
    )
