"""A made-up dataset in which one account holds a third of all events and transactions, and
one transaction id is re-sent many times: results still equal the SQL statements."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile

import pytest

from ledgerlens import jobs
from ledgerlens.operators.relational import lookup_by_user_day
from ledgerlens.plans import fraud, reports_sql
from ledgerlens.sources.readers import load_sources
from ledgerlens.sources.schemas import EVENTS, SPEND, TRANSACTIONS, USERS
from tests.compare import assert_same, rows_of_spark


@pytest.fixture(scope="module")
def skewed_dir(spark):
    rnd = random.Random(42)
    start = dt.datetime(2024, 1, 1)
    users = [(f"user-{i:03d}", start + dt.timedelta(days=rnd.randint(0, 300), seconds=rnd.randint(0, 86399)),
              rnd.choice(["NG", "KE", None]), rnd.choice(["organic", "referral", "tiktok_ads", None]))
             for i in range(60)]
    hot = users[0][0]
    events, txns = [], []
    for i in range(3000):
        u = hot if i % 3 == 0 else rnd.choice(users)[0]
        t = start + dt.timedelta(days=rnd.randint(0, 400), seconds=rnd.randint(0, 86399))
        events.append((f"ev-{i}", u, rnd.choice(["kyc_start", "kyc_complete", "add_money_click", "activation", "app_open"]),
                       t, rnd.choice(["android", "ios", "web", None]), rnd.choice(["mobile", "desktop"])))
    for i in range(3000):
        u = hot if i % 3 == 0 else rnd.choice(users + [("ghost", None, None, None)])[0]
        t = start + dt.timedelta(days=rnd.randint(0, 380), seconds=rnd.randint(0, 86399))
        amount = round(rnd.uniform(1, 900), 2)
        kind = rnd.choice(["deposit", "transfer", "withdrawal"])
        fee = round(amount * 0.015, 2) if kind == "deposit" else 0.0
        tid = "tx-resent" if i % 5 == 0 else f"tx-{i}"
        txns.append((tid, u, t, amount, "NGN", kind, fee))
    spend = [(f"sp-{d}-{c}", (start + dt.timedelta(days=d)).date(), c, float(100 + d))
             for d in range(366) for c in ("organic", "referral", "tiktok_ads")]
    folder = tempfile.mkdtemp(prefix="ledgerlens-skew-")
    for name, rows, schema in (("app_users", users, USERS), ("app_events", events, EVENTS),
                               ("wallet_txns", txns, TRANSACTIONS), ("marketing_spend", spend, SPEND)):
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name,sql", [
    
    
    ("find_orphan_references", reports_sql.FIND_ORPHAN_REFERENCES),
    ("timeline_anomalies", None), ("dedupe_transactions", reports_sql.DEDUPE_TRANSACTIONS),
    ("find_duplicate_keys", reports_sql.FIND_DUPLICATE_KEYS), ("active_users_wau_mau", reports_sql.ACTIVE_USERS_WAU_MAU),
    ("funnel_step_durations", reports_sql.FUNNEL_STEP_DURATIONS), ("rfm_segments", reports_sql.RFM_SEGMENTS),
    ("fraud_modeling_dataset", reports_sql.FRAUD_MODELING_DATASET),
])
def test_hot_account(spark, skewed_dir, name, sql):
    df = getattr(jobs, name)(spark, skewed_dir)
    if sql is None:
        assert df.count() > 0
    else:
        assert_same(df, skewed_dir, sql)


def test_fraud_dataset_shuffles_transactions_once(spark, skewed_dir, capsys):
    src = load_sources(spark, skewed_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fraud.fraud_modeling_dataset(src.users, src.events, src.transactions).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("transaction_id" in columns for columns in shuffled) == 1


def test_fraud_dataset_at_the_turn_of_a_week(spark):
    """Made-up rows around midnight from a Sunday to a Monday, and one three weeks later."""
    sunday, monday = dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 8)
    second = dt.timedelta(seconds=1)
    txns = [("t1", sunday, 10.0, "NGN"), ("t2", sunday + dt.timedelta(hours=12), 30.0, "NGN"), ("t3", monday, 20.0, "NGN"),
            ("t4", monday + second, 5.0, None), ("t5", monday + dt.timedelta(days=21), 40.0, "NGN")]
    events = [("e1", monday - second), ("e1", monday - second), ("e2", monday)]
    found = fraud.fraud_modeling_dataset(
        spark.createDataFrame([("u", sunday, None, None)], USERS),
        spark.createDataFrame([(e, "u", "app_open", t, None, None) for e, t in events], EVENTS),
        spark.createDataFrame([(i, "u", t, a, c, "deposit", 0.0) for i, t, a, c in txns], TRANSACTIONS))
    columns = ["transaction_id", "secs_since_signup", "secs_since_previous", "txn_count_24h", "same_currency_count", "amount_ratio", "app_events_24h"]
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == [
        ("t1", 0, None, 0, 0, None, 0), ("t2", 43200, 43200, 1, 1, 3.0, 0), ("t3", 86400, 43200, 2, 2, 1.0, 1),
        ("t4", 86401, 1, 2, 0, None, 2), ("t5", 22 * 86400, 21 * 86400 - 1, 0, 3, 2.0, 0)]


def test_lookup_by_user_day_equals_plain_join(spark):
    rows = spark.createDataFrame([("a", dt.date(2024, 1, d % 5 + 1), d) for d in range(50)]
                                 + [(None, dt.date(2024, 1, 1), 99), ("b", None, 7)], "u string, d date, v int")
    lookup = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "u string, attr int")
    got = lookup_by_user_day(rows, lookup, "u", "d", ["attr"])
    expected = rows.join(lookup, "u", "left").select("u", "d", "v", "attr")
    assert rows_of_spark(got.select("u", "d", "v", "attr")) == rows_of_spark(expected)
