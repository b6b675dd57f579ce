"""Operators and expressions against brute force and hand-worked values."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import round_ratio
from ledgerlens.operators.dedupe import latest_version
from ledgerlens.operators.relational import group_percentile, value_ranks
from ledgerlens.plans.staging import apply_fees
from ledgerlens.sources.calendar import day_spine, month_spine
from ledgerlens.sources.readers import SchemaMismatch, load_csv, read_source
from ledgerlens.sources.schemas import SPEND_CSV, TRANSACTIONS


def test_round_ratio_ties_are_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (3, 80), (5, 0), (None, 3), (2, None)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 3, 0)).collect()]
    assert got == [D("0.125"), D("-0.125"), D("0.038"), None, None, None]
    got2 = [r[0] for r in df.select(round_ratio("n", "d", 2, 0)).collect()]
    assert got2[:3] == [D("0.13"), D("-0.13"), D("0.04")]


def test_value_ranks_match_brute_force(spark):
    rnd = random.Random(3)
    values = [(f"k{i}", rnd.randint(0, 40) if i % 17 else None) for i in range(500)]
    df = spark.createDataFrame(values, "k string, v int")
    ranks = {r.v: r["rank"] for r in value_ranks(df, "v", partitions=7).collect()}
    got = {k: ranks[v] for k, v in values}
    ordered = sorted(values, key=lambda kv: (kv[1] is not None, kv[1] if kv[1] is not None else 0))
    for k, v in values:
        expected = 1 + sum(1 for _, w in ordered if (w is None and v is not None) or
                           (w is not None and v is not None and w < v))
        assert got[k] == expected


def test_latest_version_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        key = f"t{rnd.randint(0, 60)}"
        stamp = None if rnd.random() < 0.1 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 5))
        amount = None if rnd.random() < 0.1 else float(rnd.randint(1, 3))
        rows.append((key, stamp, amount, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "id string, ts timestamp_ntz, amount double, tag string")
    got = {r.id: tuple(r) for r in latest_version(df, "id", ["ts", "amount", "tag"], count_as="copies").collect()}

    def sort_key(r):
        return tuple((v is not None, v if v is not None else 0) for v in r[1:])

    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        best = max(group, key=sort_key)
        assert got[key] == best + (len(group),)


def test_apply_fees_rules(spark):
    rows = [("a", None, dt.datetime(2024, 1, 1), 1.00, "NGN", "deposit", 9.0),
            ("b", None, None, 0.30, "NGN", "deposit", 0.0),
            ("c", None, None, 100.0, "NGN", "Deposit", 1.5),
            ("d", None, None, None, "NGN", "deposit", None),
            ("e", None, None, 50.0, "NGN", None, 0.0),
            ("f", None, None, 1234.56, "NGN", "transfer", 0.0)]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    got = {r.transaction_id: r.fee for r in apply_fees(df).collect()}
    assert got == {"a": D("0.02"), "b": D("0.00"), "c": D("0.00"), "d": None, "e": D("0.00"), "f": D("0.00")}


def test_calendars(spark):
    assert day_spine(spark, "2024-01-01", "2024-12-31").count() == 366
    months = [r[0] for r in month_spine(spark, "2024-01-01", "2025-01-31").collect()]
    assert len(months) == 13 and months[0] == dt.date(2024, 1, 1) and months[-1] == dt.date(2025, 1, 1)


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlens-schema-")
    spark.createDataFrame([("x", "2024-01-01", "NG")], "user_id string, signup_date string, country string") \
        .write.parquet(os.path.join(folder, "app_users.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        read_source(spark, "app_users", folder)
    assert "signup_date" in str(err.value) and "acquisition_channel" in str(err.value)


def test_csv_unparsable_line_fails(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlens-csv-")
    path = os.path.join(folder, "spend.csv")
    with open(path, "w") as f:
        f.write("spend_id,date,channel,amount_spent\n1,2024-01-01,organic,10.5\n2,not-a-date,organic,3\n")
    with pytest.raises(Exception):
        load_csv(spark, path, SPEND_CSV).collect()
    with open(path, "w") as f:
        f.write("spend_id,date,channel,amount_spent\n1,2024-01-01,organic,10.555\n2,,organic,\n")
    got = load_csv(spark, path, SPEND_CSV).collect()
    assert got[0].amount_spent == D("10.56") and got[1].date is None and got[1].amount_spent is None


def test_schemas_declare_no_zone():
    assert isinstance(TRANSACTIONS["timestamp"].dataType, T.TimestampNTZType)


@pytest.mark.parametrize("q", [0.5, 0.1, 0.9, 1.0])
def test_group_percentile_matches_brute_force(spark, q):
    rnd = random.Random(int(q * 10))
    rows = []
    for i in range(400):
        g = rnd.choice(["a", "b", None])
        v = 7 if (g == "a" and rnd.random() < 0.5) else rnd.randint(-20, 60)
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v long")
    counted = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("k"))
    got = {r.g: r.p for r in group_percentile(counted, ["g"], "v", "k", q, "p", partitions=5).collect()}
    for g in {"a", "b", None}:
        vals = sorted(v for gg, v in rows if gg == g)
        pos = (len(vals) - 1) * q
        lo, hi = int(pos // 1), int(-(-pos // 1))
        expected = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
        assert got[g] == pytest.approx(expected)


def test_repaired_sources_need_no_repair(spark, odd_dir):
    from ledgerlens.plans.conforming import conform_sources, spelling_changes
    from ledgerlens.sources.readers import load_sources
    sources = load_sources(spark, odd_dir)
    repaired = conform_sources(sources)
    assert spelling_changes(sources).count() > 0
    assert spelling_changes(repaired).count() == 0
    assert repaired.transactions.count() == sources.transactions.count()
