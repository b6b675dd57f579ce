"""Shifts between loads, breaks in KPIs and the history of snapshots."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import duckdb
import numpy as np
import pytest

from ledgerlens import jobs
from ledgerlens.plans import history, monitoring
from ledgerlens.sources.sinks import append_rows
from tests.fixtures import example_sources


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_amounts_and_channels(spark, sf001, odd_dir, folder):
    """Exact distances, computed value by value, are within the classes' width."""
    source = sf001 if folder == "sf0.01" else odd_dir
    found = {(r.column_name, r.load_month): r for r in jobs.load_drift(spark, source).collect()}
    for table, time, column in (("wallet_txns", "timestamp", "amount"), ("wallet_txns", "timestamp", "fee"), ("app_users", "signup_date", "acquisition_channel")):
        rows = duckdb.sql(f"""SELECT CAST(date_trunc('month', "{time}") AS DATE), {column} FROM '{source}/{table}.parquet'
                              WHERE "{time}" IS NOT NULL""").fetchall()
        months = {m: [v for _, v in g] for m, g in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])}
        for month, now in months.items():
            before = months.get((month - dt.timedelta(days=1)).replace(day=1))
            if before is None:
                assert (column, month) not in found
                continue
            row = found[column, month]
            assert (row.row_count, row.previous_row_count) == (len(now), len(before))
            assert row.null_share == pytest.approx(sum(v is None for v in now) / len(now))
            if column == "acquisition_channel":
                exact = sum(abs(now.count(v) / len(now) - before.count(v) / len(before)) for v in {*now, *before}) / 2
            else:
                a, b = (np.sort([v for v in x if v is not None]) for x in (now, before))
                if not len(a) or not len(b):
                    assert row.distance is None
                    continue
                at = np.concatenate([a, b])
                exact = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            assert row.distance == pytest.approx(exact, abs=0.01)


def test_a_new_load_is_compared_with_stored_summaries(spark):
    """Made-up loads: all of May's spend is on one channel, all of June's on another."""
    def spend(month, channel):
        return example_sources(spark, spend=[(f"{month}{k}", dt.date(2024, month, k), channel, 5.0) for k in range(1, 9)]).spend

    for month, channel in ((5, "organic"), (6, "referral")):
        append_rows(monitoring.summarise_loads(spend(month, channel), "marketing_spend"), "drift_test_summaries")
    found = {r.column_name: r.distance for r in monitoring.load_drift(spark.table("drift_test_summaries")).collect()}
    assert found == {"channel": 1.0, "amount_spent": 0.0}


def brute_split(y: np.ndarray, shortest: int, price: float) -> tuple:
    n, best = len(y), None
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) < shortest:
                continue
            cost = count * price
            for a, b in itertools.pairwise(edges):
                cost += ((y[a:b] - np.polyval(np.polyfit(range(b - a), y[a:b], 1), range(b - a))) ** 2).sum()
            if best is None or cost < best[0] - 1e-7:
                best = cost, cuts
    return best[1]


def test_breaks_equal_a_search_of_all_splits():
    rng = random.Random(2)
    for _ in range(25):
        y = np.array([rng.choice([0, 5, 9]) * (k // 5) + rng.random() for k in range(17)])
        price = rng.choice([0.5, 3.0])
        found = monitoring.fit_lines(y, 3, price)
        assert tuple(k for k, _, _ in found) == brute_split(y, 3, price)
        assert [k for k, _, _ in monitoring.fit_lines(y * 7 + 1e4, 3, price * 49)] == [k for k, _, _ in found]
    assert monitoring.fit_lines(np.full(40, 3.3), 7, 0.0) == [] and monitoring.fit_lines(np.arange(3.0), 7, 1.0) == []


def test_planted_level_shift_is_found(spark):
    rng = random.Random(4)
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=k), 100 + rng.random() + 50 * (k >= 120), 7.0) for k in range(366)]
    found = monitoring.kpi_breaks(spark.createDataFrame(days, "calendar_day date, dau double, gmv double"), metrics=("dau", "gmv")).collect()
    assert [(r.metric, r.break_day) for r in found] == [("dau", dt.date(2024, 4, 30))]
    assert found[0].level_before == pytest.approx(100.5, abs=1) and found[0].level_after == pytest.approx(150.5, abs=1)


def test_history_gives_back_every_snapshot(spark):
    rng, table = random.Random(6), "history_test"
    days = [dt.date(2024, m, 1) for m in range(1, 7)]
    snapshots = [{f"u{k}": (rng.choice(["x", "y", None]), rng.choice(["p", "q"])) for k in range(30) if rng.random() < 0.8} for _ in days]
    for k, (day, rows) in enumerate(zip(days, snapshots, strict=True)):
        df = spark.createDataFrame([(u, *v) for u, v in rows.items()], "user_id string, country string, stage string")
        if k == 3:  # a first version of this snapshot was wrong
            history.apply_snapshot(spark, table, df.limit(5), day)
        for _ in range(1 + k % 2):
            stored = history.apply_snapshot(spark, table, df, day, first=k == 0)
    rows = [tuple(r) for r in stored.collect()]
    for day, expected in zip(days, snapshots, strict=True):
        assert {r.user_id: (r.country, r.stage) for r in history.as_of(stored, day).collect()} == expected
    runs = sum(len(list(itertools.groupby(s.get(u) for s in snapshots))) - len([1 for v, _ in itertools.groupby(s.get(u) for s in snapshots) if v is None])
               for u in {u for s in snapshots for u in s})
    assert len(rows) == len(set(rows)) == runs
    with pytest.raises(ValueError):
        history.apply_snapshot(spark, table, df, days[2])
