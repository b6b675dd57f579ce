"""Stored-table maintenance: full loads, upserts, incremental aggregates and streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators.dedupe import latest_version
from ledgerlens.plans import loading
from ledgerlens.plans.data_checks import TXN_VERSION_ORDER, dedupe_events, dedupe_transactions
from ledgerlens.plans.finance import user_transactions
from ledgerlens.plans.staging import stage_transactions
from ledgerlens.sources.readers import load_sources
from ledgerlens.streaming import ingest
from tests.compare import rows_of_spark


def _scratch(name):
    return tempfile.mkdtemp(prefix=f"ledgerlens-{name}-")


def test_load_raw_sources_replaces_tables(spark, odd_dir):
    first = {r.table_name: r.row_count for r in loading.load_raw_sources(spark, odd_dir).collect()}
    src = load_sources(spark, odd_dir)
    assert first == {k: v.count() for k, v in src.as_dict().items()}
    again = {r.table_name: r.row_count for r in loading.load_raw_sources(spark, odd_dir).collect()}
    assert again == first
    assert rows_of_spark(spark.table("wallet_txns")) == rows_of_spark(src.transactions)


def test_spend_export_round_trip(spark, odd_dir):
    spend = load_sources(spark, odd_dir).spend
    path = os.path.join(_scratch("csv"), "spend")
    spend.write.option("header", True).csv(path)
    loaded = loading.load_spend_export(spark, path, table="spend_from_csv")
    expected = spend.select("spend_id", "date", "channel", F.col("amount_spent").cast("decimal(18,2)"))
    assert rows_of_spark(loaded) == rows_of_spark(expected)


def test_upsert_equals_full_dedupe_and_is_idempotent(spark, odd_dir):
    txns = load_sources(spark, odd_dir).transactions
    cut = F.lit(dt.datetime(2024, 10, 1)).cast("timestamp_ntz")
    a, b = txns.filter(F.col("timestamp") < cut), txns.filter(F.col("timestamp").isNull() | (F.col("timestamp") >= cut))
    loading.create_keyed_table(spark, latest_version(a, "transaction_id", TXN_VERSION_ORDER), "keyed_t")
    once = rows_of_spark(loading.upsert_latest(spark, "keyed_t", b, "transaction_id", TXN_VERSION_ORDER))
    twice = rows_of_spark(loading.upsert_latest(spark, "keyed_t", b, "transaction_id", TXN_VERSION_ORDER))
    assert once == twice == rows_of_spark(dedupe_transactions(txns).drop("copies"))


def test_incremental_equals_rebuild(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    loading.start_user_txn_state(spark, src.users, "inc_state", "inc_log")
    half = F.month("timestamp") <= 6
    for batch_id, cond in (("h1", half), ("h2", ~half), ("none", F.col("timestamp").isNull())):
        assert loading.apply_txn_batch(spark, batch_id, src.transactions.filter(cond), "inc_state", "inc_log")
    assert not loading.apply_txn_batch(spark, "h1", src.transactions.filter(half), "inc_state", "inc_log")
    got = loading.user_txn_state_view(loading.current_user_txn_state(spark, "inc_state", "inc_log"))
    expected = user_transactions(src.users, stage_transactions(src.transactions))
    assert rows_of_spark(got) == rows_of_spark(expected)

    # Batches and folding only add files, and neither folding nor a repeated batch changes the state.
    before = set(spark.table("inc_state").inputFiles())
    loading.fold_user_txn_state(spark, "inc_state", "inc_log")
    assert not loading.apply_txn_batch(spark, "h2", src.transactions.filter(~half), "inc_state", "inc_log")
    assert before < set(spark.table("inc_state").inputFiles())
    got = loading.user_txn_state_view(loading.current_user_txn_state(spark, "inc_state", "inc_log"))
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_event_stream_drops_copies_and_restarts(spark, odd_dir):
    events = load_sources(spark, odd_dir).events
    landing = _scratch("landing")
    events.repartition(3).write.mode("overwrite").parquet(landing)
    ckpt = _scratch("ckpt")
    out = ingest.ingest_events(spark, landing, "events_stream_t", ckpt, replace=True)
    assert rows_of_spark(out) == rows_of_spark(dedupe_events(events))
    # New files holding copies of already stored events change nothing after a restart.
    events.limit(50).write.mode("append").parquet(landing)
    again = ingest.ingest_events(spark, landing, "events_stream_t", ckpt)
    assert rows_of_spark(again) == rows_of_spark(dedupe_events(events))


def test_incremental_survives_a_run_that_died_before_commit(spark, sf0001):
    src = load_sources(spark, sf0001)
    loading.start_user_txn_state(spark, src.users, "crash_state", "crash_log")
    # A run that stored its rows but died before logging them leaves this behind.
    spark.table("crash_state").withColumns({"n": F.lit(999).cast("long"), "part": F.lit("lost")}) \
        .write.mode("append").insertInto("crash_state")
    assert loading.apply_txn_batch(spark, "all", src.transactions, "crash_state", "crash_log")
    got = loading.user_txn_state_view(loading.current_user_txn_state(spark, "crash_state", "crash_log"))
    expected = user_transactions(src.users, stage_transactions(src.transactions))
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_streamed_milestones_totals_and_active_users(spark, odd_dir):
    from ledgerlens.plans.engagement import event_milestones
    src = load_sources(spark, odd_dir)
    events_landing, txns_landing = _scratch("ev-landing"), _scratch("tx-landing")
    src.events.repartition(3).write.mode("overwrite").parquet(events_landing)
    src.transactions.repartition(3).write.mode("overwrite").parquet(txns_landing)

    milestones = ingest.maintain_milestones(spark, events_landing, src.users, "milestones_t",
                                            _scratch("ck1"), replace=True)
    assert rows_of_spark(milestones) == rows_of_spark(event_milestones(src.users, src.events))

    active = ingest.daily_active_users(spark, events_landing, "pairs_t", _scratch("ck2"), replace=True)
    expected = (src.events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
                .groupBy(F.col("event_timestamp").cast("date").alias("event_date"), "platform")
                .agg(F.countDistinct("user_id").alias("active_users")))
    assert rows_of_spark(active) == rows_of_spark(expected)

    totals = ingest.txn_daily_totals(spark, txns_landing, "txns_t", _scratch("ck3"), replace=True)
    latest = dedupe_transactions(src.transactions).filter(F.col("timestamp").isNotNull())
    expected = (latest.groupBy(F.col("timestamp").cast("date").alias("posting_date"), "currency")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.coalesce(F.sum(F.col("amount").cast("decimal(18,2)")), F.lit(0)).cast("decimal(18,2)").alias("gmv"),
                     F.coalesce(F.sum(F.col("fee").cast("decimal(18,2)")), F.lit(0)).cast("decimal(18,2)").alias("fees")))
    assert rows_of_spark(totals) == rows_of_spark(expected)


def test_upsert_leaves_stored_files_untouched(spark):
    from ledgerlens.sources.schemas import TRANSACTIONS
    rows = [(f"t{i}", "u1", dt.datetime(2024, 1, 1), float(i), "NGN", "deposit", 0.0) for i in range(3000)]
    loading.create_keyed_table(spark, spark.createDataFrame(rows, TRANSACTIONS), "grown_t")

    def files():
        return {p: os.path.getmtime(p.removeprefix("file:").replace("///", "/")) for p in spark.table("grown_t").inputFiles()}

    before = files()
    # Half of the 1,000 ids are stored already: 250 with an older version that loses, 250 with a newer one.
    day = {0: dt.datetime(2023, 1, 1), 1: dt.datetime(2025, 1, 1)}
    batch = spark.createDataFrame([(f"t{i}", "u2", day[i % 2], 1.0, "NGN", "deposit", 0.0) for i in range(2500, 3500)], TRANSACTIONS)
    once = rows_of_spark(loading.upsert_latest(spark, "grown_t", batch, "transaction_id", TXN_VERSION_ORDER))
    assert len(once) == 3500
    assert before.items() <= files().items()
    assert rows_of_spark(loading.upsert_latest(spark, "grown_t", batch, "transaction_id", TXN_VERSION_ORDER)) == once
    content = loading.latest_rows(spark, "grown_t", "transaction_id", TXN_VERSION_ORDER)
    assert content.filter("user_id = 'u2'").count() == 750

    loading.fold_keyed_table(spark, "grown_t", "transaction_id", TXN_VERSION_ORDER)
    assert loading.committed_rows(spark, "grown_t", "grown_t_parts").count() == 3500
    assert rows_of_spark(loading.latest_rows(spark, "grown_t", "transaction_id", TXN_VERSION_ORDER)) == once


def test_streamed_totals_follow_corrected_transactions(spark):
    """A later version moves a transaction to another day, and the day it leaves goes; an older one changes nothing."""
    from ledgerlens.sources.schemas import TRANSACTIONS
    landing, ckpt = _scratch("moved"), _scratch("moved-ckpt")

    def land(*rows):
        spark.createDataFrame(list(rows), TRANSACTIONS).coalesce(1).write.mode("append").parquet(landing)

    def totals(**kwargs):
        out = ingest.txn_daily_totals(spark, landing, "moved_t", ckpt, **kwargs)
        return {(str(r.posting_date), r.currency): (r.txn_count, float(r.gmv), float(r.fees)) for r in out.collect()}

    land(("a", "u", dt.datetime(2024, 1, 2, 9), 10.0, "NGN", "deposit", 1.0), ("b", "u", dt.datetime(2024, 1, 3), 5.0, None, "deposit", None))
    assert totals(replace=True) == {("2024-01-02", "NGN"): (1, 10.0, 1.0), ("2024-01-03", None): (1, 5.0, 0.0)}
    land(("a", "u", dt.datetime(2024, 1, 3, 9), 20.0, "NGN", "deposit", 2.0), ("b", "u", dt.datetime(2024, 1, 1), 7.0, None, "deposit", None))
    assert totals() == {("2024-01-03", "NGN"): (1, 20.0, 2.0), ("2024-01-03", None): (1, 5.0, 0.0)}
    assert totals() == {("2024-01-03", "NGN"): (1, 20.0, 2.0), ("2024-01-03", None): (1, 5.0, 0.0)}


def test_tables_survive_a_new_catalog(spark):
    """Dropping a table's entry keeps its files, as a session with another catalog would find them."""
    from ledgerlens.sources import sinks
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, part string")
    sinks.replace_table(rows, "rebuilt_model", bucket_by="k", buckets=2)
    sinks.start_state(rows, "kept_state", "part")
    sinks.append_rows(rows.where("k = 1"), "kept_state")
    for table in ("rebuilt_model", "kept_state"):
        spark.sql(f"DROP TABLE {table}")
    assert sinks.replace_table(rows, "rebuilt_model", bucket_by="k", buckets=2).count() == 2
    assert sinks.has_state(spark, "kept_state")
    assert sorted(r.k for r in spark.table("kept_state").collect()) == [1, 1, 2]


def test_catalog_read_after_spend_load(spark, odd_dir):
    """The loaded table holds exact amounts, which the warehouse reads like the raw ones."""
    path = os.path.join(_scratch("csv"), "spend")
    load_sources(spark, odd_dir).spend.write.option("header", True).csv(path)
    loading.load_raw_sources(spark, odd_dir)
    stored = loading.load_spend_export(spark, path)
    assert load_sources(spark, "", "table").spend.count() == stored.count() > 0
