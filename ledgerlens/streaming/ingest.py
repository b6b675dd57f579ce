"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads its landing folder as a file stream under the declared source schema and
writes every micro-batch with ``foreachBatch`` into a stored table in an idempotent way: a
batch that is replayed after a failure (Spark re-runs the last uncommitted batch from its
checkpoint) finds its rows already stored and changes nothing.  The stored table itself is
the de-duplication state, so no streaming state grows with the number of distinct keys, and
the checkpoint in the shared folder makes every job restartable without loss.

Event tables are partitioned by event day, which copies of an event share, so a batch is
compared only with the days it holds.  First times, transactions and their totals are appended as
parts that a log commits, and combined on read (see ``plans.loading``).

``replace=True`` starts a job's stored table afresh; by default a job continues the table it finds, as a restarted stream must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY, to_day
from ledgerlens.operators.dedupe import latest_version
from ledgerlens.operators.relational import pivot_first_time
from ledgerlens.plans.data_checks import TXN_VERSION_ORDER
from ledgerlens.plans.loading import add_part, committed_rows, start_parts, was_applied
from ledgerlens.sources.schemas import EVENTS, FUNNEL_STEPS, TRANSACTIONS
from ledgerlens.sources.sinks import has_state, start_state


def _stored(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is now: the file listing is refreshed because micro-batches may have
    added partitions through another session."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    (stream.writeStream.foreachBatch(handler)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True)
     .start()
     .awaitTermination())


def _source(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


DAY = "event_day"


def _days_filter(batch_days: DataFrame, col: str) -> F.Column:
    """A static filter on the stored table's day partitions for the days a batch holds.

    A micro-batch spans few days (bounded by how late events arrive, at most the calendar),
    so the list is small; as a literal filter it prunes partitions at planning time.
    """
    days = [r[0] for r in batch_days.collect()]
    dated = [d for d in days if d is not None]
    cond = F.col(col).isin(dated) if dated else F.lit(False)
    return cond | F.col(col).isNull() if any(d is None for d in days) else cond


def _create_day_table(spark: SparkSession, empty: DataFrame, table: str) -> None:
    """An empty table partitioned by event day (NULL times go to their own partition)."""
    start_state(empty, table, DAY)


def ingest_events(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None, replace: bool = False) -> DataFrame:
    """Append newly arrived events to ``table``, dropping re-delivered copies (same event id)
    whether they arrive in the same batch or long after the first copy.

    Copies of an event are equal in every column, so they share its day: the stored table is
    partitioned by event day and each batch is checked only against the days it holds, not
    against the whole history.
    """
    if replace or not has_state(spark, table):
        _create_day_table(spark, spark.createDataFrame([], EVENTS).withColumn(DAY, F.lit(None).cast("date")), table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_id"]).withColumn(DAY, to_day("event_timestamp"))
        days = fresh.select(DAY).distinct()
        stored = (_stored(spark, table).filter(_days_filter(days, DAY))
                  .select(F.col("event_id").alias("s_id"), F.col(DAY).alias("s_day")))
        new = fresh.join(stored, fresh.event_id.eqNullSafe(stored.s_id) & fresh[DAY].eqNullSafe(stored.s_day), "left_anti")
        new.select(*EVENTS.fieldNames(), DAY).hint("rebalance", DAY).write.mode("append").insertInto(table)

    _run(_source(spark, landing, EVENTS, files_per_batch), handle, checkpoint)
    return _stored(spark, table).drop(DAY)


def maintain_milestones(spark: SparkSession, landing: str, users: DataFrame, table: str,
                        checkpoint: str, files_per_batch: int | None = None, replace: bool = False) -> DataFrame:
    """Keep the first time of every funnel event up to date, and return it for each of ``users``.

    Each batch appends the smallest times it holds, one row for each of its users.  The smallest of
    all is the same however often a batch is replayed, and users may join at any time.
    """
    cols, log = [f"{s}_ts" for s in FUNNEL_STEPS], f"{table}_parts"
    if replace or not has_state(spark, table):
        empty = spark.createDataFrame([], ", ".join(["user_id string", *[f"{c} timestamp_ntz" for c in cols]]))
        start_parts(spark, {table: empty}, log)

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.filter(F.col("user_id").isNotNull() & F.col("event_name").isin(list(FUNNEL_STEPS)))
                  .groupBy("user_id").agg(*pivot_first_time("event_name", FUNNEL_STEPS, "event_timestamp")))
        add_part(spark, {table: firsts}, log)

    _run(_source(spark, landing, EVENTS, files_per_batch), handle, checkpoint)
    firsts = committed_rows(spark, table, log).groupBy("user_id").agg(*[F.min(c).alias(c) for c in cols])
    return (users.select("user_id", F.col("signup_date").alias("signup_ts")).join(firsts, "user_id", "left")
            .select("user_id", "signup_ts", *cols))


def _overwrite_days(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace only the day partitions present in ``df``."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def daily_active_users(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None, replace: bool = False) -> DataFrame:
    """Distinct active users per event day and platform as events stream in.

    The stored table keeps each (day, platform, user) once, partitioned by day, and each batch
    is checked only against the days it holds.  The counts of those days are then written anew to
    ``<table>_counts``, so a batch that runs twice gives the same counts.  Events without a user
    or a time are skipped.
    """
    counted = f"{table}_counts"
    if replace or not has_state(spark, table):
        empty = spark.createDataFrame([], "platform string, user_id string").withColumn(DAY, F.lit(None).cast("date"))
        _create_day_table(spark, empty, table)
    if replace or not has_state(spark, counted):
        _create_day_table(spark, spark.createDataFrame([], "platform string, active_users bigint")
                          .withColumn(DAY, F.lit(None).cast("date")), counted)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = (batch.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
                 .select(to_day("event_timestamp").alias(DAY), "platform", "user_id").distinct())
        days = pairs.select(DAY).distinct()
        stored = (_stored(spark, table).filter(_days_filter(days, DAY))
                  .select(F.col(DAY).alias("s_day"), F.col("platform").alias("s_platform"),
                          F.col("user_id").alias("s_user")))
        same = (pairs[DAY].eqNullSafe(stored.s_day) & pairs.platform.eqNullSafe(stored.s_platform)
                & (pairs.user_id == stored.s_user))
        pairs.join(stored, same, "left_anti").select("platform", "user_id", DAY).hint("rebalance", DAY).write.mode("append").insertInto(table)
        counts = (_stored(spark, table).filter(_days_filter(days, DAY)).groupBy("platform", DAY)
                  .agg(F.count(F.lit(1)).alias("active_users")).select("platform", "active_users", DAY))
        _overwrite_days(spark, counts.coalesce(1).checkpoint(), counted)

    _run(_source(spark, landing, EVENTS, files_per_batch), handle, checkpoint)
    return _stored(spark, counted).select(F.col(DAY).alias("event_date"), "platform", "active_users")


def txn_daily_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     files_per_batch: int | None = None, replace: bool = False) -> DataFrame:
    """Daily transaction totals per currency, each transaction counted once in its latest version.

    A batch looks up the stored versions of its own transactions only, and appends by how much the
    totals of their days change: what counts now, less what counted before.  Versions and changes
    are committed together, so a batch that runs twice counts once.
    """
    key, totals, log = "transaction_id", f"{table}_totals", f"{table}_parts"
    if replace or not has_state(spark, table):
        empty = spark.createDataFrame([], TRANSACTIONS)
        start_parts(spark, {table: empty, totals: _totals(empty)}, log)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"{checkpoint}/{batch_id}"  # batches are numbered anew with each checkpoint folder
        if was_applied(spark, name, log):
            return
        incoming = latest_version(batch, key, TXN_VERSION_ORDER)
        changed = incoming.select(F.col(key).alias("changed"))
        stored = committed_rows(spark, table, log).join(changed, F.col(key).eqNullSafe(F.col("changed")), "left_semi")
        before = latest_version(stored, key, TXN_VERSION_ORDER)
        after = latest_version(before.unionByName(incoming), key, TXN_VERSION_ORDER)
        less = _totals(before).withColumns({c: -F.col(c) for c in ("txn_count", "gmv", "fees")})
        add_part(spark, {table: incoming, totals: _added_up(_totals(after).unionByName(less))}, log, name)

    _run(_source(spark, landing, TRANSACTIONS, files_per_batch), handle, checkpoint)
    return _added_up(committed_rows(spark, totals, log)).filter("txn_count > 0")


def _totals(transactions: DataFrame) -> DataFrame:
    return _added_up(transactions.filter(F.col("timestamp").isNotNull()).select(
        to_day("timestamp").alias("posting_date"), "currency", F.lit(1).cast("long").alias("txn_count"),
        F.col("amount").cast(MONEY).alias("gmv"), F.col("fee").cast(MONEY).alias("fees")))


def _added_up(totals: DataFrame) -> DataFrame:
    return (totals.groupBy("posting_date", "currency")
            .agg(F.sum("txn_count").alias("txn_count"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("gmv", "fees")]))
