"""The fraud modeling dataset: each transaction with what was known about its user just before it.

An account may hold a large share of all rows, so nothing is worked out over a whole account at once.
Rows meet by user and week, together with those of the day before that week, which completes the last 24 hours.
What reaches further back comes from weekly totals, as one more row per user, currency and week that stands
before all others.  So the transactions themselves are shuffled only once, whatever is added to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY
from ledgerlens.operators.relational import lookup_by_user_day

DAY_MICROS = 24 * 3600 * 1_000_000


def micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def _week(ts: str, days_later: int = 0) -> Column:
    return F.trunc(F.date_add(F.col(ts).cast("date"), days_later), "week")


def _known_before(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, currency and week with transactions: totals of the weeks before, and the signup."""
    weekly = txns.groupBy("user_id", "currency", "week").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("n_amounts"), F.sum(F.abs("amount")).alias("total"),
        F.max("timestamp").alias("last"))
    any_currency = Window.partitionBy("user_id").orderBy(F.unix_date("week")).rangeBetween(Window.unboundedPreceding, -1)
    same_currency = Window.partitionBy("user_id", "currency").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    # The wider window comes first: its shuffle by user serves the other one too.
    before = weekly.withColumn("last", F.max("last").over(any_currency)).withColumns(
        {c: F.sum(c).over(same_currency) for c in ("n", "n_amounts", "total")})
    return lookup_by_user_day(before, users.where("user_id is not null"), "user_id", "week", ["signup_date"])


def fraud_modeling_dataset(users: DataFrame, events: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per transaction with a user and a time; ``transactions`` holds one version of each.

    Only rows stamped strictly before a transaction count as earlier, so later arrivals with later
    stamps never change it.
    """
    txns = (transactions.where("user_id is not null and timestamp is not null")
            .select("transaction_id", "user_id", "timestamp", F.col("amount").cast(MONEY).alias("amount"), "currency", "type",
                    _week("timestamp").alias("week")).checkpoint())
    seen = (events.where("user_id is not null and event_timestamp is not null")
            .select("event_id", "user_id", F.col("event_timestamp").alias("timestamp")).distinct())

    # A week's last day also stands in the next week, without what only the row itself needs.
    last_day = txns.select("user_id", "timestamp", _week("timestamp", 1).alias("next"), "week").where("next > week")
    both_weeks = F.explode(F.array_distinct(F.array(_week("timestamp"), _week("timestamp", 1)))).alias("week")
    # Totals are stamped two days before their week, ahead of all rows that meet there.
    totals = _known_before(txns, users).withColumn("timestamp", F.date_sub("week", 2).cast("timestamp_ntz"))
    rows = (txns.withColumn("kind", F.lit("txn"))
            .unionByName(last_day.select("user_id", "timestamp", F.col("next").alias("week"), F.lit("near").alias("kind")), allowMissingColumns=True)
            .unionByName(seen.select("user_id", "timestamp", both_weeks, F.lit("event").alias("kind")), allowMissingColumns=True)
            .unionByName(totals.withColumn("kind", F.lit("totals")), allowMissingColumns=True)
            .repartition("user_id", "week"))

    own = F.col("kind") == "txn"
    is_txn = F.col("kind").isin("txn", "near")
    by_week = Window.partitionBy("user_id", "week").orderBy("at")
    before = by_week.rangeBetween(Window.unboundedPreceding, -1)
    before_24h = by_week.rangeBetween(Window.unboundedPreceding, -DAY_MICROS - 1)
    same_currency = Window.partitionBy("user_id", "week", "currency").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def last_24h(counted: Column) -> Column:
        """A difference of running counts: a frame that slides would be counted anew for every row."""
        rows_counted = F.count(F.when(counted, 1))
        return rows_counted.over(before) - rows_counted.over(before_24h)

    known = rows.withColumn("at", micros("timestamp")).select(
        "*", last_24h(is_txn).alias("txn_count_24h"), last_24h(F.col("kind") == "event").alias("app_events_24h"),
        F.max(F.when(is_txn, F.col("at")).otherwise(micros("last"))).over(before).alias("previous"),
        F.max("signup_date").over(before).alias("signup"),
        F.sum(F.when(own, 1).otherwise(F.col("n"))).over(same_currency).alias("same_currency_count"),
        F.sum(F.when(own, F.col("amount").isNotNull().cast("int")).otherwise(F.col("n_amounts"))).over(same_currency).alias("amounts_before"),
        F.sum(F.when(own, F.abs("amount")).otherwise(F.col("total"))).over(same_currency).alias("total_before")).where(own)
    mean = F.try_divide(F.col("total_before").cast("double"), F.col("amounts_before").cast("double"))
    return known.select(
        "transaction_id", "user_id", "timestamp", "amount", "currency", "type",
        F.timestamp_diff("SECOND", F.col("signup"), F.col("timestamp")).alias("secs_since_signup"),
        F.floor((F.col("at") - F.col("previous")) / 1_000_000).cast("long").alias("secs_since_previous"),
        "txn_count_24h", F.coalesce("same_currency_count", F.lit(0)).cast("long").alias("same_currency_count"),
        F.try_divide(F.abs("amount").cast("double"), mean).alias("amount_ratio"), "app_events_24h")
