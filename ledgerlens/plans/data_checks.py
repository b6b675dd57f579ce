"""Reports on the raw sources: missing required values, repeated keys, orphan references,
unaccepted spellings, spend conflicts and gaps, out-of-calendar stamps, and the clean-up
jobs that act on them (de-duplication and quarantine).

Scale notes.  Every report is one scan per source with a filter or a partially aggregated
group-by; no report collects rows to the driver.  Joins against users (orphans, quarantine,
timeline) look users up per (user, day) rather than per user, so the rows of an account that
holds a large share of the log are spread over the days it was active.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY, round_to
from ledgerlens.operators.dedupe import dedupe_exact, latest_version
from ledgerlens.operators.quality import unaccepted_condition
from ledgerlens.operators.relational import lookup_by_user_day
from ledgerlens.sources.readers import Sources
from ledgerlens.sources.schemas import CHANNELS, PLATFORMS, TXN_TYPES

# Columns the warehouse's tests require, per source.
REQUIRED_COLUMNS = {
    "app_users": ("user_id", "signup_date"),
    "app_events": ("event_id", "user_id"),
    "wallet_txns": ("transaction_id",),
    "marketing_spend": ("date",),
}
ROW_IDS = {"app_users": "user_id", "app_events": "event_id", "wallet_txns": "transaction_id",
           "marketing_spend": "spend_id"}
ACCEPTED = (("app_users", "acquisition_channel", CHANNELS), ("app_events", "platform", PLATFORMS),
            ("wallet_txns", "type", TXN_TYPES))
# Order that decides which version of a re-sent transaction is kept: latest time first, then
# the larger amount, fee, currency, type and user id (NULL lowest in each).
TXN_VERSION_ORDER = ["timestamp", "amount", "fee", "currency", "type", "user_id"]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def find_null_required(sources: Sources) -> DataFrame:
    """One row per source row and required column that is NULL (one scan per source)."""
    tables = sources.as_dict()
    parts = []
    for name, cols in REQUIRED_COLUMNS.items():
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        parts.append(tables[name]
                     .filter(" OR ".join(f"`{c}` IS NULL" for c in cols))
                     .select(F.lit(name).alias("table_name"),
                             F.explode(missing).alias("column_name"),
                             F.col(ROW_IDS[name]).cast("string").alias("row_id")))
    return _union(parts)


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Key values held by more than one row, with how many distinct versions they carry
    (1 means pure re-deliveries).

    Equal rows are counted first, then the versions of each key: one scan per table, in which
    tasks combine copies before they shuffle.
    """
    parts = []
    for name, df in sources.as_dict().items():
        key = ROW_IDS[name]
        versions = df.filter(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(versions.groupBy(F.col(key).cast("string").alias("key_value"))
                     .agg(F.sum("__n").alias("occurrences"), F.count(F.lit(1)).alias("versions"))
                     .filter(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"), "key_value", "occurrences", "versions"))
    return _union(parts)


def _with_known_flag(df: DataFrame, users: DataFrame, ts: str) -> DataFrame:
    """Rows with ``__known`` true when their non-NULL user is a signup, looked up per user and
    day so that a busy account's rows never meet in one task."""
    known = (users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
             .withColumn("__known", F.lit(True)))
    return lookup_by_user_day(df.withColumn("__day", F.col(ts).cast("date")), known, "user_id", "__day",
                              ["__known"]).drop("__day")


def find_orphan_references(sources: Sources) -> DataFrame:
    """Events and transactions whose non-NULL user matches no signup (exact text)."""
    parts = []
    for name, df, row_id, ts in (("app_events", sources.events, "event_id", "event_timestamp"),
                                 ("wallet_txns", sources.transactions, "transaction_id", "timestamp")):
        flagged = _with_known_flag(df.filter(F.col("user_id").isNotNull()).select(row_id, "user_id", ts),
                                   sources.users, ts)
        parts.append(flagged.filter(F.col("__known").isNull())
                     .select(F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), "user_id"))
    return _union(parts)


def find_unaccepted_values(sources: Sources) -> DataFrame:
    """Counts of each value outside the accepted list of channel, platform and type."""
    tables = sources.as_dict()
    parts = [tables[t].filter(unaccepted_condition(c, values))
             .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count")
             for t, c, values in ACCEPTED]
    return _union(parts)


def screen_transactions(sources: Sources) -> DataFrame:
    """Every transaction row with the sorted list of rules it fails and ``is_valid``."""
    t = _with_known_flag(sources.transactions, sources.users, "timestamp")
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("user_id").isNull(), F.lit("null_user")),
        F.when(F.col("user_id").isNotNull() & F.col("__known").isNull(), F.lit("unknown_user")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")),
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")),
        F.when(F.col("type").isNull() | ~F.col("type").isin(list(TXN_TYPES)), F.lit("bad_type")),
    )))
    cols = sources.transactions.columns
    return t.select(*cols, reasons.alias("reasons")).withColumn("is_valid", F.size("reasons") == 0)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id; copies are equal in every column so any copy will do."""
    return dedupe_exact(events)


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """One version per transaction id, preferring the latest re-send, with ``copies``."""
    return latest_version(txns, "transaction_id", TXN_VERSION_ORDER, count_as="copies")


def spend_key_conflicts(spend: DataFrame) -> DataFrame:
    """Spend days and channels with more than one row (NULL date is its own group)."""
    return (spend.groupBy("date", "channel")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("amount_spent").alias("distinct_amounts"),
                 round_to(F.sum(F.col("amount_spent").cast(MONEY)), 2, MONEY).alias("total_spend"))
            .filter(F.col("row_count") > 1))


def spend_gap_days(spark: SparkSession, spend: DataFrame, start: str = "2024-01-01",
                   end: str = "2024-12-31", channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Days of the calendar on which a channel has no spend row (exact channel text).

    The calendar grid is generated from its two dates and the channel list, so its size is
    fixed by the parameters.
    """
    grid = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(dt.date.fromisoformat(start)),
                                         F.lit(dt.date.fromisoformat(end)))).alias("date"))
            .select("date", F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel")))
    present = spend.select(F.col("date").alias("p_date"), F.col("channel").alias("p_channel"))
    return grid.join(present, (grid.date == present.p_date) & (grid.channel == present.p_channel),
                     "left_anti")


def timeline_anomalies(sources: Sources, calendar_end: str = "2024-12-31") -> DataFrame:
    """Events and transactions stamped before their user's signup or after the reporting
    calendar, one row for each reason.  Rows with a NULL time cannot be placed and are not flagged;
    unknown users can only be late.  Signup times are looked up per user and day."""
    end = dt.datetime.combine(dt.date.fromisoformat(calendar_end) + dt.timedelta(days=1), dt.time())
    users = sources.users.select("user_id", "signup_date").filter(F.col("user_id").isNotNull())
    parts = []
    for name, df, row_id, ts in (("app_events", sources.events, "event_id", "event_timestamp"),
                                 ("wallet_txns", sources.transactions, "transaction_id", "timestamp")):
        rows = (df.filter(F.col(ts).isNotNull()).select(row_id, "user_id", ts)
                .withColumn("__day", F.col(ts).cast("date")))
        j = lookup_by_user_day(rows, users, "user_id", "__day", ["signup_date"])
        reasons = F.array_compact(F.array(
            F.when(F.col(ts) < F.col("signup_date"), F.lit("before_signup")),
            F.when(F.col(ts) >= F.lit(end).cast("timestamp_ntz"), F.lit("after_calendar"))))
        parts.append(j.select(F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"),
                              "user_id", F.explode(reasons).alias("reason"), F.col(ts).alias("row_ts")))
    return _union(parts)
