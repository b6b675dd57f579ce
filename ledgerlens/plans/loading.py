"""Loading and maintaining stored tables: full source loads, the manual CSV load of spend,
upserts of late transaction batches and incremental per-user transaction aggregates.

Tables that batches add to only grow.  Each batch appends its rows as a part of its own, and one
row in a log then commits that part, in several tables at once if need be.  A run that dies
before leaves rows that no log row names and nobody reads.  Readers combine the committed parts:
they pick each key's latest version, or add partial sums up.  Folding the parts into one now and
then keeps that cheap; no batch rewrites what is stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY, round_ratio, round_to
from ledgerlens.operators.dedupe import latest_version
from ledgerlens.sources.readers import load_csv, read_source
from ledgerlens.sources.schemas import SOURCES, SPEND_CSV, TXN_TYPES
from ledgerlens.sources.sinks import append_rows, has_state, replace_table, start_state

PART = "part"


def load_raw_sources(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read the four sources under their declared schemas and replace the stored source
    tables in full, rows kept as read.  A missing column or a type mismatch raises and stops
    the load.  Returns each table's stored row count."""
    counts = []
    for name in SOURCES:
        stored = replace_table(read_source(spark, name, location, fmt), name)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_spend_export(spark: SparkSession, path: str, table: str = "marketing_spend") -> DataFrame:
    """Load spend from headed CSV files under the declared schema (no inference; the amount
    is parsed straight into DECIMAL(18,2), rounding half away from zero) and replace the
    stored spend table.

    A date or amount that does not parse fails the load."""
    df = load_csv(spark, path, SPEND_CSV).select(
        "spend_id", "date", "channel", round_to("amount_spent", 2, MONEY).alias("amount_spent"))
    return replace_table(df, table)


# -- tables that grow by parts ---------------------------------------------------------
def _log_row(spark: SparkSession, batch_id: str | None, part: str, step: int, whole: bool) -> DataFrame:
    """``whole``: the part replaces all parts of earlier steps."""
    return spark.createDataFrame([(batch_id, part, step, whole)], "batch_id string, part string, step int, whole boolean")


def _read_state(spark: SparkSession, table: str) -> DataFrame:
    has_state(spark, table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def start_parts(spark: SparkSession, tables: dict[str, DataFrame], log_table: str) -> None:
    """Store the first part of each table, replacing what it held, and start their common log."""
    for name, rows in tables.items():
        start_state(rows.withColumn(PART, F.lit("start")), name, PART)
    start_state(_log_row(spark, None, "start", 0, whole=True), log_table)


def add_part(spark: SparkSession, tables: dict[str, DataFrame], log_table: str, batch_id: str | None = None,
             whole: bool = False) -> None:
    """Append rows to each table and commit them together; batches come one at a time."""
    part = uuid.uuid4().hex
    for name, rows in tables.items():
        columns = [c for c in _read_state(spark, name).columns if c != PART]
        append_rows(rows.select(*columns, F.lit(part).alias(PART)), name)
    step = _read_state(spark, log_table).agg(F.max("step")).first()[0] + 1
    append_rows(_log_row(spark, batch_id, part, step, whole), log_table)


def committed_rows(spark: SparkSession, table: str, log_table: str) -> DataFrame:
    """The rows of all committed parts since the last one that replaced those before it."""
    log = _read_state(spark, log_table)
    since = log.filter("whole").agg(F.max("step")).first()[0]
    return _read_state(spark, table).join(log.filter(F.col("step") >= since).select(PART), PART).drop(PART)


def was_applied(spark: SparkSession, batch_id: str, log_table: str) -> bool:
    return not _read_state(spark, log_table).filter(F.col("batch_id") == batch_id).isEmpty()


# -- keyed tables ----------------------------------------------------------------------
def _log_of(table: str) -> str:
    return f"{table}_parts"


def create_keyed_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Store ``df`` as a table that batches can be merged into, replacing any of that name."""
    start_parts(spark, {table: df}, _log_of(table))


def latest_rows(spark: SparkSession, table: str, key: str, order: Sequence[str]) -> DataFrame:
    """A keyed table's content: of each key the version that wins under ``order``, then under the remaining columns."""
    return latest_version(committed_rows(spark, table, _log_of(table)), key, list(order))


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame, key: str,
                  order: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into a keyed table and return its content: a new key is inserted, and a
    stored one replaced when the incoming row wins.

    Only the batch's own winners are written, and stored files stay as they are.  Merging the same
    batch again changes nothing, as equal versions count as one.
    """
    add_part(spark, {table: latest_version(batch, key, list(order))}, _log_of(table))
    return latest_rows(spark, table, key, order)


def fold_keyed_table(spark: SparkSession, table: str, key: str, order: Sequence[str]) -> None:
    """Store a keyed table's content as one part, so that reading it compares fewer versions."""
    add_part(spark, {table: latest_rows(spark, table, key, order)}, _log_of(table), whole=True)


# -- incremental per-user transaction aggregates --------------------------------------
# Each part holds per-user partial aggregates; the log keeps a batch from being counted twice.
STATE_COUNTS = ["n", "amount_n", *[f"{t}_txn_count" for t in TXN_TYPES]]
STATE_SUMS = ["amount_sum", "fee_sum"]
STATE_COLUMNS = ["user_id", *STATE_COUNTS, *STATE_SUMS, "first_transaction_ts", "last_transaction_ts"]


def _batch_partials(batch: DataFrame) -> DataFrame:
    """Mergeable per-user partial aggregates of one batch of raw transactions."""
    return (batch.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count("amount").alias("amount_n"),
                 *[F.count_if(F.col("type") == t).alias(f"{t}_txn_count") for t in TXN_TYPES],
                 F.sum(F.col("amount").cast(MONEY)).alias("amount_sum"),
                 F.sum(F.col("fee").cast(MONEY)).alias("fee_sum"),
                 F.min("timestamp").alias("first_transaction_ts"),
                 F.max("timestamp").alias("last_transaction_ts")))


def _with_known(rows: DataFrame, known: bool) -> DataFrame:
    """Rows in the layout of the state table; ``known`` marks rows that come from the user list."""
    return rows.select(*STATE_COLUMNS, F.lit(known).alias("known"))


def start_user_txn_state(spark: SparkSession, users: DataFrame, state_table: str, log_table: str) -> None:
    """Create the stored state, every user at zero, and the batch log."""
    zero = (users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
            .withColumns({c: F.lit(0).cast("long") for c in STATE_COUNTS})
            .withColumns({c: F.lit(None).cast("decimal(28,2)") for c in STATE_SUMS})
            .withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("first_transaction_ts", "last_transaction_ts")}))
    start_parts(spark, {state_table: _with_known(zero, known=True)}, log_table)


def current_user_txn_state(spark: SparkSession, state_table: str, log_table: str) -> DataFrame:
    """The committed parts added up, one row for each known user."""
    return (committed_rows(spark, state_table, log_table).groupBy("user_id")
            .agg(*[F.sum(c).alias(c) for c in STATE_COUNTS],
                 *[F.sum(c).cast("decimal(28,2)").alias(c) for c in STATE_SUMS],
                 F.min("first_transaction_ts").alias("first_transaction_ts"),
                 F.max("last_transaction_ts").alias("last_transaction_ts"), F.max("known").alias("known"))
            .filter("known").drop("known"))


def apply_txn_batch(spark: SparkSession, batch_id: str, batch: DataFrame, state_table: str,
                    log_table: str) -> bool:
    """Add one batch to the per-user state unless the log says it was applied; batches come one
    at a time.

    Users not in the state (unknown users) are ignored, as in the full rebuild.  Returns whether
    the batch was applied.
    """
    if was_applied(spark, batch_id, log_table):
        return False
    add_part(spark, {state_table: _with_known(_batch_partials(batch), known=False)}, log_table, batch_id)
    return True


def fold_user_txn_state(spark: SparkSession, state_table: str, log_table: str) -> None:
    """Store the state's parts as one, so that reading it adds up fewer rows."""
    state = _with_known(current_user_txn_state(spark, state_table, log_table), known=True)
    add_part(spark, {state_table: state}, log_table, whole=True)


def user_txn_state_view(state: DataFrame) -> DataFrame:
    """The stored state in the columns and rules of the per-user transaction model."""
    return state.select(
        "user_id", F.col("n").alias("total_txn_count"),
        round_to(F.coalesce("amount_sum", F.lit(0)), 2, MONEY).alias("gmv"),
        round_to(F.coalesce("fee_sum", F.lit(0)), 2, MONEY).alias("total_fees"),
        *[f"{t}_txn_count" for t in TXN_TYPES],
        round_ratio("amount_sum", "amount_n", 2).alias("avg_txn_amount"),
        "first_transaction_ts", "last_transaction_ts")
