"""Keeping the history of a table that is only ever seen as snapshots."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import replace_table


def apply_snapshot(spark: SparkSession, table: str, snapshot: DataFrame, day: dt.date, key: str = "user_id", first: bool = False) -> DataFrame:
    """Bring the stored history up to the snapshot of ``day`` and return it.

    A row of the history says that a key had these values from ``valid_from`` until before ``valid_to``, which
    is null for what still holds.  Keys whose values changed get a new row; those missing from the snapshot
    only end.  The same snapshot a second time changes nothing, and a corrected one replaces that day's
    changes; one older than the history is refused.  Rows without a key are left out.  ``first`` starts the history anew.
    """
    at = F.lit(day)
    values = [c for c in snapshot.columns if c != key]
    new = snapshot.where(F.col(key).isNotNull()).select(key, *values, at.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if first:
        return replace_table(new, table)
    history = spark.table(table)
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and latest > day:
        raise ValueError(f"the history of {table} already reaches {latest}, after {day}")
    # What this day's snapshot ended before is open again, so that it can be applied anew.
    reopened = history.where(F.col("valid_from") < at)
    ended = reopened.where(F.col("valid_to") < at)
    open_rows = reopened.where(F.col("valid_to").isNull() | (F.col("valid_to") == at)).withColumn("valid_to", F.lit(None).cast("date"))
    old, now = F.struct(*[F.col(f"o.{c}") for c in new.columns]), F.struct(*[F.col(f"n.{c}") for c in new.columns])
    same = reduce(and_, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in values], F.col(f"o.{key}") == F.col(f"n.{key}"))
    closed = F.struct(*[F.col(f"o.{c}") for c in new.columns[:-1]], at.alias("valid_to"))
    rows = (F.when(same, F.array(old)).when(F.col(f"n.{key}").isNull(), F.array(closed))
            .when(F.col(f"o.{key}").isNull(), F.array(now)).otherwise(F.array(closed, now)))
    current = (open_rows.alias("o").join(new.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
               .select(F.explode(rows).alias("row")).select("row.*"))
    # Stored apart first, as the table can't be replaced while it is read.
    return replace_table(ended.unionByName(current).checkpoint(), table)


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The table as the snapshot of ``day``, or the last one before, had it."""
    at = F.lit(day)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
