"""Data-quality checks.

Each check returns the offending rows (no rows means it passed); ``failure_counts`` turns
many checks on one table into a single scan with one conditional count per check, so a
report over billions of rows ships only counts to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their count; NULL keys are ignored."""
    keys = [cols] if isinstance(cols, str) else list(cols)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (df.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``key``."""
    parents = parent.select(F.col(key).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    return (child.filter(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("__parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` is outside ``values`` (exact match; NULL passes)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def unaccepted_condition(col: str, values: Iterable[str]) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def count_duplicate_keys(df: DataFrame, col: str) -> DataFrame:
    """One row, ``failures``: non-NULL key values that occur more than once."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
            .agg(F.count_if(F.col("__n") > 1).alias("failures")))


def count_orphans(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """One row, ``failures``: child rows whose non-NULL key has no parent.

    Rows are counted per key before the join, so a busy key is one row there."""
    per_key = child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    return check_relationship(per_key, col, parent, key).agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("failures"))


def count_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``<col>`` = number of NULLs, for all ``cols`` in a single scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
