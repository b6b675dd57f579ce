"""Removing re-delivered rows.

Both operators combine copies inside each input partition before the shuffle, so a key
repeated millions of times costs one shuffled row per partition, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row of each group of copies, which are equal in every column (a hash aggregation)."""
    return df.distinct()


def latest_version(df: DataFrame, key: str, order: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row that is largest under ``order`` (NULL lowest in every
    field), then under the remaining columns in their given order.

    The winner is picked with ``max`` over a struct, an aggregate Spark combines map-side,
    so hot keys never gather into one task.  ``count_as`` adds the number of rows per key.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order + rest)])
    aggs = [F.max(packed).alias("__winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"__winner._{i}").alias(c) for i, c in enumerate(order + rest)]
    if count_as:
        cols.append(F.col(count_as))
    ordered = [key] + [c for c in df.columns if c != key] + ([count_as] if count_as else [])
    return out.select(*cols).select(*ordered)
