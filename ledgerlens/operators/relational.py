"""Relational building blocks used by the models.

Each helper is a thin composition of DataFrame operations whose semantics differ from the
obvious Spark call in some way worth naming: NULL handling in flags and ladders, pivots
that count exact spellings only, NULLs-last sorts, lags that follow rows rather than
calendar periods, and joins that keep idle calendar periods.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import col_of


def presence_flags(cols: Iterable[str | Column]) -> Column:
    """True when every column is non-NULL."""
    out = None
    for c in cols:
        flag = col_of(c).isNotNull()
        out = flag if out is None else out & flag
    return out


def case_ladder(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First label whose condition is true; a NULL condition falls through to the next."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def pivot_count(col: str | Column, values: Iterable[str], prefix: str = "", suffix: str = "") -> list[Column]:
    """One count column per category; only exact spellings count, 0 when none."""
    c = col_of(col)
    return [F.count_if(c == F.lit(v)).alias(f"{prefix}{v}{suffix}") for v in values]


def pivot_first_time(col: str | Column, values: Iterable[str], ts: str | Column,
                     suffix: str = "_ts") -> list[Column]:
    """One earliest-time column per category (NULL when the category never occurs)."""
    c, t = col_of(col), col_of(ts)
    return [F.min(F.when(c == F.lit(v), t)).alias(f"{v}{suffix}") for v in values]


def ratio_of_sums(num: str | Column, den: str | Column) -> Column:
    """Weighted ratio of two sums (NULL on a zero or empty denominator)."""
    return F.try_divide(F.sum(col_of(num)), F.sum(col_of(den)))


def partition_min(col: str | Column, key: str | Sequence[str]) -> Column:
    """Minimum over all rows sharing ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    return F.min(col_of(col)).over(Window.partitionBy(*keys))


def lag_value(col: str | Column, key: str | Sequence[str], order: str | Column, offset: int = 1) -> Column:
    """Value ``offset`` rows earlier within ``key`` ordered by ``order``; 0 is the row itself."""
    keys = [key] if isinstance(key, str) else list(key)
    if offset == 0:
        return col_of(col)
    return F.lag(col_of(col), offset).over(Window.partitionBy(*keys).orderBy(col_of(order)))


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs last, for presentation only."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def unified_events(users: DataFrame, events: DataFrame) -> DataFrame:
    """All real events plus one ``signup`` event per user at its signup time.

    Signups carry NULL platform and device; nothing is joined, so events of unknown or NULL
    users stay.
    """
    signups = users.select(
        "user_id",
        F.col("signup_date").alias("event_timestamp"),
        F.lit("signup").alias("event_name"),
        F.lit(None).cast("string").alias("platform"),
        F.lit(None).cast("string").alias("device_type"),
    )
    real = events.select("user_id", "event_timestamp", "event_name", "platform", "device_type")
    return real.unionByName(signups)


def gap_fill_join(spine: DataFrame, key: str, *aggs: tuple[DataFrame, str]) -> DataFrame:
    """Left-join calendar-keyed aggregates onto a calendar so idle periods keep a row.

    Every aggregate is keyed by a calendar period and cut to the calendar first, so its size
    is bounded by the calendar's and broadcasting it is safe at any data volume.
    """
    out = spine
    for agg, agg_key in aggs:
        out = out.join(F.broadcast(agg), out[key] == agg[agg_key], "left").drop(agg[agg_key])
    return out


def value_ranks(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """Each distinct ``value`` with its number of rows ``n`` and its SQL ``rank()`` over the whole
    frame in ascending order (ties share the smallest rank, NULL comes first).

    Rows are counted per value first, so a value that most rows share is one row here.  The
    distinct values are range-partitioned; each partition adds up its own counts, and the totals
    of the partitions before it (one small number per partition) give its offset.  The counts
    are checkpointed so that both uses see the same partitioning.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
               .repartitionByRange(parts, F.asc(value)).withColumn("__pid", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("__pid").orderBy(F.asc(value)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counted.groupBy("__pid").agg(F.sum("n").alias("__n"))
               .select("__pid", F.coalesce(F.sum("__n").over(
                   Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset")))
    return (counted.withColumn("__before", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .join(F.broadcast(offsets), "__pid")
            .select(value, "n", (F.col("__offset") + F.col("__before") + 1).alias("rank")))


def rank_score(df: DataFrame, value: str, levels: int, total: int) -> Column:
    """Score from 1 to ``levels`` of a row by its value's rank r: 1 + levels (r - 1) div ``total``.

    A score depends on the value alone and never falls as the value rises, so the least value of
    each score, ``levels`` numbers at most, is all that scoring the rows needs.
    """
    score = F.expr(f"1 + ({levels} * (rank - 1)) div {max(total, 1)}").alias("score")
    bounds = value_ranks(df, value).select(value, score).groupBy("score").agg(F.min(value).alias("least")).collect()
    out = F.lit(1)
    for r in sorted(bounds, key=lambda r: r.score):
        out = F.when(F.col(value) >= F.lit(r.least), F.lit(int(r.score))).otherwise(out)
    return out.cast("int")


def group_percentile(counted: DataFrame, keys: Sequence[str], value: str, weight: str, q: float,
                     out: str, partitions: int | None = None) -> DataFrame:
    """Exact percentile ``q`` per group with linear interpolation between the two nearest
    ranks (as SQL ``percentile``), over (value, weight) rows.

    Identical values should be counted first (``weight``), so a value repeated millions of
    times is one row.  The rows are range-partitioned on (group, value): each partition ranks
    its own rows with a running sum of weights, and the weight totals of the partitions before
    it (one number per partition and group) give the offsets.  No group is ever gathered into
    one task, however large it is.  NULL group keys form their own group.
    """
    n = partitions or int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counted.select(*keys, value, weight).filter(F.col(value).isNotNull())
              .repartitionByRange(n, *keys, value)
              .withColumn("__pid", F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn("__end", F.sum(weight).over(
        Window.partitionBy("__pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    per_part = ranged.groupBy("__pid", *keys).agg(F.sum(weight).alias("__n"))
    offsets = per_part.withColumn("__offset", F.coalesce(F.sum("__n").over(
        Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    totals = per_part.groupBy(*keys).agg(F.sum("__n").alias("__total"))

    o = offsets.select(*[F.col(k).alias(f"__o_{k}") for k in keys], F.col("__pid").alias("__o_pid"), "__offset")
    cond = F.col("__pid") == F.col("__o_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__o_{k}"))
    # Offsets and totals hold one row per partition and group; adaptive execution broadcasts
    # them when their measured size is small and keeps a shuffle join when it is not.
    ranked = (local.join(o, cond)
              .withColumn("__hi_rank", F.col("__offset") + F.col("__end"))
              .withColumn("__lo_rank", F.col("__hi_rank") - F.col(weight) + 1))
    t = totals.select(*[F.col(k).alias(f"__t_{k}") for k in keys], "__total")
    tcond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"__t_{k}"))
        tcond = e if tcond is None else tcond & e
    pos = (F.col("__total") - 1) * F.lit(q) + 1
    with_pos = ranked.join(t, tcond).withColumn("__pos", pos)
    lo, hi = F.floor("__pos"), F.ceil("__pos")
    covers_lo = (F.col("__lo_rank") <= lo) & (lo <= F.col("__hi_rank"))
    covers_hi = (F.col("__lo_rank") <= hi) & (hi <= F.col("__hi_rank"))
    picked = (with_pos.filter(covers_lo | covers_hi)
              .groupBy(*keys)
              .agg(F.max(F.when(covers_lo, F.col(value))).alias("__lo_v"),
                   F.max(F.when(covers_hi, F.col(value))).alias("__hi_v"),
                   F.max("__pos").alias("__p")))
    frac = F.col("__p") - F.floor("__p")
    return picked.select(*keys, (F.col("__lo_v") + frac * (F.col("__hi_v") - F.col("__lo_v"))).cast("double").alias(out))


def lookup_by_user_day(rows: DataFrame, lookup: DataFrame, key: str, day: str,
                       cols: Sequence[str]) -> DataFrame:
    """Left-join per-user columns of ``lookup`` (unique on ``key``) onto ``rows``, keyed by
    the user and the row's ``day``.

    A join keyed by the user alone sends every row of a busy account to one task.  Here the
    distinct (user, day) pairs of the rows (few per user, found with a partially aggregated
    distinct) pick up the user's columns first, and the rows then join on (user, day): an
    account holding a third of all rows is spread over the days it was active.  Rows with a
    NULL user get NULL columns.
    """
    pairs = (rows.select(F.col(key).alias("__k"), F.col(day).alias("__d"))
             .filter(F.col("__k").isNotNull()).distinct())
    attrs = pairs.join(lookup.select(F.col(key).alias("__k"), *cols), "__k")
    cond = (rows[key] == attrs["__k"]) & rows[day].eqNullSafe(attrs["__d"])
    return rows.join(attrs, cond, "left").drop("__k", "__d")
