"""Generated calendars: one row per day or per month between two dates, ends included.

A calendar's size is fixed by its two dates, never by the data, so it is always safe to
broadcast into the joins that fill idle periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _date(d: str | dt.date) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def day_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
              name: str = "calendar_day") -> DataFrame:
    """One row per day from ``start`` to ``end``."""
    return spark.range(1).select(F.explode(F.sequence(_date(start), _date(end))).alias(name))


def month_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
                name: str = "cal_month") -> DataFrame:
    """One row per first-of-month from the month of ``start`` to ``end``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.trunc(_date(start), "month"), _date(end),
                             F.expr("interval 1 month"))).alias(name))
