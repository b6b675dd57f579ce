"""Scalar column expressions shared by every model.

All of them are built from Spark's own functions, so they stay inside whole-stage
code generation.  Money is carried as ``DECIMAL(18,2)`` and every rounding is half away
from zero on exact decimals; doubles are never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Width used for the operands of an exact ratio.  Dividing two DECIMAL(20,s) values keeps
# 18 fractional digits, far more than the 2 or 3 that are finally kept, so the one HALF_UP
# rounding Spark applies inside the division cannot move the final digit.
_RATIO_OPERAND = "decimal(20,{scale})"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A float amount as exact 2-decimal money (half away from zero on its decimal text)."""
    return col_of(c).cast(MONEY)


def round_to(c: str | Column, scale: int, type_: str | None = None) -> Column:
    """Round half away from zero and cast to a fixed decimal type."""
    out = F.round(col_of(c), scale)
    return out.cast(type_ or f"decimal(18,{scale})")


def to_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp without zone."""
    return col_of(ts).cast("date")


def truncate_period(d: str | Column, unit: str) -> Column:
    """Start of the day, Monday week or month that contains a date or timestamp."""
    day = col_of(d).cast("date")
    if unit == "day":
        return day
    if unit == "week":
        return F.trunc(day, "week")
    if unit == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unknown period unit {unit!r}")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(col_of(end).cast("date"), col_of(start).cast("date"))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", col_of(start), col_of(end))


def months_between_periods(start: str | Column, end: str | Column) -> Column:
    """Calendar months between the months of two dates: 12 x years + months."""
    s, e = col_of(start), col_of(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def is_weekend(d: str | Column) -> Column:
    """Saturday or Sunday; false for a NULL date."""
    return F.coalesce(F.dayofweek(col_of(d)).isin(1, 7), F.lit(False))


def calendar_parts(d: str | Column) -> dict[str, Column]:
    """ISO week, month, quarter and calendar year of a date (NULL for a NULL date)."""
    day = col_of(d)
    return {
        "week": F.weekofyear(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "year": F.year(day),
    }


def shift_days(d: str | Column, n: int | Column) -> Column:
    return F.date_add(col_of(d), n if isinstance(n, Column) else F.lit(n))


def round_ratio(num: str | Column, den: str | Column, scale: int,
                operand_scale: int = 2, type_: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places; NULL on a NULL or zero
    denominator (never an error, never infinity)."""
    operand = _RATIO_OPERAND.format(scale=operand_scale)
    q = F.try_divide(col_of(num).cast(operand), col_of(den).cast(operand))
    return round_to(q, scale, type_)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Unrounded ratio as a double, NULL on a zero or NULL denominator."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def integer_ratio(num: str | Column, den: str | Column) -> Column:
    """Truncating integer division; NULL when the denominator is NULL or 0."""
    d = col_of(den)
    return F.when(d != 0, col_of(num).cast("long") / d.cast("long")).cast("long")


def null_if_zero(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(0))


def threshold_flag(c: str | Column, bound: float) -> Column:
    """``c > bound`` with NULL read as false."""
    return F.coalesce(col_of(c) > F.lit(bound), F.lit(False))
