"""Column expressions: dates, periods, exact money and ratios."""

from ledgerlens.functions.scalars import (
    MONEY,
    calendar_days,
    calendar_parts,
    elapsed_days,
    integer_ratio,
    is_weekend,
    money,
    months_between_periods,
    null_if_zero,
    round_ratio,
    round_to,
    safe_ratio,
    shift_days,
    threshold_flag,
    to_day,
    truncate_period,
)

__all__ = [
    "MONEY",
    "calendar_days",
    "calendar_parts",
    "elapsed_days",
    "integer_ratio",
    "is_weekend",
    "money",
    "months_between_periods",
    "null_if_zero",
    "round_ratio",
    "round_to",
    "safe_ratio",
    "shift_days",
    "threshold_flag",
    "to_day",
    "truncate_period",
]
