"""Staging: narrow, typed projections of the raw sources.

Staging renames and types columns but drops and de-duplicates nothing, so every raw row
(repeats, NULLs and raw spellings included) reaches the models.  Money becomes exact
``DECIMAL(18,2)`` here, once.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY, money, to_day

# Fee schedule: fee rate per transaction type; types without a rate pay nothing.
DEFAULT_FEE_RATES: Mapping[str, Decimal] = {"deposit": Decimal("0.015")}


def stage_users(users: DataFrame) -> DataFrame:
    """Signups: the four source columns plus ``signup_day``, the calendar date of signup."""
    return users.select("user_id", "signup_date", "country", "acquisition_channel",
                        to_day("signup_date").alias("signup_day"))


def stage_events(events: DataFrame) -> DataFrame:
    """The app event log with its six source columns, unchanged."""
    return events.select("event_id", "user_id", "event_name", "event_timestamp",
                         "platform", "device_type")


def stage_transactions(txns: DataFrame) -> DataFrame:
    """Transactions under warehouse names, with exact 2-decimal amount and fee."""
    return txns.select(
        F.col("transaction_id").alias("txn_id"),
        "user_id",
        money("amount").alias("amount"),
        money("fee").alias("fee"),
        F.col("type").alias("txn_type"),
        "currency",
        F.col("timestamp").alias("transaction_timestamp"),
    )


def stage_spend(spend: DataFrame) -> DataFrame:
    """Daily spend per channel as exact money, without the row id."""
    return spend.select("date", "channel", money("amount_spent").alias("spend"))


def apply_fees(txns: DataFrame, rates: Mapping[str, Decimal | str | float] = DEFAULT_FEE_RATES) -> DataFrame:
    """Recompute each transaction's fee from a fee schedule.

    The fee is amount x rate rounded half away from zero to 2 decimals in exact decimal
    arithmetic.  The type must equal a schedule key exactly; any other type (NULL included)
    pays 0.00, and a NULL amount under a rated type gives a NULL fee.  The stored fee column
    is ignored.
    """
    amount = money("amount")
    fee = None
    for txn_type, rate in rates.items():
        value = F.round(amount * F.lit(Decimal(str(rate))), 2).cast(MONEY)
        cond = F.col("type") == F.lit(txn_type)
        fee = F.when(cond, value) if fee is None else fee.when(cond, value)
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    fee = zero if fee is None else fee.otherwise(zero)
    return txns.select("transaction_id", "type", amount.alias("amount"), fee.alias("fee"))
