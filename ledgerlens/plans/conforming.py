"""Making raw values comparable: one spelling for each country, channel, platform, device, type and
currency, and all money in naira.

Both jobs keep every row of their source.  Text that equals an accepted value but for blanks around
it and the case of ASCII letters becomes that value; all other text stays as it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY, round_to
from ledgerlens.sources.readers import Sources
from ledgerlens.sources.schemas import CHANNELS, COUNTRIES, CURRENCIES, DEVICES, PLATFORMS, TXN_TYPES

ACCEPTED = {
    "app_users": {"country": COUNTRIES, "acquisition_channel": CHANNELS},
    "app_events": {"platform": PLATFORMS, "device_type": DEVICES},
    "wallet_txns": {"type": TXN_TYPES, "currency": CURRENCIES},
    "marketing_spend": {"channel": CHANNELS},
}
#: Most (currency, day) pairs whose rates are sent to every task; more are shuffled.
MOST_SENT_RATES = 200_000


def upper(c: str | Column) -> Column:
    """The text without blanks around it, its ASCII letters in upper case."""
    return F.translate(F.trim(c), ascii_lowercase, ascii_uppercase)


def conformed(col: str, accepted: Sequence[str]) -> Column:
    """The accepted value that a column's text spells, else the text itself."""
    out = F.col(col)
    for value in accepted:
        out = F.when(upper(col) == value.upper(), F.lit(value)).otherwise(out)
    return out


def conform_sources(sources: Sources) -> Sources:
    """The four sources with repaired spellings, all rows and other columns unchanged."""
    tables = {name: df.withColumns({c: conformed(c, values) for c, values in ACCEPTED[name].items()})
              for name, df in sources.as_dict().items()}
    return Sources(users=tables["app_users"], events=tables["app_events"],
                   transactions=tables["wallet_txns"], spend=tables["marketing_spend"])


def spelling_changes(sources: Sources) -> DataFrame:
    """Each stored text that the repair changes, with its new value and number of rows."""
    parts = []
    for name, df in sources.as_dict().items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"),
                                   conformed(c, values).alias("new_value")) for c, values in ACCEPTED[name].items()])
        parts.append(df.select(F.explode(F.filter(pairs, lambda x: x["old_value"] != x["new_value"])).alias("x"))
                     .groupBy(F.lit(name).alias("table_name"), "x.column_name", "x.old_value", "x.new_value")
                     .agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def convert_transactions(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Every transaction with its amount and fee in naira at the rate of its day.

    The rate is the currency's latest one on or before the day; of several for a date, the one
    issued last.  It is looked up once for each currency and day.  Transactions without a rate
    keep NULL amounts.
    """
    keyed = transactions.withColumns({"__currency": upper("currency"), "__day": F.col("timestamp").cast("date")})
    issued = rates.select(upper("currency").alias("__currency"), "rate_date", "rate_id",
                          F.col("ngn_per_unit").cast("decimal(18,4)").alias("rate"))
    latest = (keyed.select("__currency", "__day").distinct().join(issued, "__currency")
              .where(F.col("rate_date") <= F.col("__day")).groupBy("__currency", "__day")
              .agg(F.max(F.struct("rate_date", "rate_id", "rate")).alias("found")).checkpoint())
    priced = keyed.join(F.broadcast(latest) if latest.count() <= MOST_SENT_RATES else latest, ["__currency", "__day"], "left")

    def in_naira(c: str) -> Column:
        return round_to(F.col(c).cast(MONEY) * F.col("found.rate"), 2, MONEY)

    return priced.select("transaction_id", "user_id", "timestamp", "type", "currency", "found.rate_date", "found.rate",
                         in_naira("amount").alias("amount_ngn"), in_naira("fee").alias("fee_ngn"))
